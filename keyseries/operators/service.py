"""The ingestion service itself: what to fetch next, and how well it meets its targets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyseries.functions.scalars import KNOWN_SOURCES
from keyseries.operators.analytics import OBS_KEY
from keyseries.operators.catalog import configured_series, resolve_aliases
from keyseries.operators.signals import filled_periods

#: Requests a day that a provider allows.
DAILY_QUOTAS = {"BLS": 500, "CENSUS": 500}
#: Days of history that a new series needs, and days before today that are always fetched again for late revisions.
HISTORY_DAYS, REFETCH_DAYS = 3650, 60


def plan_requests(config: DataFrame, observations: DataFrame, as_of: date, quotas: dict[str, int] | None = None) -> DataFrame:
    """One request per source and provider id, from the earliest date that one of its series needs, spread over days by quota.

    Important tiers come first, then the longest holes. Positions are counted within each tier and start date and moved up by
    the size of the groups before, so no task sorts all requests of a large source.
    """
    latest = observations.groupBy("series_id").agg(F.max("observation_date").alias("latest"))
    oldest, newest = F.date_sub(F.lit(as_of), HISTORY_DAYS), F.date_sub(F.lit(as_of), REFETCH_DAYS)
    start = F.when(F.col("latest").isNull(), oldest).otherwise(F.greatest(oldest, F.least("latest", newest)))
    series = resolve_aliases(config).where(F.col("source").isin(KNOWN_SOURCES)) \
        .join(configured_series(config).select("series_id", "tier"), "series_id").join(latest, "series_id", "left")
    requests = series.groupBy("source", "request_id").agg(
        F.sort_array(F.collect_set("series_id")).alias("series_ids"), F.min(start).alias("start_date"), F.min("tier").alias("tier"))

    rank = F.struct(F.col("tier").isNull().alias("untiered"), "tier", "start_date").alias("rank")
    ranked = requests.withColumn("rank", rank)
    before = F.sum("size").over(Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1))
    groups = ranked.groupBy("source", "rank").agg(F.count(F.lit(1)).alias("size")).select(
        F.col("source").alias("of"), F.col("rank").alias("group"), F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("source", "rank").orderBy("request_id"))
    placed = ranked.withColumn("within", within).join(groups, (F.col("source") == F.col("of")) & F.col("rank").eqNullSafe(F.col("group")))
    position, day = F.col("before") + F.col("within"), F.lit(1)
    for source, quota in (DAILY_QUOTAS if quotas is None else quotas).items():
        day = F.when(F.col("source") == source, F.ceil(position / quota)).otherwise(day)
    return placed.select("source", "request_id", "series_ids", "start_date", "tier", position.cast("long").alias("position"),
                         day.cast("long").alias("day"))


PLAN_REQUESTS_SQL = """
WITH configured AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ordinal) AS rn
                                   FROM series_config WHERE series_id IS NOT NULL) WHERE rn = 1),
s AS (SELECT series_id, tier, CASE WHEN trim(coalesce(source, '')) = '' THEN 'FRED' ELSE upper(trim(source)) END AS source,
             CASE WHEN trim(coalesce(source_series_id, '')) <> '' THEN source_series_id ELSE series_id END AS request_id
      FROM configured),
l AS (SELECT series_id, max(observation_date) AS latest FROM observations GROUP BY ALL),
r AS (SELECT source, request_id, list_sort(list(series_id)) AS series_ids, min(tier) AS tier,
             min(CASE WHEN latest IS NULL THEN DATE '2026-12-31' - 3650
                      ELSE greatest(DATE '2026-12-31' - 3650, least(latest, DATE '2026-12-31' - 60)) END) AS start_date
      FROM s LEFT JOIN l USING (series_id) WHERE source IN ('FRED', 'BLS', 'CENSUS', 'TREASURY') GROUP BY source, request_id),
p AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY tier NULLS LAST, start_date, request_id) AS position FROM r)
SELECT source, request_id, series_ids, start_date, tier, position,
       CASE WHEN source IN ('BLS', 'CENSUS') THEN (position - 1) // 500 + 1 ELSE 1 END AS day
FROM p
"""


def success_metrics(requests: DataFrame, observations: DataFrame, catalog: DataFrame, log: DataFrame) -> DataFrame:
    """The service's published targets with the values reached: always five rows, NULL where there is nothing to measure.

    ``requests`` are the states of landed requests. Completeness compares filled periods with all periods between each
    series' first and last filled one.
    """
    spans = filled_periods(observations, catalog).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("filled"), (F.max("period") - F.min("period") + 1).alias("periods"))
    keys = observations.groupBy(*OBS_KEY).agg(F.count(F.lit(1)).alias("n"))

    def longest(mode: str) -> DataFrame:
        return log.where(F.col("mode") == mode).agg(F.max("duration_seconds").alias("value"))

    value = F.col("value")
    measured = [
        ("request_success", 0.95, value >= 0.95, requests.agg(F.avg((F.col("state") == "complete").cast("int")).alias("value"))),
        ("completeness", 0.95, value >= 0.95, spans.agg(F.try_divide(F.sum("filled"), F.sum("periods")).alias("value"))),
        ("duplicate_rate", 0.0, value <= 0, keys.agg(F.avg((F.col("n") > 1).cast("int")).alias("value"))),
        ("backfill_seconds", 120.0, value < 120, longest("backfill")),
        ("incremental_seconds", 30.0, value < 30, longest("incremental")),
    ]
    rows = [df.select(F.lit(name).alias("metric"), value.cast("double").alias("value"), F.lit(target).alias("target"), met.alias("met"))
            for name, target, met, df in measured]
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out
