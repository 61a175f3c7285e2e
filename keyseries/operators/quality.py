"""Data-quality checks. Each check returns findings; ``quality_checks`` concatenates them in check order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyseries.functions.scalars import freshness_threshold, stable_id
from keyseries.operators.analytics import OBS_KEY, latest_two
from keyseries.operators.catalog import configured_series

DEFAULT_AS_OF = dt.date(2026, 12, 31)

RAPID_CHANGE_PCT = 100.0
RAPID_CHANGE_MIN_BASE = 0.1


def expected_pairs(runs: DataFrame, series: DataFrame) -> DataFrame:
    """Every (run, series) pair a run is expected to report on.

    The output is by definition the product of the two sets. The run side is the list of
    runs being checked, one per schedule tick.
    """
    return series.crossJoin(runs)


def check_missing_series(config: DataFrame, stats: DataFrame, log: DataFrame) -> DataFrame:
    """Backfill runs: a critical finding per configured series with no rows fetched or no stats row."""
    runs = log.where(F.col("mode") == "backfill").select("run_id")
    cs = configured_series(config).select("series_id", "ordinal")
    got = stats.groupBy("run_id", "series_id").agg(F.max("rows_fetched").alias("rows_fetched"))
    pairs = expected_pairs(runs, cs).join(got, ["run_id", "series_id"], "left")
    return pairs.where(F.coalesce(F.col("rows_fetched"), F.lit(0)) <= 0).select(
        "run_id", F.lit("critical").alias("severity"), F.lit("missing_series_data").alias("code"), "series_id",
        F.lit("backfill").alias("metadata_mode"), F.coalesce("rows_fetched", F.lit(0)).cast("long").alias("rows_fetched"),
        "ordinal")


CHECK_MISSING_SERIES_SQL = """
WITH configured AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ordinal) AS rn
                 FROM series_config WHERE series_id IS NOT NULL) WHERE rn = 1),
pairs AS (SELECT l.run_id, c.series_id FROM ingestion_log l CROSS JOIN configured c WHERE l.mode = 'backfill')
SELECT p.run_id, 'critical' AS severity, 'missing_series_data' AS code, p.series_id,
       'backfill' AS metadata_mode, coalesce(s.rows_fetched, 0) AS rows_fetched
FROM pairs p LEFT JOIN run_series_stats s USING (run_id, series_id)
WHERE coalesce(s.rows_fetched, 0) <= 0
"""


def check_no_new_rows(config: DataFrame, stats: DataFrame, log: DataFrame) -> DataFrame:
    """Other runs: one run-level warning when the configured series fetched nothing in total."""
    cs = configured_series(config).select("series_id")
    totals = stats.join(cs, "series_id", "left_semi").groupBy("run_id").agg(F.sum("rows_fetched").alias("t"))
    runs = log.where(F.col("mode") != "backfill").select("run_id", "mode")
    j = runs.join(totals, "run_id", "left").withColumn("total_fetched", F.coalesce("t", F.lit(0)).cast("long"))
    return j.where(F.col("total_fetched") == 0).select(
        "run_id", F.lit("warning").alias("severity"), F.lit("incremental_no_new_rows").alias("code"),
        F.lit(None).cast("string").alias("series_id"), "total_fetched", "mode")


CHECK_NO_NEW_ROWS_SQL = """
WITH configured AS (SELECT DISTINCT series_id FROM series_config WHERE series_id IS NOT NULL),
t AS (SELECT run_id, sum(rows_fetched) AS t FROM run_series_stats WHERE series_id IN (SELECT series_id FROM configured) GROUP BY run_id)
SELECT l.run_id, 'warning' AS severity, 'incremental_no_new_rows' AS code, NULL::VARCHAR AS series_id,
       CAST(coalesce(t.t, 0) AS BIGINT) AS total_fetched
FROM ingestion_log l LEFT JOIN t USING (run_id)
WHERE l.mode <> 'backfill' AND coalesce(t.t, 0) = 0
"""


def check_duplicates(observations: DataFrame, cap: int | None = None) -> DataFrame:
    """A critical finding per (series, date) key held by more than one row, in key order."""
    d = observations.groupBy(*OBS_KEY).agg(F.count(F.lit(1)).alias("duplicate_count")) \
        .where(F.col("duplicate_count") > 1) \
        .select(*OBS_KEY, F.lit("critical").alias("severity"), F.lit("duplicate_observations").alias("code"),
                "duplicate_count").orderBy(*OBS_KEY)
    return d.limit(cap) if cap else d


CHECK_DUPLICATES_SQL = """
SELECT series_id, observation_date, 'critical' AS severity, 'duplicate_observations' AS code, count(*) AS duplicate_count
FROM observations GROUP BY series_id, observation_date HAVING count(*) > 1 ORDER BY series_id, observation_date
"""


def check_freshness(config: DataFrame, catalog: DataFrame, observations: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Warnings for configured catalog series with no observations or older than their frequency allows."""
    cs = configured_series(config).select("series_id")
    cat = catalog.join(cs, "series_id", "left_semi").select("series_id", "frequency")
    last = observations.groupBy("series_id").agg(F.max("observation_date").alias("last_date"))
    j = cat.join(last, "series_id", "left").select(
        "series_id", "frequency", "last_date",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_date")).alias("age"),
        freshness_threshold("frequency").alias("threshold"))
    no_obs = F.col("last_date").isNull()
    stale = F.col("age") > F.col("threshold")
    return j.where(no_obs | stale).select(
        "series_id", F.lit("warning").alias("severity"),
        F.when(no_obs, F.lit("series_has_no_observations")).otherwise(F.lit("stale_series_data")).alias("code"),
        "frequency",
        F.when(~no_obs, F.col("age")).cast("int").alias("age_days"),
        F.when(~no_obs, F.col("threshold")).cast("int").alias("threshold_days"),
    ).orderBy("series_id")


CHECK_FRESHNESS_SQL = """
WITH configured AS (SELECT DISTINCT series_id FROM series_config WHERE series_id IS NOT NULL),
cat AS (SELECT series_id, frequency FROM series_catalog WHERE series_id IN (SELECT series_id FROM configured)),
last AS (SELECT series_id, max(observation_date) AS last_date FROM observations GROUP BY series_id),
j AS (
  SELECT cat.series_id, cat.frequency, last.last_date, DATE '2026-12-31' - last.last_date AS age,
         CASE left(lower(trim(cat.frequency)), 1)
              WHEN 'd' THEN 10 WHEN 'w' THEN 28 WHEN 'm' THEN 90 WHEN 'q' THEN 200 WHEN 'a' THEN 550 ELSE 180 END AS threshold
  FROM cat LEFT JOIN last USING (series_id))
SELECT series_id, 'warning' AS severity,
       CASE WHEN last_date IS NULL THEN 'series_has_no_observations' ELSE 'stale_series_data' END AS code,
       frequency,
       CAST(CASE WHEN last_date IS NOT NULL THEN age END AS INTEGER) AS age_days,
       CAST(CASE WHEN last_date IS NOT NULL THEN threshold END AS INTEGER) AS threshold_days
FROM j WHERE last_date IS NULL OR age > threshold ORDER BY series_id
"""


def check_rapid_change(config: DataFrame, observations: DataFrame) -> DataFrame:
    """Warn when the last two observations of a configured series differ by more than 100%.

    Skipped with fewer than two rows, a NULL value, or a previous value under 0.1 in size.
    """
    cs = configured_series(config).select("series_id")
    lt = latest_two(observations.join(cs, "series_id", "left_semi"))
    pct = F.abs(F.try_divide(F.col("value") - F.col("prev_value"), F.col("prev_value"))) * 100
    ok = (F.col("rows_seen") >= 2) & F.col("value").isNotNull() & F.col("prev_value").isNotNull() \
        & (F.abs(F.col("prev_value")) >= RAPID_CHANGE_MIN_BASE)
    return lt.where(ok).withColumn("pct", pct).where(F.col("pct") > RAPID_CHANGE_PCT).select(
        "series_id", F.lit("warning").alias("severity"), F.lit("rapid_change_detected").alias("code"),
        F.round("pct", 4).alias("pct_change")).orderBy("series_id")


CHECK_RAPID_CHANGE_SQL = """
WITH configured AS (SELECT DISTINCT series_id FROM series_config WHERE series_id IS NOT NULL),
r AS (
  SELECT series_id, value, row_number() OVER (PARTITION BY series_id
      ORDER BY observation_date DESC, load_timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM observations WHERE series_id IN (SELECT series_id FROM configured)),
p AS (
  SELECT series_id, max(CASE WHEN rn = 1 THEN value END) AS latest, max(CASE WHEN rn = 2 THEN value END) AS prev,
         count(*) AS n
  FROM r WHERE rn <= 2 GROUP BY series_id),
c AS (SELECT series_id, abs((latest - prev) / prev) * 100 AS pct FROM p
      WHERE n = 2 AND latest IS NOT NULL AND prev IS NOT NULL AND abs(prev) >= 0.1)
SELECT series_id, 'warning' AS severity, 'rapid_change_detected' AS code, round(pct, 4) AS pct_change
FROM c WHERE pct > 100 ORDER BY series_id
"""


def run_quality_checks(config: DataFrame, catalog: DataFrame, observations: DataFrame, stats: DataFrame,
                       runs: DataFrame, as_of=DEFAULT_AS_OF, table_runs: DataFrame | None = None) -> DataFrame:
    """All checks of several runs at once, as one findings list per run in check order.

    ``runs`` holds (run_id, mode). Backfill runs get the missing-series check, other runs
    the no-new-rows check; then duplicates (key order), freshness and rapid change (series
    order), which look at the whole table and are computed once for all runs. Findings of these
    three are listed under every run, or only under those in ``table_runs``. ``seq``
    numbers each run's findings from 1 in that order; ``metadata`` is the JSON of each
    check's extra fields.
    """
    none = F.lit(None).cast("string")
    missing = check_missing_series(config, stats, runs).select(
        "run_id", F.lit(1).alias("check_order"), "severity", "code", "series_id",
        F.to_json(F.struct(F.col("metadata_mode").alias("mode"), "rows_fetched")).alias("metadata"),
        F.lpad(F.col("ordinal").cast("string"), 20, "0").alias("o1"), none.alias("o2"))
    no_rows = check_no_new_rows(config, stats, runs).select(
        "run_id", F.lit(2).alias("check_order"), "severity", "code", "series_id",
        F.to_json(F.struct("mode", "total_fetched")).alias("metadata"), none.alias("o1"), none.alias("o2"))
    dups = check_duplicates(observations).select(
        F.lit(3).alias("check_order"), "severity", "code", "series_id",
        F.to_json(F.struct(F.col("observation_date").cast("string").alias("observation_date"), "duplicate_count")).alias("metadata"),
        F.col("series_id").alias("o1"), F.col("observation_date").cast("string").alias("o2"))
    fresh = check_freshness(config, catalog, observations, as_of).select(
        F.lit(4).alias("check_order"), "severity", "code", "series_id",
        F.to_json(F.struct("frequency", "age_days", "threshold_days")).alias("metadata"),
        F.col("series_id").alias("o1"), none.alias("o2"))
    rapid = check_rapid_change(config, observations).select(
        F.lit(5).alias("check_order"), "severity", "code", "series_id",
        F.to_json(F.struct("pct_change")).alias("metadata"), F.col("series_id").alias("o1"), none.alias("o2"))
    table_wide = expected_pairs((table_runs or runs).select("run_id"), dups.unionByName(fresh).unionByName(rapid))
    allf = missing.unionByName(no_rows).unionByName(table_wide)
    return _numbered(allf).select("run_id", "seq", "check_order", "severity", "code", "series_id", "metadata",
                                  F.col("o2").alias("finding_key"))


def _numbered(findings: DataFrame) -> DataFrame:
    """Number each run's findings from 1 in (check_order, o1, o2) order without one big window.

    The offset of every (run, check, o1) group comes from a running sum over per-group
    counts (one row per group); ``row_number`` then orders rows only inside one group (one
    series' findings of one check), so a check that yields very many findings is numbered
    in parallel.
    """
    keyed = findings.withColumn("_o1", F.coalesce("o1", F.lit("")))
    sizes = keyed.groupBy("run_id", "check_order", "_o1").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("run_id").orderBy("check_order", "_o1").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inner = F.row_number().over(Window.partitionBy("run_id", "check_order", "_o1").orderBy("o2"))
    out = keyed.withColumn("_inner", inner).join(offsets, ["run_id", "check_order", "_o1"])
    return out.withColumn("seq", (F.col("_offset") + F.col("_inner")).cast("long")).drop("_o1", "_offset", "_inner")


def quality_checks(config: DataFrame, catalog: DataFrame, observations: DataFrame, stats: DataFrame,
                   run_id: str, mode: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All checks of one run as one findings list in check order (see :func:`run_quality_checks`)."""
    run = observations.sparkSession.createDataFrame([(run_id, mode)], "run_id string, mode string")
    return run_quality_checks(config, catalog, observations, stats, run, as_of)


def finding_message() -> F.Column:
    """A readable message for a finding row: what was found, with the figures in its metadata."""
    def figure(name: str) -> F.Column:
        return F.get_json_object("metadata", f"$.{name}")

    code = F.col("code")
    figures = F.when(code == "stale_series_data", F.concat(
        F.lit(": newest value is "), figure("age_days"), F.lit(" days old, "), figure("threshold_days"), F.lit(" allowed"))) \
        .when(code == "rapid_change_detected", F.concat(F.lit(": "), F.format_number(figure("pct_change").cast("double"), 2), F.lit("%"))) \
        .when(code == "duplicate_observations", F.concat(
            F.lit(": "), figure("duplicate_count"), F.lit(" rows on "), figure("observation_date")))
    subject = F.coalesce("series_id", F.lit("run"))
    return F.concat(F.regexp_replace("code", "_", " "), F.lit(" for "), subject, F.coalesce(figures, F.lit("")))


def stamp_findings(findings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Findings in the stored dq_report schema with ids that depend on what was found, so reruns give the same ids.

    The key of a repeated observation is its date: repairing one date never changes the id of another.
    """
    return findings.select(
        stable_id("run_id", "check_order", "series_id", "code", "finding_key").alias("report_id"),
        "run_id",
        F.to_timestamp(F.lit(as_of).cast("date")).alias("finding_timestamp"),
        "severity", "code", "series_id", finding_message().alias("message"),
        F.when(F.col("metadata").isin("{}", "") | F.col("metadata").isNull(), F.lit(None).cast("string"))
        .otherwise(F.col("metadata")).alias("metadata"))


def check_constraints(observations: DataFrame, catalog: DataFrame, findings: DataFrame, log: DataFrame) -> DataFrame:
    """Rows that break a NOT NULL, primary key or foreign key rule of the stored tables."""
    okey = F.concat_ws("|", F.coalesce("series_id", F.lit("")),
                       F.coalesce(F.date_format("observation_date", "yyyy-MM-dd"), F.lit("")))
    not_null = observations.where(F.col("series_id").isNull() | F.col("observation_date").isNull()) \
        .groupBy(okey.alias("key_text")).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("observations").alias("table_name"), F.lit("not_null").alias("rule"), "key_text", "rows")
    pk = observations.where(F.col("series_id").isNotNull() & F.col("observation_date").isNotNull()) \
        .groupBy(okey.alias("key_text")).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1) \
        .select(F.lit("observations").alias("table_name"), F.lit("primary_key").alias("rule"), "key_text", "rows")
    fk_obs = observations.where(F.col("series_id").isNotNull()) \
        .join(catalog.select("series_id"), "series_id", "left_anti") \
        .groupBy(F.col("series_id").alias("key_text")).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("observations").alias("table_name"), F.lit("foreign_key").alias("rule"), "key_text", "rows")
    fk_dq = findings.join(log.select("run_id"), "run_id", "left_anti") \
        .groupBy(F.col("run_id").alias("key_text")).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("dq_report").alias("table_name"), F.lit("foreign_key").alias("rule"), "key_text", "rows")
    return not_null.unionByName(pk).unionByName(fk_obs).unionByName(fk_dq)


CHECK_CONSTRAINTS_SQL = """
SELECT 'observations' AS table_name, 'not_null' AS rule,
       coalesce(series_id, '') || '|' || coalesce(strftime(observation_date, '%Y-%m-%d'), '') AS key_text, count(*) AS rows
FROM observations WHERE series_id IS NULL OR observation_date IS NULL GROUP BY 3
UNION ALL
SELECT 'observations', 'primary_key', series_id || '|' || strftime(observation_date, '%Y-%m-%d'), count(*)
FROM observations WHERE series_id IS NOT NULL AND observation_date IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'observations', 'foreign_key', series_id, count(*) FROM observations
WHERE series_id IS NOT NULL AND series_id NOT IN (SELECT series_id FROM series_catalog) GROUP BY 3
UNION ALL
SELECT 'dq_report', 'foreign_key', run_id, count(*) FROM dq_report
WHERE run_id NOT IN (SELECT run_id FROM ingestion_log) GROUP BY 3
"""


def valid_observations(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observations that may be written: non-NULL keys, a catalog series, one row per key."""
    from keyseries.operators.changes import reduce_observations
    ok = observations.where(F.col("series_id").isNotNull() & F.col("observation_date").isNotNull()) \
        .join(catalog.select("series_id"), "series_id", "left_semi")
    return reduce_observations(ok)
