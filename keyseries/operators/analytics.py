"""Analytical queries over the long observations table.

Design notes for scale:

* Observations may hold many repeated rows for one key and one series may hold a large
  share of all rows. Windows therefore run over per-(series, date) aggregates, which a
  map-side combine shrinks to at most one row per calendar date and series, and results are
  joined back by (series, date), a fine-grained key.
* "Latest row" choices use ``max(struct(...))``, a mergeable aggregate, or ``row_number``
  with a small limit, which Spark turns into a partial top-k before the shuffle.
* Exact quartiles rank distinct values, not rows: a value histogram per series is built
  with a combining aggregate first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OBS_KEY = ["series_id", "observation_date"]

DEFAULT_AS_OF = dt.date(2026, 12, 31)


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def chosen_series(ids: Column) -> Column:
    """The explorer's default selection: ids starting 'YLD' or ending '00001'."""
    return ids.startswith("YLD") | ids.endswith("00001")


# ---------------------------------------------------------------------------- coverage

def series_coverage(observations: DataFrame) -> DataFrame:
    """Row count, non-NULL count, first and last date per series."""
    return observations.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("non_null"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
    )


SERIES_COVERAGE_SQL = """
SELECT series_id, count(*) AS rows, count(value) AS non_null,
       min(observation_date) AS first_date, max(observation_date) AS last_date
FROM observations GROUP BY series_id
"""


# ---------------------------------------------------------------------------- describe

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
#: Values of a series are cut into so many ranges for each standard deviation; the outermost ones are open.
RANGES_PER_DEVIATION, RANGE_DEVIATIONS = 64, 8


def _moments(observations: DataFrame) -> DataFrame:
    return observations.groupBy("series_id").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def describe_series(observations: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per series.

    Quartiles interpolate linearly between the order statistics at p*(n-1). Equal values are counted first. Then each
    series is cut into ranges of a fraction of its deviation; running sums over the counts of its ranges tell
    which of them hold the wanted order statistics, and only those are ranked value by value. So a series that
    holds a large share of all rows is never sorted in one task.
    """
    moments = _moments(observations)
    distance = F.when(F.col("stddev") > 0, (F.col("value") - F.col("mean")) / F.col("stddev")).otherwise(0.0)
    reach = F.lit(float(RANGE_DEVIATIONS))
    hist = (observations.where(F.col("value").isNotNull())
            .groupBy("series_id", "value").agg(F.count(F.lit(1)).alias("cnt"))
            .join(moments.select("series_id", "mean", "stddev"), "series_id")
            .select("series_id", "value", "cnt",
                    F.floor(F.greatest(F.least(distance, reach), -reach) * RANGES_PER_DEVIATION).alias("range")))
    ranges = hist.groupBy("series_id", "range").agg(F.sum("cnt").alias("rows"))
    lower = Window.partitionBy("series_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("rows").over(lower), F.lit(0)))

    positions = moments.where(F.col("n") > 0).select(
        "series_id",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"), (F.lit(p) * (F.col("n") - 1)).alias("pos"))
            for name, p in QUARTILES
        ])).alias("qp"),
    ).select("series_id", "qp.q", "qp.pos")
    positions = positions.select(
        "series_id", "q", "pos",
        F.floor("pos").cast("long").alias("lo"), F.ceil("pos").cast("long").alias("hi"),
    )
    ends = positions.select("series_id", "q", "pos", "lo", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("lo").alias("rank")),
        F.struct(F.lit("hi").alias("end"), F.col("hi").alias("rank")),
    )).alias("e")).select("series_id", "q", "pos", "lo", "e.end", "e.rank")
    ends = ends.join(ranges, "series_id").where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("rows")))
    upto = F.sum("cnt").over(Window.partitionBy("series_id", "range").orderBy("value"))
    ranked = hist.join(ends.select("series_id", "range").distinct(), ["series_id", "range"], "left_semi").withColumn("upto", upto)
    place = F.col("rank") - F.col("before")
    picked = ends.join(ranked, ["series_id", "range"]).where((place >= F.col("upto") - F.col("cnt")) & (place < F.col("upto")))
    quart = picked.groupBy("series_id", "q").agg(
        F.first("pos").alias("pos"), F.first("lo").alias("lo"),
        F.max(F.when(F.col("end") == "lo", F.col("value"))).alias("v_lo"),
        F.max(F.when(F.col("end") == "hi", F.col("value"))).alias("v_hi"),
    ).select("series_id", "q",
             (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("pos") - F.col("lo"))).alias("qv"))
    wide = quart.groupBy("series_id").agg(*[F.max(F.when(F.col("q") == name, F.col("qv"))).alias(name)
                                            for name, _ in QUARTILES])
    return moments.join(wide, "series_id", "left").select(
        "series_id", "n", "mean", "stddev", "min", "q1", "median", "q3", "max")


DESCRIBE_SERIES_SQL = """
SELECT series_id, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM observations GROUP BY series_id
"""


def approx_describe_series(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """describe_series with quartiles from a mergeable quantile sketch.

    ``percentile_approx`` returns a value of the series whose rank error is at most n/accuracy;
    the default 10,000 keeps it far inside 1% of n. The sketch combines map-side, so a series
    holding a large share of the rows is summarised in parallel.
    """
    qs = F.percentile_approx("value", [p for _, p in QUARTILES], accuracy)
    agg = observations.groupBy("series_id").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"), qs.alias("qs"))
    return agg.select(
        "series_id", "n", "mean", "stddev", "min",
        F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"), "max")


# ---------------------------------------------------------------------------- windows

def _per_date(observations: DataFrame) -> DataFrame:
    """Sum and count of non-NULL values per (series, date)."""
    return observations.groupBy(*OBS_KEY).agg(F.sum("value").alias("s"), F.count("value").alias("c"))


def _trailing_mean(months: int) -> Column:
    frame = (f"OVER (PARTITION BY series_id ORDER BY observation_date "
             f"RANGE BETWEEN INTERVAL '{months}' MONTH PRECEDING AND CURRENT ROW)")
    return F.try_divide(F.expr(f"sum(s) {frame}"), F.expr(f"sum(c) {frame}").cast("double"))


def rolling_avg(observations: DataFrame, months=(3, 6, 12)) -> DataFrame:
    """Trailing calendar-month means of each observation within its series.

    The frame for a row dated d runs from d minus n months (same day, clamped to month end)
    to d, both inclusive; NULL values are ignored. The window runs over per-date sums and
    counts, then every observations row (repeats included) takes its date's means.
    """
    daily = _per_date(observations)
    rolled = daily.select(*OBS_KEY, *[_trailing_mean(m).alias(f"avg_{m}m") for m in months])
    return observations.select(*OBS_KEY, "value").join(rolled, OBS_KEY).select(
        *OBS_KEY, "value", *[f"avg_{m}m" for m in months])


ROLLING_AVG_SQL = """
SELECT series_id, observation_date, value,
  avg(value) OVER (PARTITION BY series_id ORDER BY observation_date
                   RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND CURRENT ROW) AS avg_3m,
  avg(value) OVER (PARTITION BY series_id ORDER BY observation_date
                   RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND CURRENT ROW) AS avg_6m,
  avg(value) OVER (PARTITION BY series_id ORDER BY observation_date
                   RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND CURRENT ROW) AS avg_12m
FROM observations
"""


def yoy_change(observations: DataFrame) -> DataFrame:
    """Percent change against the same series exactly one calendar year earlier.

    The prior date is ``add_months(date, -12)``, so 29 February looks up 28 February.
    Prior rows with a NULL or zero value are dropped before the join; repeated rows pair
    each way. The join key is (series, date), so no single series lands in one task.
    """
    cur = observations.select("series_id", "observation_date", "value",
                              F.add_months("observation_date", -12).alias("prior_date"))
    prior = observations.where(F.col("value").isNotNull() & (F.col("value") != 0)).select(
        "series_id", F.col("observation_date").alias("prior_date"), F.col("value").alias("prior_value"))
    return cur.join(prior, ["series_id", "prior_date"]).select(
        "series_id", "observation_date", "value", "prior_value",
        (F.try_divide(F.col("value") - F.col("prior_value"), F.col("prior_value")) * 100).alias("yoy_pct"))


YOY_CHANGE_SQL = """
SELECT c.series_id, c.observation_date, c.value, p.value AS prior_value,
       (c.value - p.value) / p.value * 100 AS yoy_pct
FROM observations c JOIN observations p
  ON c.series_id = p.series_id
 AND p.observation_date = CAST(c.observation_date - INTERVAL 12 MONTH AS DATE)
WHERE p.value IS NOT NULL AND p.value <> 0
"""


def recent_yoy(observations: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The last twelve months of each series against the twelve months before.

    A prior row pairs with the current row dated ``add_months(prior_date, 12)``; the
    percent change is NULL when the prior value is zero or either value is NULL.
    """
    a = _as_date(as_of)
    cut = F.add_months(a, -12)
    cur = observations.where(F.col("observation_date") > cut).select("series_id", "observation_date", "value")
    prior = observations.where((F.col("observation_date") > F.add_months(a, -24)) & (F.col("observation_date") <= cut)).select(
        "series_id", F.add_months("observation_date", 12).alias("observation_date"), F.col("value").alias("prior_value"))
    return cur.join(prior, OBS_KEY).select(
        "series_id", "observation_date", "value", "prior_value",
        (F.try_divide(F.col("value") - F.col("prior_value"), F.col("prior_value")) * 100).alias("yoy_pct"))


RECENT_YOY_SQL = """
WITH cur AS (
  SELECT series_id, observation_date, value FROM observations
  WHERE observation_date > CAST(DATE '2026-12-31' - INTERVAL 12 MONTH AS DATE)),
prior AS (
  SELECT series_id, CAST(observation_date + INTERVAL 12 MONTH AS DATE) AS observation_date, value AS prior_value
  FROM observations
  WHERE observation_date > CAST(DATE '2026-12-31' - INTERVAL 24 MONTH AS DATE)
    AND observation_date <= CAST(DATE '2026-12-31' - INTERVAL 12 MONTH AS DATE))
SELECT cur.series_id, cur.observation_date, cur.value, prior.prior_value,
       CASE WHEN prior.prior_value = 0 THEN NULL
            ELSE (cur.value - prior.prior_value) / prior.prior_value * 100 END AS yoy_pct
FROM cur JOIN prior USING (series_id, observation_date)
"""


# ---------------------------------------------------------------------------- latest rows

def _newest_first() -> list[Column]:
    return [F.col("observation_date").desc(), F.col("load_timestamp").desc_nulls_last(), F.col("value").desc_nulls_last()]


def _tier_filter(catalog: DataFrame, tier) -> DataFrame:
    return catalog if not tier else catalog.where(F.col("tier") == F.lit(int(tier)))


def latest_two(observations: DataFrame) -> DataFrame:
    """Newest and second-newest row per series: date, then load time, then value.

    ``row_number() <= 2`` lets Spark keep a local top-2 per series before the shuffle.
    """
    w = Window.partitionBy("series_id").orderBy(*_newest_first())
    top = observations.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    return top.groupBy("series_id").agg(
        F.max(F.when(F.col("rn") == 1, F.col("observation_date"))).alias("observation_date"),
        F.max(F.when(F.col("rn") == 1, F.col("value"))).alias("value"),
        F.max(F.when(F.col("rn") == 2, F.col("value"))).alias("prev_value"),
        F.max(F.when(F.col("rn") == 2, F.col("observation_date"))).alias("prev_date"),
        F.count(F.lit(1)).alias("rows_seen"),
    )


def latest_values(observations: DataFrame, catalog: DataFrame, tier=None) -> DataFrame:
    """Newest observation per catalog series with the previous value and the change, by tier."""
    lt = latest_two(observations)
    cat = _tier_filter(catalog, tier).select("series_id", "title", "units", "frequency", "tier")
    return lt.join(cat, "series_id").select(
        "series_id", "title", "units", "frequency", "tier", "observation_date", "value", "prev_value",
        (F.col("value") - F.col("prev_value")).alias("delta"),
    ).orderBy("tier", "series_id")


LATEST_VALUES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id
      ORDER BY observation_date DESC, load_timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM observations),
l AS (
  SELECT series_id,
         max(CASE WHEN rn = 1 THEN observation_date END) AS observation_date,
         max(CASE WHEN rn = 1 THEN value END) AS value,
         max(CASE WHEN rn = 2 THEN value END) AS prev_value
  FROM ranked WHERE rn <= 2 GROUP BY series_id)
SELECT l.series_id, c.title, c.units, c.frequency, c.tier, l.observation_date, l.value, l.prev_value,
       l.value - l.prev_value AS delta
FROM l JOIN series_catalog c USING (series_id)
ORDER BY c.tier, l.series_id
"""


def latest_observation(observations: DataFrame, catalog: DataFrame, tier=None) -> DataFrame:
    """The row at each series' latest date, with title and units (a combining aggregate)."""
    newest = observations.groupBy("series_id").agg(
        F.max(F.struct("observation_date", "load_timestamp", "value")).alias("m"))
    cat = _tier_filter(catalog, tier).select("series_id", "title", "units")
    return newest.join(cat, "series_id").select(
        "series_id", "title", "units", F.col("m.observation_date").alias("observation_date"), F.col("m.value").alias("value"))


LATEST_OBSERVATION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id
      ORDER BY observation_date DESC, load_timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM observations)
SELECT r.series_id, c.title, c.units, r.observation_date, r.value
FROM ranked r JOIN series_catalog c USING (series_id) WHERE rn = 1
"""


def indicator_snapshot(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog series: latest value and change, year-over-year change and 12-month mean at the latest date.

    Only the rows the latest date needs are joined: the rows on that date, one year
    before it, and within the trailing twelve months (as per-date sums).
    """
    lv = latest_values(observations, catalog).select("series_id", "observation_date", "value", "prev_value", "delta")
    at = lv.select("series_id", F.col("observation_date").alias("d"))
    cur = observations.join(at, (observations.series_id == at.series_id) & (observations.observation_date == at.d), "left_semi")
    yoy = yoy_change(cur.unionByName(
        observations.join(at, (observations.series_id == at.series_id)
                          & (observations.observation_date == F.add_months(at.d, -12)), "left_semi")))
    yoy = yoy.join(at, (yoy.series_id == at.series_id) & (yoy.observation_date == at.d), "left_semi") \
        .groupBy("series_id").agg(F.max("yoy_pct").alias("yoy_pct"))
    daily = _per_date(observations)
    window = daily.join(at, "series_id").where(
        (F.col("observation_date") >= F.add_months("d", -12)) & (F.col("observation_date") <= F.col("d")))
    avg12 = window.groupBy("series_id").agg(F.try_divide(F.sum("s"), F.sum("c").cast("double")).alias("avg_12m"))
    return lv.join(yoy, "series_id", "left").join(avg12, "series_id", "left").select(
        "series_id", "observation_date", "value", "prev_value", "delta", "yoy_pct", "avg_12m")


INDICATOR_SNAPSHOT_SQL = (
    "WITH lv AS (" + LATEST_VALUES_SQL.replace("ORDER BY c.tier, l.series_id", "") + "), y AS (" + YOY_CHANGE_SQL
    + "), ra AS (" + ROLLING_AVG_SQL + ")"
    """
SELECT lv.series_id, lv.observation_date, lv.value, lv.prev_value, lv.delta,
       (SELECT max(y.yoy_pct) FROM y WHERE y.series_id = lv.series_id AND y.observation_date = lv.observation_date) AS yoy_pct,
       (SELECT max(ra.avg_12m) FROM ra WHERE ra.series_id = lv.series_id AND ra.observation_date = lv.observation_date) AS avg_12m
FROM lv
""")


# ---------------------------------------------------------------------------- filters

def ingest_window(observations: DataFrame, mode: str = "incremental", as_of=DEFAULT_AS_OF, end=None) -> DataFrame:
    """Rows inside the ingestion window: as_of minus 60 days (3,650 for backfill) to end."""
    days = 3650 if mode == "backfill" else 60
    cond = F.col("observation_date") >= F.date_sub(_as_date(as_of), days)
    if end is not None:
        cond = cond & (F.col("observation_date") <= _as_date(end))
    return observations.where(cond).select("series_id", "observation_date", "value", "load_timestamp")


INGEST_WINDOW_SQL = """
SELECT series_id, observation_date, value, load_timestamp FROM observations
WHERE observation_date >= DATE '2026-12-31' - 60
"""


def _select_series(observations: DataFrame, series_ids) -> DataFrame:
    if series_ids is None:
        return observations.where(chosen_series(F.col("series_id")))
    if isinstance(series_ids, DataFrame):
        return observations.join(series_ids.select("series_id"), "series_id", "left_semi")
    return observations.where(F.col("series_id").isin(list(series_ids)))


def series_history(observations: DataFrame, series_ids=None, years: int = 5, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows of chosen series on or after as_of minus N calendar years, oldest first."""
    rows = _select_series(observations, series_ids)
    return rows.where(F.col("observation_date") >= F.add_months(_as_date(as_of), -12 * years)) \
        .select("series_id", "observation_date", "value").orderBy("observation_date", "series_id")


SERIES_HISTORY_SQL = """
SELECT series_id, observation_date, value FROM observations
WHERE (starts_with(series_id, 'YLD') OR ends_with(series_id, '00001'))
  AND observation_date >= CAST(DATE '2026-12-31' - INTERVAL 5 YEAR AS DATE)
ORDER BY observation_date, series_id
"""


# ---------------------------------------------------------------------------- wide views

def _grid(rows: DataFrame) -> DataFrame:
    """One row per (date present in any chosen series, chosen series): greatest value or NULL.

    The grid is the product of both lists by definition, each reduced to distinct values before; values join it by key.
    """
    values = rows.groupBy("observation_date", "series_id").agg(F.max("value").alias("value"))
    dates, ids = rows.select("observation_date").distinct(), rows.select("series_id").distinct()
    return ids.crossJoin(dates).join(values, ["observation_date", "series_id"], "left")


def pivot_series(observations: DataFrame, series_ids=None) -> DataFrame:
    """Long to wide over the chosen series, returned in long form (one wide row unfolded)."""
    return _grid(_select_series(observations, series_ids)).select("observation_date", "series_id", "value")


PIVOT_SERIES_SQL = """
WITH rows AS (SELECT * FROM observations WHERE starts_with(series_id, 'YLD') OR ends_with(series_id, '00001')),
dates AS (SELECT DISTINCT observation_date FROM rows),
ids AS (SELECT DISTINCT series_id FROM rows),
vals AS (SELECT observation_date, series_id, max(value) AS value FROM rows GROUP BY ALL)
SELECT d.observation_date, i.series_id, v.value
FROM dates d CROSS JOIN ids i LEFT JOIN vals v USING (observation_date, series_id)
"""


def _filled_change(grid: DataFrame, periods: int = 12) -> DataFrame:
    w = Window.partitionBy("series_id").orderBy("observation_date")
    filled = grid.withColumn("filled", F.last("value", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    earlier = F.lag("filled", periods).over(w)
    return filled.select(
        "observation_date", "series_id", "filled",
        (F.try_divide(F.col("filled") - earlier, earlier) * 100).alias("pct_change"))


def pct_change(observations: DataFrame, series_ids=None, periods: int = 12) -> DataFrame:
    """Percent change against ``periods`` positions earlier on the shared date grid, gaps forward-filled."""
    return _filled_change(_grid(_select_series(observations, series_ids)), periods)


def explorer_view(observations: DataFrame, series_ids=None, years: int = 5, as_of=DEFAULT_AS_OF,
                  periods: int = 12) -> DataFrame:
    """Chart data for the explorer: the last N years of chosen series, filled and with percent change."""
    rows = _select_series(observations, series_ids).where(
        F.col("observation_date") >= F.add_months(_as_date(as_of), -12 * years))
    return _filled_change(_grid(rows), periods)


_PCT_CHANGE_BODY = """
dates AS (SELECT DISTINCT observation_date FROM rows),
ids AS (SELECT DISTINCT series_id FROM rows),
vals AS (SELECT observation_date, series_id, max(value) AS value FROM rows GROUP BY ALL),
grid AS (SELECT d.observation_date, i.series_id, v.value
         FROM dates d CROSS JOIN ids i LEFT JOIN vals v USING (observation_date, series_id)),
f AS (SELECT observation_date, series_id,
             last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY observation_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
      FROM grid)
SELECT observation_date, series_id, filled,
       CASE WHEN lag(filled, 12) OVER w = 0 THEN NULL
            ELSE (filled - lag(filled, 12) OVER w) / lag(filled, 12) OVER w * 100 END AS pct_change
FROM f WINDOW w AS (PARTITION BY series_id ORDER BY observation_date)
"""

PCT_CHANGE_SQL = ("WITH rows AS (SELECT * FROM observations WHERE starts_with(series_id, 'YLD') "
                  "OR ends_with(series_id, '00001')),") + _PCT_CHANGE_BODY

EXPLORER_VIEW_SQL = ("WITH rows AS (SELECT * FROM observations WHERE (starts_with(series_id, 'YLD') "
                     "OR ends_with(series_id, '00001')) AND observation_date >= "
                     "CAST(DATE '2026-12-31' - INTERVAL 5 YEAR AS DATE)),") + _PCT_CHANGE_BODY
