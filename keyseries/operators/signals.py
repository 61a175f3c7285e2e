"""Gaps, comparisons and signals over the history of series, by the calendar periods that each series reports in.

Observations are first reduced to one row per series and period, so all windows here are bounded by the calendar,
however often a value was stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyseries.functions.scalars import strip_text
from keyseries.operators.changes import reduce_observations

#: A Monday. Weeks are counted from it.
FIRST_MONDAY = "1970-01-05"
#: Months in a period of each frequency that follows the months of the year.
MONTHS = {"m": 1, "q": 3, "a": 12}

INDICATOR = "YLDQ10D"
TRIGGER, SHORTFALL = 0.5, 1e-9
#: Values on each side that an outlier is compared with, and how many of their spreads it lies off.
NEIGHBOURS, SPREADS = 12, 10


def frequency_letter(frequency: str = "frequency") -> Column:
    """First letter of a frequency text, in any case and with blanks around it: d, w, m, q or a for the usual ones."""
    return F.lower(F.substring(strip_text(frequency), 1, 1))


def period_number(letter: Column, date: Column) -> Column:
    """The number of a date's period, consecutive within each frequency. NULL on weekends of daily series."""
    days = F.datediff(date, F.lit(FIRST_MONDAY).cast("date"))
    week, weekday = F.floor(days / 7), F.pmod(days, F.lit(7))
    number = F.when((letter == "d") & (weekday < 5), week * 5 + weekday).when(letter == "w", week)
    for name, months in MONTHS.items():
        number = number.when(letter == name, F.floor((F.year(date) * 12 + F.month(date) - 1) / months))
    return number.cast("int")


def period_start(letter: Column, number: Column) -> Column:
    """The first day of a period."""
    monday = F.lit(FIRST_MONDAY).cast("date")
    start = F.when(letter == "d", F.date_add(monday, (F.floor(number / 5) * 7 + F.pmod(number, F.lit(5))).cast("int"))) \
        .when(letter == "w", F.date_add(monday, number * 7))
    for name, months in MONTHS.items():
        month = number * months
        start = start.when(letter == name, F.make_date(F.floor(month / 12).cast("int"), F.pmod(month, F.lit(12)) + 1, F.lit(1)))
    return start


def filled_periods(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per catalog series and period that has a value: the mean of its non-NULL values."""
    letters = catalog.select("series_id", frequency_letter().alias("letter"))
    rows = observations.where(F.col("value").isNotNull()).join(letters, "series_id")
    period = period_number(F.col("letter"), F.col("observation_date"))
    return rows.groupBy("series_id", "letter", period.alias("period")).agg(F.avg("value").alias("value")).where("period IS NOT NULL")


def find_series_gaps(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every longest run of periods without a value between a series' first and last filled period.

    Days run from Monday to Friday, weeks from Monday to Sunday. Series with another frequency, or in no catalog, are
    left out.
    """
    filled, letter = filled_periods(observations, catalog), F.col("letter")
    before = F.lag("period").over(Window.partitionBy("series_id").orderBy("period"))
    gaps = filled.withColumn("before", before).where("period - before > 1")
    end = F.when(letter == "d", period_start(letter, F.col("period") - 1)).otherwise(F.date_sub(period_start(letter, F.col("period")), 1))
    return gaps.select("series_id", period_start(letter, F.col("before") + 1).alias("gap_start"), end.alias("gap_end"),
                       (F.col("period") - F.col("before") - 1).cast("long").alias("missing_periods"))


def monthly_values(observations: DataFrame) -> DataFrame:
    """Mean of each series' non-NULL values per calendar month, months by their first day. Equal values give just that value."""
    rows = observations.where(F.col("value").isNotNull())
    return rows.groupBy("series_id", F.trunc("observation_date", "month").alias("month")).agg(
        F.avg("value").alias("mean"), F.min("value").alias("low"), F.max("value").alias("high")).select(
        "series_id", "month", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.col("mean")).alias("value"))


def indicator_correlation(observations: DataFrame, catalog: DataFrame, indicator: str = INDICATOR) -> DataFrame:
    """Pearson correlation of every catalog series with one indicator, over the months in which both have a value.

    NULL with fewer than three such months, or if either side never changes in them.
    """
    months = monthly_values(observations)
    lead = months.where(F.col("series_id") == indicator).select("month", F.col("value").alias("lead"))
    # One series has at most one row a month, so the indicator's side is bounded by the calendar.
    others = months.where(F.col("series_id") != indicator).join(F.broadcast(lead), "month")
    both = others.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("months"), F.covar_pop("value", "lead").alias("covariance"),
        (F.stddev_pop("value") * F.stddev_pop("lead")).alias("deviations"),
        ((F.min("value") < F.max("value")) & (F.min("lead") < F.max("lead"))).alias("varies"))
    return catalog.where(F.col("series_id") != indicator).select("series_id").join(both, "series_id", "left").select(
        "series_id", F.coalesce("months", F.lit(0)).alias("months"),
        F.when((F.col("months") >= 3) & F.col("varies"), F.try_divide("covariance", "deviations")).alias("correlation"))


INDICATOR_CORRELATION_SQL = """
WITH m AS (SELECT series_id, date_trunc('month', observation_date) AS month,
                  CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS v
           FROM observations WHERE value IS NOT NULL GROUP BY ALL),
b AS (SELECT o.series_id, count(*) AS months,
             CASE WHEN count(*) >= 3 AND min(o.v) < max(o.v) AND min(i.v) < max(i.v) THEN corr(o.v, i.v) END AS correlation
      FROM m o JOIN m i ON i.month = o.month AND i.series_id = 'YLDQ10D' GROUP BY o.series_id)
SELECT c.series_id, coalesce(b.months, 0) AS months, b.correlation
FROM series_catalog c LEFT JOIN b USING (series_id) WHERE c.series_id <> 'YLDQ10D'
"""


def recession_signal(observations: DataFrame, catalog: DataFrame, series_ids: list[str] | None = None) -> DataFrame:
    """Months in which a rate's three-month average stands half a point or more above its low of the twelve months before.

    Default series: monthly ones in percent. A three-month average needs all three months; the low takes those
    averages that exist. Months without both give no row.
    """
    if series_ids is None:
        chosen = catalog.where((F.col("units") == "Percent") & (frequency_letter() == "m")).select("series_id")
        rows = observations.join(chosen, "series_id", "left_semi")
    else:
        rows = observations.where(F.col("series_id").isin(series_ids))
    by_month = Window.partitionBy("series_id").orderBy("number")
    three, year = by_month.rangeBetween(-2, 0), by_month.rangeBetween(-12, -1)
    averages = monthly_values(rows).withColumn("number", F.year("month") * 12 + F.month("month")) \
        .withColumn("avg_3m", F.when(F.count("value").over(three) == 3, F.avg("value").over(three)))
    return averages.withColumn("low_12m", F.min("avg_3m").over(year)).where("avg_3m IS NOT NULL AND low_12m IS NOT NULL").select(
        "series_id", "month", "avg_3m", "low_12m", (F.col("avg_3m") - F.col("low_12m") > TRIGGER - SHORTFALL).alias("triggered"))


RECESSION_SIGNAL_SQL = """
WITH m AS (SELECT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month, avg(value) AS v
           FROM observations JOIN series_catalog USING (series_id)
           WHERE value IS NOT NULL AND units = 'Percent' AND left(lower(trim(frequency)), 1) = 'm' GROUP BY ALL),
a AS (SELECT m.series_id, m.month, avg(p.v) AS avg_3m
      FROM m JOIN m p ON p.series_id = m.series_id AND p.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month
      GROUP BY ALL HAVING count(*) = 3)
SELECT a.series_id, a.month, a.avg_3m, min(p.avg_3m) AS low_12m, a.avg_3m - min(p.avg_3m) > 0.5 - 1e-9 AS triggered
FROM a JOIN a p ON p.series_id = a.series_id AND p.month >= a.month - INTERVAL 12 MONTH AND p.month < a.month
GROUP BY a.series_id, a.month, a.avg_3m
"""


def find_outliers(observations: DataFrame) -> DataFrame:
    """Values far from what their neighbours suggest, anywhere in a series' history.

    Neighbours are the ``NEIGHBOURS`` values before and after by date. A value stands out when its distance from their median
    is more than ``SPREADS`` times their median distance from it. Values with fewer than ``NEIGHBOURS`` of them are not judged.
    """
    def bind(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use(value)`` with the value worked out once for a row, however often it is used."""
        return F.get(F.transform(F.array(value), use), 0)

    def median(values: Column) -> Column:
        middle = [F.floor((F.size(values) - k) / 2).cast("int") for k in (1, 0)]
        return bind(F.sort_array(values), lambda ordered: (F.get(ordered, middle[0]) + F.get(ordered, middle[1])) / 2)

    def judged(expected: Column) -> Column:
        spread = median(F.transform("near", lambda v: F.abs(v - expected)))
        return F.struct(expected.alias("expected"), spread.alias("spread"))

    by_date = Window.partitionBy("series_id").orderBy("observation_date")
    before, after = (F.collect_list("value").over(by_date.rowsBetween(*rows)) for rows in ((-NEIGHBOURS, -1), (1, NEIGHBOURS)))
    rows = reduce_observations(observations).where("value IS NOT NULL").withColumn("near", F.concat(before, after))
    rows = rows.where(F.size("near") >= NEIGHBOURS).select("series_id", "observation_date", "value", bind(median(F.col("near")), judged).alias("j"))
    distance, spread = F.abs(F.col("value") - F.col("j.expected")), F.col("j.spread")
    return rows.where(distance - SPREADS * spread > 1e-6).select(
        "series_id", "observation_date", "value", "j.expected", "j.spread", F.try_divide(distance, spread).alias("score"))


FIND_OUTLIERS_SQL = """
WITH r AS (SELECT series_id, observation_date, value FROM (
             SELECT *, row_number() OVER (PARTITION BY series_id, observation_date
                                          ORDER BY load_timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM observations)
           WHERE rn = 1 AND value IS NOT NULL),
n AS (SELECT *, list(value) OVER (PARTITION BY series_id ORDER BY observation_date
                                  ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING EXCLUDE CURRENT ROW) AS near FROM r),
m AS (SELECT *, list_median(near) AS expected FROM n WHERE len(near) >= 12),
d AS (SELECT *, list_median(list_transform(near, lambda v: abs(v - expected))) AS spread FROM m)
SELECT series_id, observation_date, value, expected, spread,
       CASE WHEN spread > 0 THEN abs(value - expected) / spread END AS score
FROM d WHERE abs(value - expected) - 10 * spread > 0.000001
"""
