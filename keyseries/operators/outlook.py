"""Where series are heading: forecasts with bounds, and one index of what all series have in common."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyseries.operators.signals import filled_periods, monthly_values, period_start

#: Filled periods that a series needs for a forecast, and those whose mean counts as its usual level.
LEAST_PERIODS, LEVEL_PERIODS = 36, 12
#: Share of past errors below each bound.
BOUNDS = [0.1, 0.9]
INDEX_MONTHS = 60


def forecast_series(observations: DataFrame, catalog: DataFrame, horizon: int = 12) -> DataFrame:
    """The next ``horizon`` periods of every catalog series, with bounds that should hold four values in five.

    For each series and step, history shows which part of the distance to its usual level a value makes up in so many
    periods. That part, between none and all, gives the forecast; the errors it would have made in the past give the bounds.
    """
    by_period = Window.partitionBy("series_id").orderBy("period")
    later = F.array(*(F.first("value").over(by_period.rangeBetween(h, h)) for h in range(1, horizon + 1)))
    rows = filled_periods(observations, catalog).select(
        "series_id", "letter", "period", "value", later.alias("later"),
        (F.avg("value").over(by_period.rowsBetween(1 - LEVEL_PERIODS, 0)) - F.col("value")).alias("pull"))
    last = rows.groupBy("series_id", "letter").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("period", "value", "pull")).alias("last")) \
        .where(F.col("n") >= LEAST_PERIODS).select("series_id", "letter", "last.*")

    pairs = rows.select("series_id", "pull", "value", F.posexplode("later").alias("step", "then")).where("then IS NOT NULL") \
        .select("series_id", (F.col("step") + 1).alias("step"), "pull", (F.col("then") - F.col("value")).alias("move"))
    part = F.coalesce(F.try_divide(F.sum(F.col("pull") * F.col("move")), F.sum(F.col("pull") * F.col("pull"))), F.lit(0.0))
    parts = pairs.groupBy("series_id", "step").agg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)).alias("part"))
    errors = pairs.join(parts, ["series_id", "step"]).groupBy("series_id", "step", "part").agg(
        F.percentile_approx(F.col("move") - F.col("part") * F.col("pull"), BOUNDS, 1000).alias("error"))

    # A series with holes may have no two values so many periods apart; it then stays where it is, within the widest bounds.
    widest = Window.partitionBy("series_id")
    steps = last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).join(errors, ["series_id", "step"], "left")
    forecast = F.col("value") + F.coalesce("part", F.lit(0.0)) * F.col("pull")
    low = F.coalesce(F.col("error")[0], F.min(F.col("error")[0]).over(widest), F.lit(0.0))
    high = F.coalesce(F.col("error")[1], F.max(F.col("error")[1]).over(widest), F.lit(0.0))
    return steps.select("series_id", "step", period_start(F.col("letter"), (F.col("period") + F.col("step")).cast("int")).alias("period_start"),
                        forecast.alias("forecast"), (forecast + F.least(low, F.lit(0.0))).alias("low"),
                        (forecast + F.greatest(high, F.lit(0.0))).alias("high"))


def yearly_changes(observations: DataFrame, catalog: DataFrame, last_month: date, months: int = INDEX_MONTHS) -> DataFrame:
    """series_id and its ``months`` changes against a year before, oldest first, standardised to mean 0 and length 1.

    A month without a value takes the last earlier one. Series that lack a change, or whose changes are all equal, are left out.
    """
    end = last_month.year * 12 + last_month.month - 1
    start = end - months - 11
    by_month = Window.partitionBy("series_id").orderBy("number")
    values = monthly_values(observations.join(catalog.select("series_id"), "series_id", "left_semi")).select(
        "series_id", "value", (F.year("month") * 12 + F.month("month") - 1).alias("number")).where(F.col("number") <= end)
    until = F.coalesce(F.lead("number").over(by_month) - 1, F.lit(end))
    filled = values.withColumn("until", until).where(F.col("until") >= start).select(
        "series_id", "value", F.explode(F.sequence(F.greatest("number", F.lit(start)), F.col("until"))).alias("number"))
    changes = filled.withColumn("change", F.col("value") - F.lag("value", 12).over(by_month)).where("change IS NOT NULL")
    series = changes.groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("number", "change"))).alias("c"), F.avg("change").alias("mean"),
        (F.stddev_pop("change") * months ** 0.5).alias("length"), (F.max("change") - F.min("change")).alias("range"))
    return series.where((F.size("c") == months) & (F.col("range") > 1e-6)).select(
        "series_id", F.transform("c", lambda x: (x["change"] - F.col("mean")) / F.col("length")).alias("changes"))


def activity_index(observations: DataFrame, catalog: DataFrame, last_month: date, months: int = INDEX_MONTHS) -> DataFrame:
    """The common movement of all catalog series: the index whose squared correlation with their changes is greatest.

    It is the first principal component. Spark adds up the products of every two months over all series; only that table,
    whose size is fixed by the number of months, is solved on the driver.
    """
    spark = observations.sparkSession
    rows = yearly_changes(observations, catalog, last_month, months).select("changes", F.posexplode("changes").alias("at", "own"))
    sums = rows.groupBy("at").agg(F.count(F.lit(1)).alias("n"), F.sum("own").alias("own"),
                                  *(F.sum(F.col("own") * F.col("changes")[k]).alias(f"m{k}") for k in range(months))).orderBy("at").collect()
    schema = "month date, activity_index double, series_count long, explained double"
    if not sums or sums[0].n < 2:
        return spark.createDataFrame([], schema)
    n, sizes, vectors = sums[0].n, *np.linalg.eigh(np.array([r[3:] for r in sums]))
    index = vectors[:, -1] - vectors[:, -1].mean()
    index *= (1 if index @ [r.own for r in sums] >= 0 else -1) / index.std(ddof=1)
    first = last_month.year * 12 + last_month.month - months
    return spark.createDataFrame([(date((first + k) // 12, (first + k) % 12 + 1, 1), float(v), n, float(sizes[-1] / n))
                                  for k, v in enumerate(index)], schema)
