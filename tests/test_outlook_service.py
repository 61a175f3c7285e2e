"""Forecasts, the activity index and the service's targets. Small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyseries.operators import outlook, service
from keyseries.operators.signals import filled_periods, frequency_letter, period_number
from keyseries.tables import SCHEMAS, read_table

D = dt.date
CATALOG = "series_id string, frequency string"


def test_forecasts_hold_on_removed_periods(spark, sf01):
    observations, catalog = read_table(spark, sf01, "observations"), read_table(spark, sf01, "series_catalog")
    filled = filled_periods(observations, catalog)
    place = F.row_number().over(Window.partitionBy("series_id").orderBy(F.desc("period")))
    cut = filled.withColumn("place", place).where("place = 12").select("series_id", F.col("period").alias("cut"))
    period = period_number(frequency_letter(), F.col("observation_date"))
    known = observations.join(catalog.select("series_id", "frequency"), "series_id").join(cut, "series_id").where(period < F.col("cut"))
    made = outlook.forecast_series(known.select(observations.columns), catalog)
    last = filled.join(cut, "series_id").where("period < cut").groupBy("series_id").agg(
        F.max("period").alias("start"), F.max_by("value", "period").alias("last"))
    got = filled.join(last, "series_id").withColumn("step", F.col("period") - F.col("start")).join(made, ["series_id", "step"]).agg(
        F.count("*").alias("n"), F.avg((F.abs(F.col("forecast") - F.col("value")) <= F.abs(F.col("last") - F.col("value"))).cast("int")).alias("better"),
        F.avg(F.col("value").between(F.col("low"), F.col("high")).cast("int")).alias("inside")).first()
    assert got.n > 200 and got.better >= 0.4 and 0.65 <= got.inside <= 0.95, got
    assert made.where("forecast IS NULL OR low IS NULL OR high IS NULL OR forecast NOT BETWEEN low AND high").count() == 0


def test_forecast_of_a_series_with_few_or_scattered_values(spark):
    months = [D(2000 + n // 12, n % 12 + 1, 1) for n in range(0, 40 * 14, 14)]
    rows = [("scattered", d, float(n % 3), None) for n, d in enumerate(months)] + [("short", d, 1.0, None) for d in months[:35]]
    catalog = spark.createDataFrame([("scattered", "Monthly"), ("short", "Monthly"), ("none", "Daily")], CATALOG)
    got = outlook.forecast_series(spark.createDataFrame(rows, SCHEMAS["observations"]), catalog, 3).orderBy("step").collect()
    assert [(r.series_id, r.step, r.forecast, r.low, r.high) for r in got] == [("scattered", s, 0.0, 0.0, 0.0) for s in (1, 2, 3)]
    assert [r.period_start for r in got] == [D(2045, 8, 1), D(2045, 9, 1), D(2045, 10, 1)]


def test_index_equals_the_first_component(spark):
    random, months = np.random.default_rng(3), [D(2020 + n // 12, n % 12 + 1, 15) for n in range(80)]
    common, rows, table = random.normal(size=80).cumsum(), [], []
    for k in range(6):
        values = common * (k - 1.5) * 10 ** k + random.normal(size=80) * 10 ** k
        for n, day in enumerate(months):
            if n and n % (17 + k) == 0:  # a hole, which takes the value before
                values[n] = values[n - 1]
            else:
                rows.append((f"s{k}", day, float(values[n]), None))
        table.append((values[12:] - values[:-12])[-61:-1])
    rows += [("flat", d, 5.0, None) for d in months] + [("late", d, float(d.month), None) for d in months[30:]]
    catalog = spark.createDataFrame([(s, "m") for s in (*(f"s{k}" for k in range(6)), "flat", "late", "none")], CATALOG)
    observations = spark.createDataFrame(rows, SCHEMAS["observations"])
    got = outlook.activity_index(observations, catalog, D(2026, 7, 1)).orderBy("month").collect()
    index = np.array([r.activity_index for r in got])
    best = np.linalg.svd(np.corrcoef(table))[1][0] / 6
    mine = [np.corrcoef(index, changes)[0, 1] for changes in table]
    assert [got[0].month, got[-1].month, got[0].series_count] == [D(2021, 8, 1), D(2026, 7, 1), 6]
    assert np.isclose(np.square(mine).mean(), best) and np.isclose(got[0].explained, best) and np.mean(mine) >= 0
    assert np.isclose(index.mean(), 0) and np.isclose(index.std(ddof=1), 1)
    assert outlook.activity_index(observations, catalog.where("series_id = 's1'"), D(2026, 7, 1)).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_targets(spark, empty):
    requests = spark.createDataFrame([("complete",)] * 19 + [("failed",)], "state string")
    days = [D(2026, m, 1) for m in (1, 2, 4, 4)]  # March is missing, April is there twice
    observations = spark.createDataFrame([("s", d, 1.0, None) for d in days] + [("other", days[0], None, None)], SCHEMAS["observations"])
    log = spark.createDataFrame([("backfill", 120.0), ("backfill", 3.0), ("incremental", 29.5), ("Backfill", 900.0)], "mode string, duration_seconds double")
    catalog = spark.createDataFrame([("s", "Monthly")], CATALOG)
    tables = [t.limit(0) if empty else t for t in (requests, observations, catalog, log)]
    got = {r.metric: (r.value, r.target, r.met) for r in service.success_metrics(*tables).collect()}
    expected = {"request_success": (0.95, 0.95, True), "completeness": (0.75, 0.95, False), "duplicate_rate": (0.25, 0.0, False),
                "backfill_seconds": (120.0, 120.0, False), "incremental_seconds": (29.5, 30.0, True)}
    assert got == ({m: (None, t, None) for m, (_, t, _) in expected.items()} if empty else expected)


def test_requests_are_spread_over_days_by_quota(spark):
    config = [(f"s{n:02}", "shared" if n < 2 else None, None if n % 5 == 4 else n % 3, "bls ", n) for n in range(12)] + [("x", None, 1, "nobody", 12)]
    config = spark.createDataFrame(config, "series_id string, source_series_id string, tier int, source string, ordinal long").selectExpr(
        *(c if c in ("series_id", "source_series_id", "tier", "source", "ordinal") else f"cast(null as {SCHEMAS['series_config'][c].dataType.simpleString()}) {c}"
          for c in SCHEMAS["series_config"].names))
    seen = spark.createDataFrame([("s00", D(2026, 12, 30), 1.0, None), ("s03", D(2026, 3, 1), None, None)], SCHEMAS["observations"])
    got = service.plan_requests(config, seen, D(2026, 12, 31), {"BLS": 4}).orderBy("position").collect()
    old = D(2026, 12, 31) - dt.timedelta(3650)
    assert [(r.request_id, r.start_date, r.day) for r in got[:4]] == [("s06", old, 1), ("shared", old, 1), ("s03", D(2026, 3, 1), 1), ("s07", old, 1)]
    assert [r.day for r in got] == [1] * 4 + [2] * 4 + [3] * 3 and got[1].series_ids == ["s00", "s01"] and got[-1].tier is None
