"""Analytics on small hand-built series, including leap days, month ends, NULLs and repeats."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from keyseries.operators import analytics as A

D = dt.date
OBS = "series_id string, observation_date date, value double, load_timestamp timestamp"


def _obs(spark, rows):
    return spark.createDataFrame([(s, d, v, t) for s, d, v, t in rows], OBS)


def test_yoy_leap_day_looks_up_february_28(spark):
    df = _obs(spark, [("S", D(2023, 2, 28), 10.0, None), ("S", D(2024, 2, 28), 15.0, None), ("S", D(2024, 2, 29), 20.0, None)])
    got = sorted((r.observation_date, r.yoy_pct) for r in A.yoy_change(df).collect())
    assert got == [(D(2024, 2, 28), 50.0), (D(2024, 2, 29), 100.0)]


def test_yoy_keeps_prior_sign_and_drops_zero_or_null_prior(spark):
    df = _obs(spark, [("A", D(2023, 1, 1), -10.0, None), ("A", D(2024, 1, 1), -5.0, None),
                      ("B", D(2023, 1, 1), 0.0, None), ("B", D(2024, 1, 1), 5.0, None),
                      ("C", D(2023, 1, 1), None, None), ("C", D(2024, 1, 1), 5.0, None),
                      ("E", D(2023, 1, 1), 4.0, None), ("E", D(2024, 1, 1), None, None)])
    got = {r.series_id: r.yoy_pct for r in A.yoy_change(df).collect()}
    assert got == {"A": -50.0, "E": None}


def test_rolling_three_month_mean_clamps_month_end(spark):
    df = _obs(spark, [("S", D(2024, 2, 28), 1.0, None), ("S", D(2024, 2, 29), 2.0, None), ("S", D(2024, 5, 29), 4.0, None),
                      ("S", D(2024, 5, 31), 8.0, None), ("S", D(2024, 6, 1), 16.0, None)])
    got = [r.avg_3m for r in A.rolling_avg(df).orderBy("observation_date").collect()]
    assert got == pytest.approx([1.0, 1.5, 3.0, 14 / 3, 28 / 3])


def test_rolling_counts_repeats_and_ignores_nulls(spark):
    df = _obs(spark, [("S", D(2024, 1, 31), 2.0, None), ("S", D(2024, 1, 31), 4.0, None), ("S", D(2024, 2, 29), None, None)])
    got = sorted((r.observation_date, r.value, r.avg_12m) for r in A.rolling_avg(df).collect())
    assert got == [(D(2024, 1, 31), 2.0, 3.0), (D(2024, 1, 31), 4.0, 3.0), (D(2024, 2, 29), None, 3.0)]


def test_describe_interpolated_quartiles(spark):
    df = _obs(spark, [("S", D(2024, 1, i + 1), v, None) for i, v in enumerate([8.0, 1.0, 4.0, 2.0])]
              + [("N", D(2024, 1, 1), None, None), ("ONE", D(2024, 1, 1), 5.0, None)])
    got = {r.series_id: r for r in A.describe_series(df).collect()}
    s = got["S"]
    assert (s.n, s.min, s.q1, s.median, s.q3, s.max) == (4, 1.0, 1.75, 3.0, 5.0, 8.0)
    assert s.stddev == pytest.approx(3.095695936834452)
    assert got["N"].n == 0 and got["N"].q1 is None and got["N"].mean is None
    assert got["ONE"].stddev is None and got["ONE"].median == 5.0


def test_approx_quartiles_stay_within_rank_bound(spark):
    values = [float((i * 7919) % 1000) for i in range(5000)]
    df = _obs(spark, [("S", D(2000, 1, 1) + dt.timedelta(days=i), v, None) for i, v in enumerate(values)])
    r = A.approx_describe_series(df).collect()[0]
    ordered = sorted(values)
    for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
        exact = p * (len(values) - 1)
        ranks = [i for i, v in enumerate(ordered) if v == q]
        assert ranks and min(abs(i - exact) for i in ranks) <= 0.01 * len(values)


def test_latest_values_orders_ties_and_keeps_null(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    df = _obs(spark, [("S", D(2024, 1, 1), 1.0, t1), ("S", D(2024, 2, 1), 2.0, t1), ("S", D(2024, 2, 1), None, t2),
                      ("ONE", D(2024, 1, 1), 7.0, None), ("GONE", D(2024, 1, 1), 1.0, None)])
    cat = spark.createDataFrame([("S", "s", "u", "Monthly", 2), ("ONE", "o", "u", "Daily", 1), ("NEW", "n", "u", "Daily", 1)],
                                "series_id string, title string, units string, frequency string, tier int")
    got = {r.series_id: r for r in A.latest_values(df, cat).collect()}
    assert set(got) == {"S", "ONE"}
    assert (got["S"].value, got["S"].prev_value, got["S"].delta) == (None, 2.0, None)
    assert (got["ONE"].prev_value, got["ONE"].delta) == (None, None)
    assert [r.series_id for r in A.latest_values(df, cat, tier=1).collect()] == ["ONE"]


def test_pct_change_is_positional_on_shared_grid_with_fill(spark):
    rows = [("YLDA", D(2020, 1, 1) + dt.timedelta(days=i), float(i + 1), None) for i in range(14)]
    rows = [r for r in rows if r[1] != D(2020, 1, 13)]
    rows += [("X00001", D(2020, 1, 13), 5.0, None)]
    out = {(r.series_id, r.observation_date): r for r in A.pct_change(_obs(spark, rows)).collect()}
    assert len(out) == 28
    assert out[("YLDA", D(2020, 1, 13))].filled == 12.0
    assert out[("YLDA", D(2020, 1, 13))].pct_change == pytest.approx((12.0 - 1.0) / 1.0 * 100)
    assert out[("YLDA", D(2020, 1, 14))].pct_change == pytest.approx((14.0 - 2.0) / 2.0 * 100)
    assert out[("X00001", D(2020, 1, 12))].filled is None
    assert out[("X00001", D(2020, 1, 14))].filled == 5.0 and out[("X00001", D(2020, 1, 14))].pct_change is None


def test_recent_yoy_maps_prior_leap_day_forward(spark):
    df = _obs(spark, [("S", D(2024, 2, 29), 10.0, None), ("S", D(2025, 2, 28), 12.0, None), ("S", D(2024, 3, 1), 0.0, None),
                      ("S", D(2025, 3, 1), 3.0, None)])
    got = sorted((r.observation_date, r.prior_value, r.yoy_pct) for r in A.recent_yoy(df, as_of=D(2025, 12, 31)).collect())
    assert got == [(D(2025, 2, 28), 10.0, pytest.approx(20.0)), (D(2025, 3, 1), 0.0, None)]


def test_quartiles_of_a_series_with_most_rows_equal_a_sorted_list(spark):
    rng = random.Random(3)
    values = [rng.gauss(0, 1) ** 3 for _ in range(3000)] + [5.0] * 500 + [1e9, -1e7]
    df = _obs(spark, [("HOT", D(2024, 1, 1), v, None) for v in values] + [("ONE", D(2024, 1, 1), 2.0, None), ("NONE", D(2024, 1, 1), None, None)])
    got = {r.series_id: (r.n, r.q1, r.median, r.q3) for r in A.describe_series(df).collect()}
    assert got["HOT"] == pytest.approx((len(values), *statistics.quantiles(values, n=4, method="inclusive")))
    assert got["ONE"] == (1, 2.0, 2.0, 2.0) and got["NONE"] == (0, None, None, None)


def test_grid_holds_every_date_of_thousands_of_series(spark):
    rows = [(f"S{i:04d}", D(2024, 1, 1 + i % 3), float(i), None) for i in range(3000)] + [("S0000", D(2024, 1, 1), 7.0, None)]
    got = {(r.observation_date.day, r.series_id): r.value for r in A.pivot_series(_obs(spark, rows), [r[0] for r in rows]).collect()}
    assert len(got) == 9000
    assert (got[1, "S0000"], got[2, "S0000"], got[2, "S0001"]) == (7.0, None, 1.0)
