"""Quality checks on both sides of every threshold, and the findings list of one run."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from keyseries.operators import quality as Q

D = dt.date
T = dt.datetime
OBS = "series_id string, observation_date date, value double, load_timestamp timestamp"
CONFIG = ("series_id string, source_series_id string, title string, units string, frequency string, "
          "seasonal_adjustment string, tier int, source string, description string, category string, ordinal bigint")
CATALOG = ("series_id string, title string, category string, frequency string, units string, seasonal_adjustment string, "
           "tier int, source string, notes string, created_at timestamp")
STATS = "run_id string, series_id string, rows_fetched bigint, rows_processed bigint, outcome string, error string"
LOG = "run_id string, mode string"


def _config(spark, ids):
    return spark.createDataFrame([(s, None, s, "u", "Monthly", None, 1, "FRED", None, None, i) for i, s in enumerate(ids)], CONFIG)


def _catalog(spark, rows):
    return spark.createDataFrame([(s, s, "core", f, "u", None, 1, "FRED", None, None) for s, f in rows], CATALOG)


def test_freshness_boundary_and_missing_rows(spark):
    as_of = D(2026, 12, 31)
    obs = spark.createDataFrame([("M90", as_of - dt.timedelta(days=90), 1.0, None),
                                 ("M91", as_of - dt.timedelta(days=91), None, None),
                                 ("D11", as_of - dt.timedelta(days=11), 1.0, None)], OBS)
    cat = _catalog(spark, [("M90", "Monthly"), ("M91", " monthly"), ("D11", "Daily"), ("EMPTY", "Weekly"), ("UNCONF", "Daily")])
    got = {r.series_id: r for r in Q.check_freshness(_config(spark, ["M90", "M91", "D11", "EMPTY"]), cat, obs, as_of).collect()}
    assert set(got) == {"M91", "D11", "EMPTY"}
    assert (got["M91"].code, got["M91"].age_days, got["M91"].threshold_days) == ("stale_series_data", 91, 90)
    assert got["EMPTY"].code == "series_has_no_observations" and got["EMPTY"].age_days is None


@pytest.mark.parametrize("prev,latest,expected", [
    (1.0, 2.0, None), (1.0, 2.5, 150.0), (0.05, 9.0, None), (1.0, -1.0, 200.0), (None, 5.0, None), (2.0, None, None),
])
def test_rapid_change_thresholds(spark, prev, latest, expected):
    obs = spark.createDataFrame([("S", D(2024, 1, 1), prev, None), ("S", D(2024, 2, 1), latest, None),
                                 ("S", D(2023, 1, 1), 1000.0, None)], OBS)
    got = [r.pct_change for r in Q.check_rapid_change(_config(spark, ["S"]), obs).collect()]
    assert got == ([] if expected is None else [expected])


def test_rapid_change_needs_two_rows(spark):
    obs = spark.createDataFrame([("S", D(2024, 1, 1), 1.0, None)], OBS)
    assert Q.check_rapid_change(_config(spark, ["S"]), obs).count() == 0


def test_missing_series_for_backfill_only(spark):
    cfg = _config(spark, ["A", "B", "C"])
    stats = spark.createDataFrame([("r1", "A", 5, 5, "ok", None), ("r1", "B", 0, 0, "ok", None),
                                   ("r2", "A", 0, 0, "ok", None)], STATS)
    log = spark.createDataFrame([("r1", "backfill"), ("r2", "incremental")], LOG)
    got = sorted((r.run_id, r.series_id, r.rows_fetched) for r in Q.check_missing_series(cfg, stats, log).collect())
    assert got == [("r1", "B", 0), ("r1", "C", 0)]


def test_no_new_rows_warns_once_without_critical(spark):
    cfg = _config(spark, ["A"])
    stats = spark.createDataFrame([("r2", "A", 0, 0, "ok", None), ("r2", "UNCONF", 9, 9, "ok", None),
                                   ("r3", "A", 4, 4, "ok", None)], STATS)
    log = spark.createDataFrame([("r2", "incremental"), ("r3", "incremental"), ("r4", "incremental"), ("r1", "backfill")], LOG)
    got = sorted((r.run_id, r.severity, r.series_id, r.total_fetched) for r in Q.check_no_new_rows(cfg, stats, log).collect())
    assert got == [("r2", "warning", None, 0), ("r4", "warning", None, 0)]


def test_duplicates_count_exact_repeats(spark):
    obs = spark.createDataFrame([("S", D(2024, 1, 1), 1.0, None), ("S", D(2024, 1, 1), 1.0, None),
                                 ("S", D(2024, 1, 1), 2.0, None), ("S", D(2024, 2, 1), 1.0, None)], OBS)
    got = [(r.observation_date, r.duplicate_count, r.severity) for r in Q.check_duplicates(obs).collect()]
    assert got == [(D(2024, 1, 1), 3, "critical")]


def test_quality_checks_order_and_metadata(spark):
    as_of = D(2026, 12, 31)
    obs = spark.createDataFrame([("A", D(2026, 12, 1), 1.0, None), ("A", D(2026, 12, 1), 1.0, None),
                                 ("A", D(2026, 12, 2), 3.0, None)], OBS)
    cfg = _config(spark, ["B", "A"])
    cat = _catalog(spark, [("A", "Monthly"), ("B", "Monthly")])
    stats = spark.createDataFrame([("r1", "A", 3, 3, "ok", None)], STATS)
    rows = Q.quality_checks(cfg, cat, obs, stats, "r1", "backfill", as_of).orderBy("seq").collect()
    assert [(r.seq, r.check_order, r.code, r.series_id) for r in rows] == [
        (1, 1, "missing_series_data", "B"), (2, 3, "duplicate_observations", "A"),
        (3, 4, "series_has_no_observations", "B"), (4, 5, "rapid_change_detected", "A")]
    assert json.loads(rows[0].metadata) == {"mode": "backfill", "rows_fetched": 0}
    assert json.loads(rows[3].metadata) == {"pct_change": 200.0}
    inc = Q.quality_checks(cfg, cat, obs, spark.createDataFrame([], STATS), "r9", "incremental", as_of).orderBy("seq").collect()
    assert (inc[0].code, json.loads(inc[0].metadata)) == ("incremental_no_new_rows", {"mode": "incremental", "total_fetched": 0})


def test_stamped_findings_have_stable_ids(spark):
    obs = spark.createDataFrame([("A", D(2024, 1, 1), 1.0, None), ("A", D(2024, 1, 1), 1.0, None),
                                 ("A", D(2024, 2, 1), 1.0, None), ("A", D(2024, 2, 1), 1.0, None)], OBS)
    cfg, cat = _config(spark, ["A"]), _catalog(spark, [("A", "Monthly")])
    stats = spark.createDataFrame([], STATS)
    one = Q.stamp_findings(Q.quality_checks(cfg, cat, obs, stats, "r", "incremental")).collect()
    two = Q.stamp_findings(Q.quality_checks(cfg, cat, obs, stats, "r", "incremental")).collect()
    assert sorted(r.report_id for r in one) == sorted(r.report_id for r in two)
    assert len({r.report_id for r in one}) == len(one)
    assert "duplicate observations for A: 2 rows on 2024-01-01" in {r.message for r in one}
    stale = next(r for r in one if r.code == "stale_series_data")
    assert stale.message == "stale series data for A: newest value is 1064 days old, 90 allowed"


def test_check_constraints_rules(spark):
    obs = spark.createDataFrame([("A", D(2024, 1, 1), 1.0, None), ("A", D(2024, 1, 1), 2.0, None), ("Z", D(2024, 1, 1), 1.0, None)], OBS)
    cat = _catalog(spark, [("A", "Monthly")])
    dq = spark.createDataFrame([("f1", "ghost", T(2026, 1, 1), "info", "c", None, "m", None)],
                               "report_id string, run_id string, finding_timestamp timestamp, severity string, code string, "
                               "series_id string, message string, metadata string")
    log = spark.createDataFrame([("r1", "incremental")], LOG)
    got = sorted((r.table_name, r.rule, r.key_text, r.rows) for r in Q.check_constraints(obs, cat, dq, log).collect())
    assert got == [("dq_report", "foreign_key", "ghost", 1), ("observations", "foreign_key", "Z", 1),
                   ("observations", "primary_key", "A|2024-01-01", 2)]
    valid = Q.valid_observations(obs, cat).collect()
    assert [(r.series_id, r.value) for r in valid] == [("A", 2.0)]
