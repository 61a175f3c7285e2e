"""Stored tables after interrupted writes, and exact round trips of awkward text. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from keyseries import versions
from keyseries.operators import alerts as A
from keyseries.operators import changes as X
from keyseries.operators import quality as Q
from keyseries.plans import store
from keyseries.tables import SCHEMAS

D = dt.date


AT = dt.datetime(2026, 1, 1)


def observed(spark, *rows):
    return spark.createDataFrame([(series, day, value, AT) for series, day, value in rows], SCHEMAS["observations"])


def rows_of(spark, path):
    return sorted(tuple(r)[:3] for r in store.read_observations(spark, path).collect())


def test_a_change_that_stops_before_its_end_changes_nothing(spark, scratch):
    path = f"{scratch}/obs"
    store.store_observations(observed(spark, ("a", D(2025, 1, 1), 1.0), ("a", D(2026, 1, 1), 2.0)), path)
    change = observed(spark, ("a", D(2026, 1, 1), 3.0), ("b", D(2026, 2, 1), 5.0))
    old, new = rows_of(spark, path), [("a", D(2025, 1, 1), 1.0), ("a", D(2026, 1, 1), 3.0), ("b", D(2026, 2, 1), 5.0)]
    store.apply_change(spark, path, change, X.upsert_observations)
    assert rows_of(spark, path) == new
    # Stopped at the last step: all files are there, only the marker is missing.
    os.remove(f"{path}/change-000000002-parts/_SUCCESS")
    assert rows_of(spark, path) == old
    store.apply_change(spark, path, change, X.upsert_observations)
    store.apply_change(spark, path, change, X.upsert_observations)
    assert rows_of(spark, path) == new


def test_changes_are_taken_back_one_by_one(spark, scratch):
    path = f"{scratch}/obs"
    states = []
    for value in (1.0, 2.0, 3.0):
        change = observed(spark, ("a", D(2026, 1, 1), value), ("a", D(2020 + int(value), 1, 1), value))
        if states:
            store.apply_change(spark, path, change, X.upsert_observations)
        else:
            store.store_observations(change, path)
        states.append(rows_of(spark, path))
    for before in reversed(states[:-1]):
        versions.undo(spark, path)
        assert rows_of(spark, path) == before
    with pytest.raises(ValueError):
        versions.undo(spark, path)
    store.apply_change(spark, path, observed(spark, ("a", D(2026, 1, 1), 2.0), ("a", D(2022, 1, 1), 2.0)), X.upsert_observations)
    assert rows_of(spark, path) == states[1]


def test_a_stopped_first_write_leaves_no_table(spark, scratch):
    path = f"{scratch}/obs"
    store.store_observations(observed(spark, ("a", D(2025, 1, 1), 1.0)), path)
    os.remove(f"{path}/change-000000001-all/_SUCCESS")
    assert not versions.exists(spark, path)
    store.store_observations(observed(spark), path)
    assert versions.exists(spark, path) and rows_of(spark, path) == []


def test_storing_observations_again_leaves_no_old_year(spark, scratch):
    two = observed(spark, ("a", D(2025, 1, 1), 1.0), ("a", D(2026, 1, 1), 2.0))
    store.store_observations(two, f"{scratch}/obs")
    store.store_observations(two.limit(1), f"{scratch}/obs")
    assert store.read_observations(spark, f"{scratch}/obs").count() == 1


def test_csv_keeps_every_text(spark, scratch):
    texts = [None, "", " a ", "\\N", "\\\\N", "\\", 'say "x", y', "two\nlines", "ends\n", "é"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
    back = store.read_csv(spark, store.export_csv(df, f"{scratch}/csv"), df.schema)
    assert [r.t for r in back.orderBy("n").collect()] == texts


def test_a_rule_on_any_severity_fires(spark):
    at = dt.datetime(2026, 1, 1)
    log = spark.createDataFrame([("r1", at)], "run_id string, run_timestamp timestamp")
    found = spark.createDataFrame([("r1", "fatal")], "run_id string, severity string")
    rule = ("x", True, None, None, None, ("dq_count", None, "fatal", 1.0, ">=", None, None))
    rules = spark.createDataFrame([rule], SCHEMAS["alert_rules"])
    assert [(r.run_id, r["count"]) for r in A.alert_dq_count(log, found, rules).collect()] == [("r1", 1)]
    assert A.enabled_rules(rules).first().description is None


def test_repairing_one_repeated_date_keeps_the_id_of_another(spark):
    at = dt.datetime(2026, 1, 1)

    def ids(*days):
        obs = spark.createDataFrame([("a", D(2026, 1, d), 1.0, at) for d in days for _ in range(2)], SCHEMAS["observations"])
        empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("series_config", "series_catalog", "run_series_stats")}
        found = Q.quality_checks(empty["series_config"], empty["series_catalog"], obs, empty["run_series_stats"], "r", "incremental")
        return {r.metadata: r.report_id for r in Q.stamp_findings(found.where(F.col("check_order") == 3)).collect()}

    both, one = ids(1, 2), ids(2)
    assert len(set(both.values())) == 2 and one.items() <= both.items()
