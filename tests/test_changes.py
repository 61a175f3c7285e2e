"""Upserts and revision replay against brute-force Python versions, plus idempotence properties."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyseries.operators import changes as X

D = dt.date
T = dt.datetime
OBS = "series_id string, observation_date date, value double, load_timestamp timestamp"
REV = "batch_id string, series_id string, observation_date date, value double, load_timestamp timestamp"


def _rank(lt, value):
    """Sort key of the 'latest row' rule: greater load time (NULL oldest), then greater value (NULL lowest)."""
    return (lt is not None, lt or T.min, value is not None, value if value is not None else 0.0)


def _reduce(rows):
    best = {}
    for s, d, v, t in rows:
        k = (s, d)
        if k not in best or _rank(t, v) > _rank(best[k][1], best[k][0]):
            best[k] = (v, t)
    return best


def brute_upsert(stored, batch):
    table = _reduce(stored)
    table.update(_reduce(batch))
    return table


def _table(df):
    return {(r.series_id, r.observation_date): (r.value, r.load_timestamp) for r in df.collect()}


def test_upsert_overwrites_with_null_and_refreshes_time(spark):
    stored = spark.createDataFrame([("GDP", D(2024, 1, 1), 22500.0, T(2026, 1, 1)), ("GDP", D(2024, 4, 1), 1.0, None)], OBS)
    batch = spark.createDataFrame([("GDP", D(2024, 1, 1), 22520.5, T(2026, 2, 1)), ("GDP", D(2024, 4, 1), None, T(2026, 2, 1)),
                                   ("GDP", D(2024, 7, 1), 3.0, T(2026, 2, 1))], OBS)
    got = _table(X.upsert_observations(stored, batch))
    assert got == {("GDP", D(2024, 1, 1)): (22520.5, T(2026, 2, 1)), ("GDP", D(2024, 4, 1)): (None, T(2026, 2, 1)),
                   ("GDP", D(2024, 7, 1)): (3.0, T(2026, 2, 1))}


def test_empty_batch_returns_reduced_target(spark):
    stored = spark.createDataFrame([("A", D(2024, 1, 1), 1.0, T(2026, 1, 1)), ("A", D(2024, 1, 1), 2.0, T(2026, 1, 1))], OBS)
    got = _table(X.upsert_observations(stored, spark.createDataFrame([], OBS)))
    assert got == {("A", D(2024, 1, 1)): (2.0, T(2026, 1, 1))}


keys = st.tuples(st.sampled_from(["A", "B"]), st.sampled_from([D(2024, 1, 1), D(2024, 2, 1), D(2025, 1, 1)]))
values = st.one_of(st.none(), st.sampled_from([0.0, 1.0, -2.5, 3.0]))
times = st.one_of(st.none(), st.sampled_from([T(2026, 1, 1), T(2026, 1, 2), T(2026, 1, 3)]))
obs_rows = st.lists(st.tuples(keys, values, times).map(lambda x: (x[0][0], x[0][1], x[1], x[2])), max_size=8)
rev_rows = st.lists(st.tuples(st.sampled_from(["rev-1", "rev-2", "rev-3"]), keys, values, times)
                    .map(lambda x: (x[0], x[1][0], x[1][1], x[2], x[3])), max_size=10)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=obs_rows, batch=obs_rows)
def test_upsert_matches_brute_force_and_is_idempotent(spark, stored, batch):
    s = spark.createDataFrame(stored, OBS)
    b = spark.createDataFrame(batch, OBS)
    once = X.upsert_observations(s, b)
    assert _table(once) == brute_upsert(stored, batch)
    assert _table(X.upsert_observations(once, b)) == _table(once)
    assert once.count() == len(_table(once))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=obs_rows, revisions=rev_rows)
def test_revision_replay_equals_sequential_batches(spark, stored, revisions):
    s = spark.createDataFrame(stored, OBS)
    r = spark.createDataFrame([(b, sid, d, v, t) for b, sid, d, v, t in revisions], REV)
    got = _table(X.apply_revision_log(s, r))
    # Apply batches one at a time in batch id order; a batch row wins over a stored base
    # row, and over an earlier revision unless that one has a later load time.
    table = {k: (v, t, None) for k, (v, t) in _reduce(stored).items()}
    for b in sorted({x[0] for x in revisions}):
        for k, (v, t) in _reduce([x[1:] for x in revisions if x[0] == b]).items():
            old = table.get(k)
            if old is None or old[2] is None or (t is not None, t or T.min) >= (old[1] is not None, old[1] or T.min):
                table[k] = (v, t, b)
    assert got == {k: (v, t) for k, (v, t, _) in table.items()}
    assert _table(X.apply_revision_log(X.apply_revision_log(s, r), r)) == got


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=obs_rows, revisions=rev_rows)
def test_revision_counts_match_sequential_upserts(spark, stored, revisions):
    s = spark.createDataFrame(stored, OBS)
    r = spark.createDataFrame([(b, sid, d, v, t) for b, sid, d, v, t in revisions], REV)
    got = {row.batch_id: (row.keys, row.inserted, row.updated, row.changed) for row in X.revision_counts_by_run(s, r).collect()}
    table = {k: v for k, (v, _) in _reduce(stored).items()}
    expected = {}
    for b in sorted({x[0] for x in revisions}):
        batch = _reduce([x[1:] for x in revisions if x[0] == b])
        ins = sum(1 for k in batch if k not in table)
        upd = len(batch) - ins
        chg = sum(1 for k, (v, _) in batch.items() if k in table and table[k] != v)
        expected[b] = (len(batch), ins, upd, chg)
        table.update({k: v for k, (v, _) in batch.items()})
    assert got == expected


def test_dedupe_keeps_last_arrived_row_and_counts_copies(spark):
    rows = [("b1", "S", D(2024, 1, 1), 1.0, T(2026, 1, 1)), ("b1", "S", D(2024, 1, 1), 5.0, T(2026, 1, 2)),
            ("b1", "S", D(2024, 1, 1), 5.0, T(2026, 1, 2)), ("b2", "S", D(2024, 1, 1), None, T(2026, 1, 3))]
    got = {(r.batch_id): (r.value, r.copies) for r in X.dedupe_revisions(spark.createDataFrame(rows, REV)).collect()}
    assert got == {"b1": (5.0, 3), "b2": (None, 1)}


def test_upsert_counts(spark):
    stored = spark.createDataFrame([("S", D(2024, 1, 1), 1.0, None), ("S", D(2024, 2, 1), None, None)], OBS)
    batch = spark.createDataFrame([("b", "S", D(2024, 1, 1), 1.0, T(2026, 1, 1)), ("b", "S", D(2024, 2, 1), None, T(2026, 1, 1)),
                                   ("b", "S", D(2024, 3, 1), 2.0, T(2026, 1, 1))], REV)
    r = X.upsert_counts(stored, batch).collect()[0]
    assert (r.batch_id, r.inserted, r.updated, r.unchanged_values) == ("b", 1, 2, 2)
