"""Gaps, versions, landing and streamed digests against plain-Python versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from keyseries.operators import changes as X
from keyseries.operators import signals as G
from keyseries.operators.alerts import alert_digest
from keyseries.streaming.digest import read_digest, start_digest_stream
from keyseries.tables import SCHEMAS

D, T = dt.date, dt.datetime


def periods(letter: str, first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """All periods (first day, last day) from the one that holds ``first`` to the one that holds ``last``, day by day."""
    def key(day):
        return {"d": day, "w": day - dt.timedelta(day.weekday()), "m": (day.year, day.month),
                "q": (day.year, (day.month - 1) // 3), "a": day.year}[letter]

    groups: dict = {}
    for n in range((last - first).days + 800):
        day = first - dt.timedelta(400) + dt.timedelta(n)
        if letter != "d" or day.weekday() < 5:
            groups.setdefault(key(day), []).append(day)
    return [(days[0], days[-1]) for k, days in sorted(groups.items()) if key(first) <= k <= key(last)]


def test_gaps_equal_a_walk_through_the_calendar(spark):
    rng = random.Random(4)
    series = {f"{f}{k}": f for f in (" Daily", "weekly, Ending Friday", "Monthly", "QUARTERLY", "annual", "Irregular") for k in range(3)}
    rows, expected = [], set()
    for name, frequency in series.items():
        letter = frequency.strip().lower()[0]
        step = {"d": 1, "w": 7, "m": 31, "q": 92, "a": 366}.get(letter, 30)
        days = [D(2023, 11, 20) + dt.timedelta(rng.randrange(25 * step)) for _ in range(12)]
        rows += [(name, day, None if k == 0 else 1.0, None) for k, day in enumerate(days)] * 2
        filled = [d for d in days[1:] if letter != "d" or d.weekday() < 5]
        if letter == "i" or not filled:
            continue
        run = []
        for start, end in periods(letter, min(filled), max(filled)):
            if any(start <= d <= end for d in filled):
                if run:
                    expected.add((name, run[0][0], run[-1][1], len(run)))
                run = []
            else:
                run.append((start, end))
    rows += [("uncatalogued", D(2020, 1, 1), 1.0, None), ("uncatalogued", D(2022, 1, 1), 1.0, None)]
    catalog = spark.createDataFrame(list(series.items()), "series_id string, frequency string")
    got = G.find_series_gaps(spark.createDataFrame(rows, SCHEMAS["observations"]), catalog)
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 40


def test_friday_and_monday_are_neighbours(spark):
    rows = [("s", D(2026, 1, d), 1.0, None) for d in (1, 3, 7)]  # Thursday, a Saturday, Wednesday
    got = G.find_series_gaps(spark.createDataFrame(rows, SCHEMAS["observations"]),
                             spark.createDataFrame([("s", "Daily")], "series_id string, frequency string"))
    assert [tuple(r) for r in got.collect()] == [("s", D(2026, 1, 2), D(2026, 1, 6), 3)]


def test_correlation_of_few_months_or_constant_series_is_null(spark):
    months = [D(2026, m, 1) for m in range(1, 7)]
    values = {"lead": [1, 2, 4, 3, 5, 6], "twice": [2, 4, 8, 6, 10, 12], "flat": [0.1] * 6, "short": [1, 2]}
    rows = [(s, day, float(v), None) for s, vs in values.items() for day, v in zip(months, vs)] + [("flat", D(2026, 1, 9), 0.1, None)] * 2
    catalog = spark.createDataFrame([(s,) for s in (*values, "none")], "series_id string")
    got = {r.series_id: (r.months, r.correlation) for r in
           G.indicator_correlation(spark.createDataFrame(rows, SCHEMAS["observations"]), catalog, "lead").collect()}
    months, correlation = got.pop("twice")
    assert months == 6 and abs(correlation - 1) < 1e-12
    assert got == {"flat": (6, None), "short": (2, None), "none": (0, None)}


def test_recession_signal_needs_whole_quarters(spark):
    rates = {1: 4.0, 2: 4.0, 3: 4.0, 4: 4.0, 5: 4.5, 6: 5.0, 8: 5.0, 9: 5.0, 10: 4.0}
    rows = [("u", D(2025, m, 15), v, None) for m, v in rates.items()]
    got = G.recession_signal(spark.createDataFrame(rows, SCHEMAS["observations"]), None, ["u"]).orderBy("month").collect()
    assert [(r.month.month, round(r.avg_3m, 6), r.low_12m, r.triggered) for r in got] == [
        (4, 4.0, 4.0, False), (5, 4.166667, 4.0, False), (6, 4.5, 4.0, True), (10, 4.666667, 4.0, True)]


def test_current_versions_are_the_replayed_table_and_old_ones_can_be_read(spark, sf01):
    observations, revisions = (spark.read.schema(SCHEMAS[n]).parquet(f"{sf01}/{n}.parquet") for n in ("observations", "revisions"))
    vintages = X.build_vintages(observations.union(observations), revisions.union(revisions))
    current = vintages.where("valid_to IS NULL").select("series_id", "observation_date", "value")
    replayed = X.apply_revision_log(observations, revisions).select(*current.columns)
    assert current.exceptAll(replayed).isEmpty() and replayed.exceptAll(current).isEmpty()
    moment = T(2026, 2, 1)
    then = X.apply_revision_log(observations, revisions.where(revisions.load_timestamp <= moment)).select(*current.columns)
    before = X.as_of(vintages, moment)
    assert before.exceptAll(then).isEmpty() and then.exceptAll(before).isEmpty() and not before.exceptAll(current).isEmpty()


def test_equal_values_make_one_version(spark):
    stored = spark.createDataFrame([("s", D(2026, 1, 1), None, None)], SCHEMAS["observations"])
    loads = [("b1", 1, None), ("b2", 2, 5.0), ("b3", 3, 5.0), ("b4", 4, None), ("b5", 4, 6.0), ("b6", 5, None)]
    revisions = spark.createDataFrame([(b, "s", D(2026, 1, 1), v, T(2026, 1, n)) for b, n, v in loads], SCHEMAS["revisions"])
    got = [tuple(r)[2:] for r in X.build_vintages(stored, revisions).orderBy("version").collect()]
    assert got == [(1, None, None, T(2026, 1, 2)), (2, 5.0, T(2026, 1, 2), T(2026, 1, 4)), (3, 6.0, T(2026, 1, 4), T(2026, 1, 5)),
                   (4, None, T(2026, 1, 5), None)]


def test_streamed_digest_takes_files_in_any_order(spark, scratch):
    days = [T(2026, 3, 20), T(2026, 1, 1), T(2026, 3, 21), T(2026, 2, 1), T(2026, 1, 1, 5)]
    rows = [(f"a{i}", "r", s, None, day, None, None, None) for i, day in enumerate(days) for s in ["critical", "debug", "info"][i % 3:i % 3 + 1]]
    for row in [*rows, rows[0][:4] + (T(2026, 3, 22),) + rows[0][5:]]:  # the first alert comes again with another time
        spark.createDataFrame([row], SCHEMAS["alert_history"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start_digest_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state").awaitTermination()
    expected = alert_digest(spark.createDataFrame(rows, SCHEMAS["alert_history"]))
    assert sorted(map(tuple, read_digest(spark, f"{scratch}/out").collect())) == sorted(map(tuple, expected.collect()))
