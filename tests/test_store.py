"""The table store: creating tables, appends that run once, year-partition rewrites and file round trips."""

from __future__ import annotations

import datetime as dt
import os

from keyseries import versions
from keyseries.operators import changes as X
from keyseries.plans import change_jobs, pipeline, store
from keyseries.tables import SCHEMAS, STORED_TABLES, read_table

T = dt.datetime
D = dt.date


def test_csv_round_trip_keeps_odd_text_and_nulls(spark, scratch):
    # Made-up alerts whose text holds commas, quotes, newlines, Unicode, empty text and NULLs.
    rows = [("a1", "rule, with comma", "info", 'say "hi"', T(2026, 1, 1, 0, 0, 0, 123456), "line1\nline2", "{}", None),
            ("a2", "r", "warning", "", T(2026, 1, 2), None, '{"k": "v,w"}', True),
            ("a3", "Überseehandel – Índice", "critical", None, T(2026, 1, 3), "\\N-like text", None, False)]
    df = spark.createDataFrame(rows, SCHEMAS["alert_history"])
    path = os.path.join(scratch, "alerts-csv")
    store.export_csv(df, path)
    back = store.read_csv(spark, path, SCHEMAS["alert_history"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_observation_csv_round_trip_keeps_doubles_exact(spark, scratch):
    rows = [("S", D(2024, 2, 29), 0.1 + 0.2, None), ("S", D(2024, 3, 1), None, T(2026, 1, 1)), ("S", D(2024, 3, 1), -1e-300, None),
            ("S", D(2024, 3, 2), 12345678.901234567, T(2026, 1, 1))]
    df = spark.createDataFrame(rows, SCHEMAS["observations"])
    path = os.path.join(scratch, "obs-csv")
    store.export_csv(df, path)
    back = [tuple(r) for r in store.read_csv(spark, path, SCHEMAS["observations"]).collect()]
    assert sorted(back, key=repr) == sorted(rows, key=repr)


def test_json_round_trip(spark, scratch):
    df = spark.createDataFrame([("r1", "partial", 3, "fail", None)], "run_id string, status string, dq_total bigint, verdict string, reasons string")
    path = os.path.join(scratch, "health")
    store.export_json(df, path)
    assert store.read_json(spark, path, df.schema).collect() == df.collect()


def test_init_store_creates_absent_tables_and_keeps_present_ones(spark, sf01, scratch):
    store.write_table(read_table(spark, sf01, "alert_history"), scratch, "alert_history")
    first = {r.table_name: (r.existed, r.row_count) for r in store.init_store(spark, scratch).collect()}
    assert set(first) == set(STORED_TABLES)
    assert first["alert_history"][0] is True and first["alert_history"][1] > 0
    assert all(first[t] == (False, 0) for t in STORED_TABLES if t != "alert_history")
    second = {r.table_name: r for r in store.init_store(spark, scratch).collect()}
    assert all(r.existed for r in second.values())
    assert second["alert_history"].row_count == first["alert_history"][1]
    for view in ("view_yoy_change", "view_rolling_avg", "dq_report_latest_runs", "dq_report_summary_by_run",
                 "dq_report_trend_by_series"):
        spark.table(view).limit(1).collect()


def test_append_runs_once(spark, sf01, scratch):
    hist = read_table(spark, sf01, "alert_history")
    store.write_table(hist.limit(2), scratch, "alert_history")
    store.append_rows(spark, scratch, "alert_history", hist, "alert_id")
    again = store.append_rows(spark, scratch, "alert_history", hist, "alert_id")
    assert again.count() == hist.count()


def test_upsert_job_rewrites_only_touched_years(spark, sf01, scratch):
    path = os.path.join(scratch, "obs")
    store.store_observations(read_table(spark, sf01, "observations"), path)
    before = set(versions.folders(spark, path))
    revisions = read_table(spark, sf01, "revisions")
    newest = revisions.agg({"batch_id": "max"}).collect()[0][0]
    touched = {r[0] for r in revisions.where(revisions.batch_id == newest).selectExpr("year(observation_date)").distinct().collect()}
    out = change_jobs.upsert_observations(spark, sf01, store_path=path)
    replaced = before - set(versions.folders(spark, path))
    assert {int(f.rpartition("=")[2]) for f in replaced} == touched and len(before) > len(touched)
    expected = X.upsert_observations(X.reduce_observations(read_table(spark, sf01, "observations")),
                                     X.reduce_observations(revisions.where(revisions.batch_id == newest)))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))


def test_ingestion_job_is_rerunnable(spark, sf01, scratch):
    first = pipeline.run_ingestion(spark, sf01, store_dir=scratch).collect()
    assert first and all(r.status in ("success", "partial", "failed") for r in first)
    log = read_table(spark, scratch, "ingestion_log")
    logged = {r.run_id for r in log.collect()}
    assert {r.run_id for r in first} <= logged
    alerts = read_table(spark, scratch, "alert_history").count()
    again = pipeline.run_ingestion(spark, sf01, store_dir=scratch).collect()
    assert again == []
    assert read_table(spark, scratch, "alert_history").count() == alerts
    assert read_table(spark, scratch, "ingestion_log").count() == len(logged)
