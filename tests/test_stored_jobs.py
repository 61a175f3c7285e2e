"""What the jobs store: the rows themselves, that a rerun adds nothing, and that a stopped run can be finished."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyseries import versions
from keyseries.plans import alert_jobs, pipeline, quality_jobs, report_jobs, undo_jobs
from keyseries.tables import read_table, table_path


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def rows(df) -> list[str]:
    return sorted(map(repr, df.collect()))


APPENDING = {
    pipeline.append_run_log: ("ingestion_log", ["run_id"]),
    pipeline.append_run_series_stats: ("run_series_stats", ["run_id", "series_id"]),
    quality_jobs.append_findings: ("dq_report", ["report_id"]),
    alert_jobs.append_alerts: ("alert_history", ["alert_id"]),
}


@pytest.mark.parametrize("job", APPENDING, ids=lambda j: j.__name__)
def test_appending_keeps_old_rows_and_adds_new_ones_once(spark, small, scratch, job):
    table, key = APPENDING[job]
    returned = rows(job(spark, small, store_dir=scratch))
    stored, old = read_table(spark, scratch, table), read_table(spark, small, table)
    assert old.exceptAll(stored).isEmpty()
    added = stored.join(old.select(*key), key, "left_anti")
    assert added.count() == stored.count() - old.count() > 0 and stored.select(*key).distinct().count() == stored.count()
    assert len(returned) == stored.count()
    assert rows(job(spark, small, store_dir=scratch)) == returned


def test_new_log_rows_are_true_to_the_run(spark, small, scratch):
    pipeline.append_run_log(spark, small, store_dir=scratch)
    new = read_table(spark, scratch, "ingestion_log").join(read_table(spark, small, "ingestion_log"), "run_id", "left_anti")
    fetched = read_table(spark, small, "payloads").groupBy("run_id").agg(
        F.min("fetched_at").alias("start"), ((F.unix_micros(F.max("fetched_at")) - F.unix_micros(F.min("fetched_at"))) / 1e6).alias("s"))
    for row in new.join(fetched, "run_id").collect():
        assert (row.run_timestamp, row.duration_seconds) == (row.start, row.s)
        assert row.total_rows_inserted + row.total_rows_updated <= row.total_rows_fetched


def test_raised_alerts_are_stored_and_not_raised_again(spark, busy, scratch):
    raised = {r.alert_id for r in alert_jobs.raise_alerts(spark, busy, scratch).collect()}
    stored = read_table(spark, scratch, "alert_history")
    new = stored.join(read_table(spark, busy, "alert_history"), "alert_id", "left_anti").collect()
    assert raised and {r.alert_id for r in new} == raised
    assert all(r.details and r.metadata.startswith("{") and r.acknowledged is False for r in new)
    assert alert_jobs.raise_alerts(spark, busy, scratch).collect() == []


def test_a_run_that_stopped_before_its_log_entry_is_finished_with_the_same_counts(spark, small, scratch):
    done = rows(pipeline.run_backfill(spark, small, scratch))
    assert done
    before = {name: read_table(spark, scratch, name).count() for name in ("observations", "dq_report", "run_series_stats")}
    for name in ("ingestion_log", "alert_history"):
        last = versions.standing_changes(spark, table_path(scratch, name))[-1]
        os.remove(f"{last.removeprefix('file:')}/_SUCCESS")
    assert rows(pipeline.run_backfill(spark, small, scratch)) == done
    assert before == {name: read_table(spark, scratch, name).count() for name in before}
    # The next job on the same store only takes the incremental runs.
    health = {r.run_id for r in pipeline.daily_flow(spark, small, scratch).collect()}
    runs = {r.run_id: r.mode for r in read_table(spark, small, "payloads").select("run_id", "mode").distinct().collect()}
    assert health == {r for r, mode in runs.items() if mode == "incremental"}


def test_changes_are_undone(spark, busy, scratch):
    got = {(r.table_name, r.stage): (r.row_count, r.differing_rows) for r in undo_jobs.undo_changes(spark, busy, scratch).collect()}
    assert len(got) == 9
    for name in ("observations", "ingestion_log", "alert_history"):
        n = read_table(spark, busy, name).count()
        assert got[name, "before"] == got[name, "restored"] == (n, 0)
    assert got["observations", "changed"][1] > 0 and got["ingestion_log", "changed"][1] > 0


def test_health_report_is_read_back_whole(spark, sf01):
    assert rows(report_jobs.export_run_health_json(spark, sf01)) == rows(report_jobs.run_health(spark, sf01))


def test_published_views_can_be_queried(spark, sf01):
    for row in report_jobs.publish_views(spark, sf01).collect():
        assert spark.table(row.view_name).columns == row.columns
        assert spark.sql(f"SELECT count(*) AS n FROM {row.view_name}").first().n == row.row_count
