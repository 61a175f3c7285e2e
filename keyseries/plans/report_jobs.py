"""Run and finding reports over the ingestion log and the findings table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries.operators import runs as R
from keyseries.plans import store, views
from keyseries.session import job_dir, materialize
from keyseries.tables import read_table


def _log(spark, d):
    return read_table(spark, d, "ingestion_log")


def _dq(spark, d):
    return read_table(spark, d, "dq_report")


def severity_counts(spark: SparkSession, tables_dir: str, run_id=None) -> DataFrame:
    """Findings per severity of one run (default: the newest)."""
    return R.severity_counts(_dq(spark, tables_dir), _log(spark, tables_dir), run_id)


def dq_summary_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finding counts per logged run."""
    return R.dq_summary_by_run(_log(spark, tables_dir), _dq(spark, tables_dir))


def dq_trend_by_series(spark: SparkSession, tables_dir: str, as_of=dt.date(2026, 12, 31), days: int = 30) -> DataFrame:
    """Finding counts per series, code and severity over the last 30 days."""
    return R.dq_trend_by_series(_dq(spark, tables_dir), as_of, days)


def run_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series outcomes and findings rolled up to one row per run."""
    return R.run_rollup(read_table(spark, tables_dir, "run_series_stats"), _dq(spark, tables_dir))


def run_health(spark: SparkSession, tables_dir: str, fail_on_status: bool = True, fail_on_critical: bool = True,
               fail_on_warning: bool = True, output_path: str | None = None) -> DataFrame:
    """Health report with gate verdicts per logged run; written as JSON when ``output_path`` is given."""
    out = R.run_health(_log(spark, tables_dir), _dq(spark, tables_dir), fail_on_status, fail_on_critical, fail_on_warning)
    if output_path:
        store.export_json(out, output_path)
    return out


def export_run_health_json(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the run health report as JSON lines and return it read back with its schema."""
    out = R.run_health(_log(spark, tables_dir), _dq(spark, tables_dir))
    path = output_path or job_dir(spark, "run-health-json")
    store.export_json(out, path)
    return store.read_json(spark, path, out.schema)


def summarize_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short text per run listing its first findings."""
    return R.summarize_findings(_log(spark, tables_dir), _dq(spark, tables_dir))


def recent_runs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The N newest logged runs."""
    return R.recent_runs(_log(spark, tables_dir), n)


def run_findings(spark: SparkSession, tables_dir: str, run_id=None, severity: str = "all", n: int = 50) -> DataFrame:
    """The N newest findings of one run."""
    return R.run_findings(_dq(spark, tables_dir), _log(spark, tables_dir), run_id, severity, n)


def active_warnings(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The N newest warning or critical findings."""
    return R.active_warnings(_dq(spark, tables_dir), n)


def run_by_id(spark: SparkSession, tables_dir: str, run_id="latest") -> DataFrame:
    """One run's log row; 'latest' means the newest."""
    return R.run_by_id(_log(spark, tables_dir), run_id)


def runs_with_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged run with each of its findings."""
    return R.runs_with_findings(_log(spark, tables_dir), _dq(spark, tables_dir))


def patch_run_status(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fail runs with critical findings and rewrite the log table."""
    target = store_dir or job_dir(spark, "log")
    store.copy_table(spark, tables_dir, target, "ingestion_log")
    patched = R.patch_run_status(_log(spark, target), _dq(spark, tables_dir))
    return store.write_table(patched, target, "ingestion_log").select("run_id", "status", "error_message")


def flag_unstored_findings(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Mark logged runs whose critical findings were never stored, and rewrite the log table."""
    target = store_dir or job_dir(spark, "log")
    store.copy_table(spark, tables_dir, target, "ingestion_log")
    rows = materialize(R.flag_unstored_findings(_log(spark, target), _dq(spark, tables_dir)), "flagged-runs")
    store.write_table(rows, target, "ingestion_log")
    return rows.select("run_id", "status", "error_message", "flagged")


def publish_views(spark: SparkSession, tables_dir: str, as_of=dt.date(2026, 12, 31)) -> DataFrame:
    """Make the analytical views readable by name in SQL; one row per view with its columns and number of rows."""
    names = views.register_views(spark, tables_dir, as_of)
    rows = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("view_name"), F.array(*map(F.lit, spark.table(name).columns)).alias("columns"), "row_count") for name in names]
    return reduce(DataFrame.unionByName, rows)


def ingestion_health_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, findings and alerts per day, for the health dashboard."""
    return R.ingestion_health_trend(*(read_table(spark, tables_dir, n) for n in ("ingestion_log", "dq_report", "alert_history")))
