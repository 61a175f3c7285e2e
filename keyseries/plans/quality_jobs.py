"""Data-quality jobs over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries.operators import quality as Q
from keyseries.operators import runs as R
from keyseries.plans import store
from keyseries.session import job_dir
from keyseries.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 12, 31)


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def check_missing_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill runs: configured series that fetched nothing."""
    return Q.check_missing_series(_t(spark, tables_dir, "series_config"), _t(spark, tables_dir, "run_series_stats"),
                                  _t(spark, tables_dir, "ingestion_log")).drop("ordinal")


def check_no_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental runs that fetched nothing for the configured series."""
    return Q.check_no_new_rows(_t(spark, tables_dir, "series_config"), _t(spark, tables_dir, "run_series_stats"),
                               _t(spark, tables_dir, "ingestion_log")).drop("mode")


def check_duplicates(spark: SparkSession, tables_dir: str, cap: int | None = None) -> DataFrame:
    """Repeated observation keys over the whole table."""
    return Q.check_duplicates(_t(spark, tables_dir, "observations"), cap)


def check_freshness(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Configured catalog series with no observations or older than their frequency allows."""
    return Q.check_freshness(_t(spark, tables_dir, "series_config"), _t(spark, tables_dir, "series_catalog"),
                             _t(spark, tables_dir, "observations"), as_of)


def check_rapid_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured series whose last two values differ by more than 100%."""
    return Q.check_rapid_change(_t(spark, tables_dir, "series_config"), _t(spark, tables_dir, "observations"))


def resolve_run(spark: SparkSession, tables_dir: str, run_id=None) -> tuple[str, str]:
    """(run_id, mode) of the given run, or of the newest logged run. A single-row lookup."""
    log = _t(spark, tables_dir, "ingestion_log")
    if run_id is None:
        row = log.join(R.newest_run_id(log), "run_id", "left_semi").select("run_id", "mode").first()
    else:
        row = log.where(F.col("run_id") == run_id).select("run_id", "mode").first()
    if row is None:
        return run_id, "incremental"
    return row.run_id, row.mode


def quality_checks(spark: SparkSession, tables_dir: str, run_id=None, mode=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All checks of one run (default: the newest logged run) in check order."""
    rid, logged_mode = resolve_run(spark, tables_dir, run_id) if mode is None else (run_id, mode)
    out = Q.quality_checks(_t(spark, tables_dir, "series_config"), _t(spark, tables_dir, "series_catalog"),
                           _t(spark, tables_dir, "observations"), _t(spark, tables_dir, "run_series_stats"),
                           rid, logged_mode, as_of)
    return out.select("seq", "check_order", "severity", "code", "series_id", "metadata")


def check_constraints(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Constraint violations of the stored tables; the valid observations are written without them."""
    obs = _t(spark, tables_dir, "observations")
    cat = _t(spark, tables_dir, "series_catalog")
    violations = Q.check_constraints(obs, cat, _t(spark, tables_dir, "dq_report"), _t(spark, tables_dir, "ingestion_log"))
    target = store_dir or job_dir(spark, "valid-observations")
    store.store_observations(Q.valid_observations(obs, cat), f"{target}/observations.parquet")
    return violations


def append_findings(spark: SparkSession, tables_dir: str, run_id: str = "adhoc-2026-12-31", mode: str = "incremental",
                    as_of=DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Run the checks for one run, stamp the findings with stable ids and append them once."""
    findings = Q.quality_checks(_t(spark, tables_dir, "series_config"), _t(spark, tables_dir, "series_catalog"),
                                _t(spark, tables_dir, "observations"), _t(spark, tables_dir, "run_series_stats"),
                                run_id, mode, as_of)
    stamped = Q.stamp_findings(findings, as_of)
    target = store_dir or job_dir(spark, "findings")
    store.copy_table(spark, tables_dir, target, "dq_report")
    after = store.append_rows(spark, target, "dq_report", stamped, "report_id")
    return after.select("report_id", "run_id", "severity", "code", "series_id")
