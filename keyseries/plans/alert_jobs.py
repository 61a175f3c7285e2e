"""Alerting jobs: rule evaluation, cooldowns, history changes and digests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from keyseries.operators import alerts as AL
from keyseries.plans import store
from keyseries.session import job_dir, materialize
from keyseries.tables import SCHEMAS, read_table


class _Tables:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.dir = spark, tables_dir

    def __getattr__(self, name):
        return read_table(self.spark, self.dir, name)


def alert_ingestion_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose status is in an ingestion-status rule's list."""
    t = _Tables(spark, tables_dir)
    return AL.alert_ingestion_status(t.ingestion_log, t.alert_rules)


def alert_dq_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose finding count of a severity meets a rule's threshold."""
    t = _Tables(spark, tables_dir)
    return AL.alert_dq_count(t.ingestion_log, t.dq_report, t.alert_rules)


def alert_data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs at whose date some catalog series are stale."""
    t = _Tables(spark, tables_dir)
    return AL.alert_data_freshness(t.observations, t.series_catalog, t.ingestion_log, t.alert_rules)


def alert_missing_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs at whose date some catalog series have no recent rows."""
    t = _Tables(spark, tables_dir)
    return AL.alert_missing_data(t.observations, t.series_catalog, t.ingestion_log, t.alert_rules)


def alert_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose share of failed series meets a rule's threshold."""
    t = _Tables(spark, tables_dir)
    return AL.alert_error_rate(t.run_series_stats, t.ingestion_log, t.alert_rules)


def _candidates(t: _Tables) -> DataFrame:
    return AL.candidate_alerts(t.ingestion_log, t.dq_report, t.run_series_stats, t.observations, t.series_catalog,
                               t.alert_rules)


def evaluate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enabled rule applied to every logged run."""
    t = _Tables(spark, tables_dir)
    return AL.evaluate_rules(t.ingestion_log, t.dq_report, t.run_series_stats, t.observations, t.series_catalog,
                             t.alert_rules)


def alert_cooldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate alerts left after each rule's cooldown, starting from the stored history."""
    t = _Tables(spark, tables_dir)
    return AL.alert_cooldown(_candidates(t).select(*AL.CANDIDATE_COLUMNS).distinct(), t.alert_rules, t.alert_history)


def _notifications(t: _Tables, history: DataFrame) -> DataFrame:
    return AL.alert_notifications(t.ingestion_log, t.dq_report, t.run_series_stats, t.observations, t.series_catalog,
                                  t.alert_rules, history)


def _store_alerts(spark: SparkSession, tables_dir: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Append the alerts that are due to the history in ``target``. Returns the alerts that were new, and the history."""
    store.copy_table(spark, tables_dir, target, "alert_history")
    history = read_table(spark, target, "alert_history")
    alerts = AL.alert_rows(_notifications(_Tables(spark, tables_dir), history))
    fresh = materialize(alerts.join(history.select("alert_id"), "alert_id", "left_anti"), "alerts")
    return fresh, store.append_rows(spark, target, "alert_history", fresh, "alert_id")


def alert_notifications(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The message of every alert that is due, with the figures that made its rule fire. The alerts are stored with them."""
    target = store_dir or job_dir(spark, "alerts")
    store.copy_table(spark, tables_dir, target, "alert_history")
    notes = materialize(_notifications(_Tables(spark, tables_dir), read_table(spark, target, "alert_history")), "notifications")
    store.append_rows(spark, target, "alert_history", AL.alert_rows(notes), "alert_id")
    return notes


def raise_alerts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Alerting job: evaluate rules, apply cooldowns from history, append the emitted alerts once.

    The history is copied to ``store_dir`` (default: a fresh folder) on first use; a rerun
    on the updated history emits nothing new.
    """
    fresh, _ = _store_alerts(spark, tables_dir, store_dir or job_dir(spark, "alerts"))
    return fresh.select("alert_id", "run_id", "rule_name", "timestamp", "acknowledged")


def append_alerts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The alert history with the newly emitted alerts appended, unacknowledged, without repeated ids."""
    _, after = _store_alerts(spark, tables_dir, store_dir or job_dir(spark, "alert-history"))
    return after.select("alert_id", "rule_name", "severity", "timestamp", "acknowledged")


def acknowledge_alerts(spark: SparkSession, tables_dir: str, alert_ids=None, store_dir: str | None = None) -> DataFrame:
    """Mark alerts acknowledged (default: every info alert) and rewrite the history table."""
    target = store_dir or job_dir(spark, "alert-history")
    store.copy_table(spark, tables_dir, target, "alert_history")
    marked = AL.acknowledge_alerts(read_table(spark, target, "alert_history"), alert_ids)
    return store.write_table(marked, target, "alert_history").select("alert_id", "acknowledged")


def alert_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily alert counts by severity."""
    return AL.alert_digest(read_table(spark, tables_dir, "alert_history"))


def digest_top_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and severity, the first alerts up to the cap."""
    return AL.digest_top_alerts(read_table(spark, tables_dir, "alert_history"))


def daily_digest(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """The digest of one day (default: that of the newest alert): top alerts with the day's counts."""
    return AL.daily_digest(read_table(spark, tables_dir, "alert_history"), day)


def alert_summary(spark: SparkSession, tables_dir: str, days: int = 7, as_of=dt.datetime(2026, 12, 31)) -> DataFrame:
    """Alert totals of the last N days."""
    return AL.alert_summary(read_table(spark, tables_dir, "alert_history"), days, as_of)


def recent_alert_history(spark: SparkSession, tables_dir: str, days: int = 30, as_of=dt.datetime(2026, 12, 31),
                         severities=None, unacknowledged_only: bool = False) -> DataFrame:
    """Alerts of the last N days, newest first."""
    return AL.recent_alert_history(read_table(spark, tables_dir, "alert_history"), days, as_of, severities,
                                   unacknowledged_only)


def export_alerts_csv(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the alert history as CSV with a header and return the file read back with the table schema."""
    path = output_path or job_dir(spark, "alerts-csv")
    store.export_csv(read_table(spark, tables_dir, "alert_history"), path)
    return store.read_csv(spark, path, SCHEMAS["alert_history"])
