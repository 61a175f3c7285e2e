"""Temporary views for ad-hoc SQL over a store: the stored tables under their own names, and five analytical views."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from keyseries.operators import analytics as A
from keyseries.operators import runs as R
from keyseries.tables import STORED_TABLES, read_table


def register_views(spark: SparkSession, store_dir: str, as_of=R.DEFAULT_AS_OF) -> list[str]:
    """Register the stored tables and the analytical views; returns the names of the latter. Views are read when queried."""
    tables = {name: read_table(spark, store_dir, name) for name in STORED_TABLES}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    observations, log, findings = (tables[name] for name in ("observations", "ingestion_log", "dq_report"))
    views = {
        "dq_report_latest_runs": R.latest_findings(log, findings),
        "dq_report_summary_by_run": R.dq_summary_by_run(log, findings).join(log.select("run_id", "mode"), "run_id").select(
            "run_id", "run_timestamp", "mode", "status", F.col("total").alias("total_findings"),
            *(F.col(s).alias(f"{s}_count") for s in R.SEVERITIES)),
        "dq_report_trend_by_series": R.dq_trend_by_series(findings, as_of).select(
            "series_id", "code", "severity", F.col("findings").alias("occurrence_count"), "last_seen", "first_seen"),
        "view_yoy_change": A.yoy_change(observations).select(
            "series_id", "observation_date", "value", F.col("yoy_pct").alias("yoy_change_pct")),
        "view_rolling_avg": A.rolling_avg(observations).select(
            "series_id", "observation_date", "value", *(F.col(f"avg_{n}m").alias(f"rolling_{n}m_avg") for n in (3, 6, 12))),
    }
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    return list(views)
