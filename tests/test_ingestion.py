"""The ingestion job over a whole store: what it stores, and that a second run changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyseries.plans import pipeline
from keyseries.tables import read_table

TABLE_CHECKS = "code in ('duplicate_observations', 'stale_series_data', 'series_has_no_observations')"


def test_ingestion_stores_statistics_and_table_findings_once_and_is_repeatable(spark, data_root, scratch):
    tables_dir, target = f"{data_root}/sf0.001", f"{scratch}/store"
    done = {r.run_id: r for r in pipeline.run_ingestion(spark, tables_dir, target).collect()}
    assert done
    tables = ("ingestion_log", "dq_report", "alert_history", "run_series_stats")
    sizes = {name: read_table(spark, target, name).count() for name in tables}
    stats = read_table(spark, target, "run_series_stats").where(F.col("run_id").isin(*done))
    assert {r.run_id for r in stats.select("run_id").distinct().collect()} == set(done)
    assert not stats.groupBy("run_id", "series_id").count().where("count > 1").count()
    findings = read_table(spark, target, "dq_report").where(F.col("run_id").isin(*done)).where(TABLE_CHECKS)
    assert findings.select("run_id").distinct().count() <= 1

    assert not pipeline.run_ingestion(spark, tables_dir, target).count()
    assert sizes == {name: read_table(spark, target, name).count() for name in tables}
