"""Taking back changes of stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries.plans import alert_jobs, change_jobs, report_jobs, store
from keyseries.session import job_dir
from keyseries.tables import read_table, table_path


def _compared(table: str, stage: str, rows: DataFrame, before: DataFrame) -> DataFrame:
    """Number of rows, and of those that the table did not hold before. Repeats count."""
    mine = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    old = before.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("m"))
    same = reduce(lambda a, b: a & b, (mine[c].eqNullSafe(old[c]) for c in rows.columns))
    return mine.join(old, same, "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.greatest(F.col("n") - F.coalesce("m", F.lit(0)), F.lit(0))), F.lit(0)).alias("differing_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(stage).alias("stage"), "row_count", "differing_rows")


def undo_changes(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Change three stored tables once by their usual jobs, take the changes back, and compare each stage with the start."""
    target = store_dir or job_dir(spark, "undo")
    jobs = {
        "observations": lambda: change_jobs.upsert_observations(spark, tables_dir, store_path=table_path(target, "observations"),
                                                                whole=True),
        "ingestion_log": lambda: report_jobs.patch_run_status(spark, tables_dir, target),
        "alert_history": lambda: alert_jobs.acknowledge_alerts(spark, tables_dir, store_dir=target),
    }
    stages = []
    for name, change in jobs.items():
        store.copy_table(spark, tables_dir, target, name)
        # Each stage is read from the folders that made it up then, which stay as they are.
        before = read_table(spark, target, name)
        change()
        changed = read_table(spark, target, name)
        restored = store.undo_change(spark, target, name)
        stages += [_compared(name, stage, rows, before)
                   for stage, rows in (("before", before), ("changed", changed), ("restored", restored))]
    return reduce(DataFrame.unionByName, stages)
