"""Daily alert digest counts as a stream with one-day windows.

Alerts are deduplicated by id and counted per one-day tumbling window in update mode. Each
micro-batch appends the windows it changed, tagged with the batch id, to the output folder; the
current digest is the newest row per day. Files may land in any order: a late alert corrects its
day, and an id counts once, whenever and with whatever time it comes again. A day that later
alerts have passed is final unless such a late one lands.

The state holds every alert id and one row per day. Alerts are rare next to observations; a
session with very many of them should keep state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyseries.operators.runs import SEVERITIES
from keyseries.session import job_dir
from keyseries.tables import SCHEMAS, stream_path

RESULT_SCHEMA = "day date, critical long, warning long, info long, total long, epoch long"


def digest_stream(alerts: DataFrame) -> DataFrame:
    """The streaming aggregation: counts per one-day window of the alert timestamp."""
    return alerts.dropDuplicates(["alert_id"]).groupBy(F.window("timestamp", "1 day").alias("w")).agg(
        *[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITIES], F.count(F.lit(1)).alias("total")
    ).select(F.to_date(F.col("w.start")).alias("day"), *SEVERITIES, "total")


def start_digest_stream(spark: SparkSession, source_path: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(SCHEMAS["alert_history"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = digest_stream(reader.parquet(source_path))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(output)

    return counts.writeStream.outputMode("update").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_digest(spark: SparkSession, output: str) -> DataFrame:
    """The newest published counts of every day."""
    rows = spark.read.schema(RESULT_SCHEMA).parquet(output)
    w = Window.partitionBy("day").orderBy(F.col("epoch").desc())
    return rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1).select(
        "day", *SEVERITIES, "total")


def stream_digest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The daily digest of the stored alert history computed as a stream."""
    work = work_dir or job_dir(spark, "stream-digest")
    q = start_digest_stream(spark, stream_path(tables_dir, "alert_history"), f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return read_digest(spark, f"{work}/out")
