"""Apply revision batches to the observations store as they land.

The revisions folder is read as a file stream; every micro-batch is merged into the
year-partitioned observations store inside ``foreachBatch``, rewriting only the years it
touches. The store keeps, per key, the batch id that wrote it (NULL for rows that were
stored before any revision), so a late row with an older load time loses to a newer
stored row. The merge is idempotent: a micro-batch replayed after a restart changes
nothing, and the final table equals the batch replay of all revisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries import versions
from keyseries.operators.analytics import OBS_KEY
from keyseries.operators.changes import OBS_COLUMNS
from keyseries.plans import store
from keyseries.session import job_dir
from keyseries.tables import SCHEMAS, read_table, stream_path

ORIGIN = "batch_id"


def _ranked(df: DataFrame, src: int) -> DataFrame:
    return df.select(*OBS_KEY, F.lit(src).alias("src"), "load_timestamp", F.col(ORIGIN), "value")


def merge_revisions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows of the touched years with a revision micro-batch merged in.

    Revision rows beat rows stored before any revision; among revisions the greatest
    (load time, batch id) wins, then the greater value.
    """
    base = stored.select(*OBS_KEY, F.when(F.col(ORIGIN).isNotNull(), 1).otherwise(0).alias("src"),
                         "load_timestamp", ORIGIN, "value")
    best = base.unionByName(_ranked(batch, 1)).groupBy(*OBS_KEY).agg(
        F.max(F.struct("src", "load_timestamp", ORIGIN, "value")).alias("b"))
    return best.select(*OBS_KEY, F.col("b.value").alias("value"), F.col("b.load_timestamp").alias("load_timestamp"),
                       F.col(f"b.{ORIGIN}").alias(ORIGIN))


def seed_store(observations: DataFrame, path: str) -> str:
    """Write the starting observations (one row per key) into a store the stream can merge into."""
    from keyseries.operators.changes import reduce_observations
    start = reduce_observations(observations).withColumn(ORIGIN, F.lit(None).cast("string"))
    return store.store_observations(start, path)


def start_upsert_stream(spark: SparkSession, source_path: str, store_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the checkpointed stream from ``source_path`` (a folder or glob of revision files)."""
    reader = spark.readStream.schema(SCHEMAS["revisions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    revisions = reader.parquet(source_path)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(F.col("series_id").isNotNull() & F.col("observation_date").isNotNull())
        store.apply_change(spark, store_path, rows, merge_revisions, extra=(ORIGIN,))

    writer = revisions.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_upserted(spark: SparkSession, store_path: str) -> DataFrame:
    """The observations table held by the store, one row per key."""
    return store.read_observations(spark, store_path).select(*OBS_COLUMNS)


def stream_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the revisions of ``tables_dir`` into a copy of its observations and return the final table."""
    work = work_dir or job_dir(spark, "stream-upsert")
    path = f"{work}/observations_by_year"
    if not versions.exists(spark, path):
        seed_store(read_table(spark, tables_dir, "observations"), path)
    q = start_upsert_stream(spark, stream_path(tables_dir, "revisions"), path, f"{work}/checkpoint")
    q.awaitTermination()
    return read_upserted(spark, path)
