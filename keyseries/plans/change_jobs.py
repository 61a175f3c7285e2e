"""Jobs that change the observations table: upserts, revision replay and revision landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyseries.operators import changes as X
from keyseries.plans import store
from keyseries.session import job_dir
from keyseries.tables import SCHEMAS, read_table


def _batch(revisions: DataFrame, batch_id) -> DataFrame:
    if batch_id is None:
        return revisions.join(X.latest_batch_id(revisions), "batch_id", "left_semi")
    return revisions.where(F.col("batch_id") == batch_id)


def dedupe_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each revision batch collapsed to one row per key."""
    return X.dedupe_revisions(read_table(spark, tables_dir, "revisions"))


def _working_store(spark: SparkSession, tables_dir: str, store_path: str | None) -> str:
    """The observations store to change: given, or a fresh copy of the tables' observations."""
    if store_path:
        return store_path
    return store.store_observations(read_table(spark, tables_dir, "observations"), job_dir(spark, "observations"))


def upsert_observations(spark: SparkSession, tables_dir: str, batch_id=None, store_path: str | None = None,
                        whole: bool = False) -> DataFrame:
    """Merge one revision batch (default: the newest) into the observations store.

    Only the years the batch touches are read and rewritten, unless ``whole`` is set, which also leaves one row per key
    in the other years. Returns the whole table after.
    """
    path = _working_store(spark, tables_dir, store_path)
    batch = X.reduce_observations(_batch(read_table(spark, tables_dir, "revisions"), batch_id))
    store.apply_change(spark, path, batch, X.upsert_observations, whole=whole)
    after = store.read_observations(spark, path)
    return X.reduce_observations(after)


def upsert_counts(spark: SparkSession, tables_dir: str, batch_id=None) -> DataFrame:
    """Inserted, updated and unchanged counts of one batch against stored observations."""
    revisions = read_table(spark, tables_dir, "revisions")
    batch = _batch(revisions, batch_id)
    return X.upsert_counts(read_table(spark, tables_dir, "observations"), batch)


def apply_revision_log(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Replay all revision batches onto observations, rewriting only the touched years."""
    path = _working_store(spark, tables_dir, store_path)
    revisions = read_table(spark, tables_dir, "revisions")
    store.apply_change(spark, path, revisions, X.apply_revision_log)
    return X.reduce_observations(store.read_observations(spark, path))


def build_vintages(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write every version of each observation with the time that it held, and return that table."""
    vintages = X.build_vintages(read_table(spark, tables_dir, "observations"), read_table(spark, tables_dir, "revisions"))
    return store.write_table(vintages, store_dir or job_dir(spark, "vintages"), "vintages")


def series_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation key, how often the provider revised it and by how much."""
    return X.series_revision_history(read_table(spark, tables_dir, "revisions"))


def revision_counts_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per revision batch: keys inserted, updated and changed."""
    return X.revision_counts_by_run(read_table(spark, tables_dir, "observations"), read_table(spark, tables_dir, "revisions"))


LAND_REVISIONS_SQL = """
SELECT DISTINCT * FROM revisions
WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND load_timestamp IS NOT NULL
  AND series_id IN (SELECT series_id FROM series_catalog)
"""


def land_revisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read landed revision files with the fixed schema, quarantine bad rows, keep the clean batch table.

    A row is bad when a key field or the load time is NULL, or its series is not in the
    catalog. Exact repeats are kept once. Quarantined rows keep their ``reason`` and lie beside
    the clean ones, in ``state=quarantine``.
    """
    out_dir = out_dir or job_dir(spark, "landed-revisions")
    raw = read_table(spark, tables_dir, "revisions")
    catalog = read_table(spark, tables_dir, "series_catalog").select("series_id").distinct() \
        .withColumn("_known", F.lit(True))
    rows = raw.distinct().join(catalog, "series_id", "left")
    reason = F.when(F.col("series_id").isNull(), F.lit("null series_id")) \
        .when(F.col("observation_date").isNull(), F.lit("null observation_date")) \
        .when(F.col("load_timestamp").isNull(), F.lit("null load_timestamp")) \
        .when(F.col("_known").isNull(), F.lit("unknown series"))
    tagged = rows.withColumn("reason", reason)
    cols = [f.name for f in SCHEMAS["revisions"].fields]
    # One pass writes both: clean rows and quarantined ones lie in folders of their own.
    tagged.select(*cols, "reason", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine").alias("state")) \
        .write.partitionBy("state").parquet(out_dir)
    landed = spark.read.schema(StructType([*SCHEMAS["revisions"].fields, StructField("state", StringType())])).parquet(out_dir)
    return landed.where("state = 'clean'").select(*cols)
