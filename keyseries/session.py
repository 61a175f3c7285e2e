"""Session settings and the shared work folder.

Jobs that write (table rewrites, exports, stream checkpoints) put their files under the
shared folder the cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; only a local session without it gets a private folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, AQE for runtime re-planning and
# skew splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "keyseries", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings above. On a cluster, pass the cluster master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    make_importable(spark)


def make_importable(spark: SparkSession) -> None:
    """Let Python workers import this package when it is not installed on them.

    Python workers merge the context's ``PYTHONPATH`` into their own, so adding the folder
    that holds the package is enough for local sessions; on a cluster, install the package
    on the executors instead.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder; a cluster session
    without it is an error, because executors cannot share a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="keyseries-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet to a fresh folder under the shared folder and read it back.

    Used where one computed table feeds several branches of a plan: the branches read the
    written rows instead of recomputing them, and the lineage is cut, so a lost executor
    re-reads files instead of replaying the whole plan. (An eager ``checkpoint()`` would
    compute its input twice: once to count it, once to save it.)
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    return f"{shared_dir(spark)}/keyseries/{name}-{uuid.uuid4().hex[:12]}"
