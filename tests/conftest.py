"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyseries.session import build_session
from keyseries.tables import SCHEMAS, read_table


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="keyseries-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture(scope="session")
def busy(spark, sf01) -> str:
    """The tables with made-up trouble: every run failed without rows, with findings and alerts of the last days of 2026."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name in SCHEMAS:
        if os.path.exists(f"{sf01}/{name}.parquet"):
            rows = read_table(spark, sf01, name)
            late = F.lit("2026-12-20").cast("timestamp") + F.make_dt_interval(F.pmod(F.hash(rows.columns[0]), F.lit(10)))
            if name == "ingestion_log":
                newest = rows.agg(F.max(F.struct("run_timestamp", "run_id")).alias("m")).first().m.run_id
                rows = rows.withColumn("status", F.lit("failed"))
            elif name == "run_series_stats":
                rows = rows.withColumns({"outcome": F.lit("error"), "rows_fetched": F.lit(0).cast("long")})
            elif name == "dq_report":
                rows = rows.withColumns({"finding_timestamp": late, "run_id": F.lit(newest)})
            elif name == "alert_history":
                rows = rows.withColumn("timestamp", late)
            rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
