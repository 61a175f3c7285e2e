"""Fixed schemas of the stored and landed tables, and a typed reader.

Tables are stored as ``<folder>/<name>.parquet``, either plain or as changes (see :mod:`keyseries.versions`).
Reads never infer: every table is read with the schema below, so a file written with ``TIMESTAMP_NTZ`` columns reads as session-zone
(UTC) timestamps that watermarks and time windows accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from keyseries import versions


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


S, D, TS, DBL, INT, LONG, BOOL = StringType(), DateType(), TimestampType(), DoubleType(), IntegerType(), LongType(), BooleanType()

# The five stored tables. ``False`` marks a NOT NULL column.
SERIES_CATALOG = _schema(
    ("series_id", S, False), ("title", S, False), ("category", S, False), ("frequency", S, False),
    ("units", S, False), ("seasonal_adjustment", S, True), ("tier", INT, False), ("source", S, True),
    ("notes", S, True), ("created_at", TS, True),
)
OBSERVATIONS = _schema(
    ("series_id", S, False), ("observation_date", D, False), ("value", DBL, True), ("load_timestamp", TS, True),
)
INGESTION_LOG = _schema(
    ("run_id", S, False), ("run_timestamp", TS, False), ("mode", S, False),
    ("series_ingested", ArrayType(S), False), ("total_rows_fetched", LONG, False),
    ("total_rows_inserted", LONG, False), ("total_rows_updated", LONG, False),
    ("duration_seconds", DBL, False), ("status", S, False), ("error_message", S, True),
)
DQ_REPORT = _schema(
    ("report_id", S, False), ("run_id", S, False), ("finding_timestamp", TS, False), ("severity", S, False),
    ("code", S, False), ("series_id", S, True), ("message", S, False), ("metadata", S, True),
)
ALERT_HISTORY = _schema(
    ("alert_id", S, False), ("rule_name", S, False), ("severity", S, False), ("description", S, True),
    ("timestamp", TS, False), ("details", S, True), ("metadata", S, True), ("acknowledged", BOOL, True),
)

# Configuration, landed inputs and run statistics.
SERIES_CONFIG = _schema(
    ("series_id", S, True), ("source_series_id", S, True), ("title", S, True), ("units", S, True),
    ("frequency", S, True), ("seasonal_adjustment", S, True), ("tier", INT, True), ("source", S, True),
    ("description", S, True), ("category", S, True), ("ordinal", LONG, True),
)
REVISIONS = _schema(
    ("batch_id", S, True), ("series_id", S, True), ("observation_date", D, True), ("value", DBL, True),
    ("load_timestamp", TS, True),
)
PAYLOADS = _schema(
    ("run_id", S, True), ("mode", S, True), ("source", S, True), ("request_id", S, True), ("page", INT, True),
    ("http_status", INT, True), ("body", S, True), ("error", S, True), ("requested_start", D, True),
    ("fetched_at", TS, True),
)
SOURCE_MAPPING = _schema(
    ("request_id", S, True), ("dataset", S, True), ("predicates", MapType(S, S), True), ("date_field", S, True),
    ("value_field", S, True), ("date_format", S, True), ("has_slots", BOOL, True),
)
RUN_SERIES_STATS = _schema(
    ("run_id", S, True), ("series_id", S, True), ("rows_fetched", LONG, True), ("rows_processed", LONG, True),
    ("outcome", S, True), ("error", S, True),
)
#: Observation keys that each run inserted and updated, counted before its rows were stored.
RUN_KEY_COUNTS = _schema(("run_id", S, False), ("total_rows_inserted", LONG, False), ("total_rows_updated", LONG, False))
#: Versions of observations with the time that each held.
VINTAGES = _schema(
    ("series_id", S, False), ("observation_date", D, False), ("version", LONG, False), ("value", DBL, True),
    ("valid_from", TS, True), ("valid_to", TS, True),
)
ALERT_RULES = _schema(
    ("name", S, True), ("enabled", BOOL, True), ("severity", S, True), ("description", S, True),
    ("cooldown_hours", DBL, True),
    ("condition", _schema(
        ("type", S, True), ("statuses", ArrayType(S), True), ("severity", S, True), ("threshold", DBL, True),
        ("operator", S, True), ("max_age_days", INT, True), ("days", INT, True),
    ), True),
)

SCHEMAS: dict[str, StructType] = {
    "series_catalog": SERIES_CATALOG,
    "observations": OBSERVATIONS,
    "ingestion_log": INGESTION_LOG,
    "dq_report": DQ_REPORT,
    "alert_history": ALERT_HISTORY,
    "series_config": SERIES_CONFIG,
    "revisions": REVISIONS,
    "payloads": PAYLOADS,
    "source_mapping": SOURCE_MAPPING,
    "run_series_stats": RUN_SERIES_STATS,
    "run_key_counts": RUN_KEY_COUNTS,
    "vintages": VINTAGES,
    "alert_rules": ALERT_RULES,
}

STORED_TABLES = ("series_catalog", "observations", "ingestion_log", "dq_report", "alert_history")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the fixed schema of ``name`` (no inference).

    Stored times are UTC wall-clock values, so the session settings (UTC session zone among
    them) are applied first. Projection and filters of later steps reach the Parquet scan.
    """
    from keyseries.session import apply_settings

    apply_settings(spark)
    return versions.read(spark, table_path(folder, name), SCHEMAS[name])


def stream_path(folder: str, name: str) -> str:
    """A file-stream source path for a table stored as ``<folder>/<name>.parquet``.

    File streams need a folder or a glob; a one-character class turns the table path into
    a glob that matches exactly that table.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
