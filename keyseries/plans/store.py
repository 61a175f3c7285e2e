"""The table store: creating, appending to and rewriting stored tables, and exports.

Every table of a store lies at ``<store>/<name>.parquet`` as a row of changes (:mod:`keyseries.versions`), so jobs read a
store like any folder of tables. Observations are split by year: a change reads the years that it touches and writes
their new content; other years are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyseries import versions
from keyseries.tables import SCHEMAS, STORED_TABLES, conform, empty_table, read_table, table_path

YEAR = "year"


def write_table(df: DataFrame, store_dir: str, name: str) -> DataFrame:
    """Make ``df`` the new content of a table and return it as stored."""
    spark, path = df.sparkSession, table_path(store_dir, name)
    if name == "observations":
        store_observations(df, path)
    else:
        versions.write(spark, path, conform(df, SCHEMAS[name]))
    return read_table(spark, store_dir, name)


def append_rows(spark: SparkSession, store_dir: str, name: str, rows: DataFrame, *key: str, part: str | None = None) -> DataFrame:
    """Add the rows whose ``key`` columns are not stored yet; a rerun adds nothing. Returns the table after."""
    path = table_path(store_dir, name)
    new = conform(rows, SCHEMAS[name]).dropDuplicates(list(key))
    if versions.exists(spark, path):
        new = new.join(read_table(spark, store_dir, name).select(*key), list(key), "left_anti")
    if part:
        new = new.withColumn(part, F.upper(F.trim(part)))
    versions.write(spark, path, new, versions.ADD)
    return read_table(spark, store_dir, name)


def copy_table(spark: SparkSession, tables_dir: str, store_dir: str, name: str) -> None:
    """Start a table of a store with the rows of another folder, none if it has no such table. A started table stays."""
    if not versions.exists(spark, table_path(store_dir, name)):
        given = versions.exists(spark, table_path(tables_dir, name))
        write_table(read_table(spark, tables_dir, name) if given else empty_table(spark, name), store_dir, name)


def undo_change(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """Take back the last change of a table and return it as it was before. Doing so twice takes back two changes."""
    versions.undo(spark, table_path(store_dir, name))
    return read_table(spark, store_dir, name)


# ---------------------------------------------------------------------------- observations

def _by_year(df: DataFrame) -> DataFrame:
    """Rows with their year, dealt so that files are of like size even where one series fills a year."""
    return df.withColumn(YEAR, F.year("observation_date")).hint("rebalance", F.col(YEAR)) \
        .sortWithinPartitions(YEAR, "series_id", "observation_date")


def store_observations(observations: DataFrame, path: str) -> str:
    """Write a whole observations table, split by year and sorted within files by key for Parquet statistics."""
    versions.write(observations.sparkSession, path, _by_year(observations), part=YEAR)
    return path


def read_observations(spark: SparkSession, path: str, years: list[int] | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Stored observations, of the given years only where named, with further text columns that the store keeps."""
    schema = StructType([*SCHEMAS["observations"].fields, *(StructField(c, StringType()) for c in extra)])
    return versions.read(spark, path, schema, years)


def touched_years(changes: DataFrame) -> list[int]:
    """Distinct years of a change set; bounded by the calendar, so it is collected."""
    return sorted(r[0] for r in changes.select(F.year("observation_date")).distinct().collect() if r[0] is not None)


def apply_change(spark: SparkSession, path: str, change: DataFrame, merge, extra: tuple[str, ...] = (), whole: bool = False) -> None:
    """Merge ``change`` into the stored observations at ``path``, writing only the years that it touches.

    ``merge(stored_rows_of_those_years, change)`` returns the new rows of those years. With ``whole``, it gets and
    returns the whole table.
    """
    years = None if whole else touched_years(change)
    if years != []:
        merged = merge(read_observations(spark, path, years, extra), change)
        versions.write(spark, path, _by_year(merged), versions.ALL if whole else versions.PARTS, YEAR)


# ---------------------------------------------------------------------------- store setup

def init_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Create absent stored tables with their fixed schemas and register the analytical views.

    Present tables are untouched. Returns one row per table: name, whether it existed
    before, and its row count after.
    """
    from keyseries.plans import views

    rows = []
    for name in STORED_TABLES:
        existed = versions.exists(spark, table_path(store_dir, name))
        if not existed:
            write_table(empty_table(spark, name), store_dir, name)
        rows.append((name, existed))
    views.register_views(spark, store_dir)
    status = spark.createDataFrame(rows, "table_name string, existed boolean")
    counts = None
    for name in STORED_TABLES:
        c = read_table(spark, store_dir, name).select(F.lit(name).alias("table_name"), F.lit(1).alias("one"))
        counts = c if counts is None else counts.unionByName(c)
    totals = counts.groupBy("table_name").agg(F.count("one").alias("row_count"))
    return status.join(totals, "table_name", "left").select(
        "table_name", "existed", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


# ---------------------------------------------------------------------------- exports

# CSV settings for exact round trips: RFC 4180 quoting (quotes doubled), NULL written as
# \N so that it stays distinct from empty text (written as ""), records may span lines,
# blanks at either end stay, timestamps keep microseconds. Text that starts with a backslash
# gets a second one, so no text reads as NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _each_text(df: DataFrame, change) -> DataFrame:
    return df.select([change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema])


def export_csv(df: DataFrame, path: str) -> str:
    """Write a CSV folder with a header; NULL and empty text stay distinct, text may hold quotes and newlines."""
    marked = _each_text(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    marked.write.options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with a fixed schema (no inference)."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    return _each_text(rows, lambda c: F.when(c.startswith("\\\\"), F.substr(c, F.lit(2))).otherwise(c))


def export_json(df: DataFrame, path: str) -> str:
    df.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    return path


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") \
        .option("mode", "FAILFAST").json(path)
