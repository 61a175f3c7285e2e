"""Stored tables as a row of changes: nothing written is ever overwritten.

Each change of a table writes one fresh folder below the table's path, ``change-<number>-<kind>``. Spark puts the file
``_SUCCESS`` into it last, and readers only look at folders that have one. So a change that stops at any point leaves
the whole old table, and running it again starts from there. Kinds:

- ``all``: the whole table;
- ``add``: rows to add to it;
- ``parts``: the new content of some of its parts, such as years; other parts stay as they are;
- ``undo``: takes back the latest change that still stands.

A table may be split into parts by one column, each a subfolder ``<column>=<value>``; that column is left out of the
files, so it must follow from the others. Readers can name the parts they want, and other parts are not touched.

A plain Parquet file or folder at the path is a table without changes. One writer at a time may change a table; a second
one that picks the same number fails. Old folders stay until a retention job outside this library clears them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ALL, ADD, PARTS, UNDO = "all", "add", "parts", "undo"
CHANGE = re.compile(r"/change-(\d+)-(all|add|parts|undo)(?:/|$)")


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in whatever store Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    states = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(s.getPath().toString() for s in states or ())


def _kept(spark: SparkSession, path: str) -> list[str]:
    """Folders of all complete changes that no later change has taken back, oldest first."""
    kept: list[str] = []
    for marker in _found(spark, f"{path}/change-*/_SUCCESS"):
        folder = marker.rpartition("/")[0]
        if folder.endswith(UNDO):
            kept.pop()
        else:
            kept.append(folder)
    return kept


def standing_changes(spark: SparkSession, path: str) -> list[str]:
    """Folders of the changes that make up the table now, oldest first."""
    kept = _kept(spark, path)
    return kept[max((k for k, folder in enumerate(kept) if folder.endswith(ALL)), default=0):]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table: a complete change, or a plain file or folder."""
    return bool(_kept(spark, path)) or bool(_found(spark, path)) and not _found(spark, f"{path}/change-*")


def folders(spark: SparkSession, path: str, parts: Iterable | None = None) -> list[str]:
    """The folders to read for a table, or for some of its parts."""
    changes = standing_changes(spark, path)
    if not changes:
        return [path]
    wanted = None if parts is None else {str(p) for p in parts}
    by_change: dict[str, list[str]] = {}
    for folder in _found(spark, f"{path}/change-*/*=*"):
        by_change.setdefault(folder.rpartition("/")[0], []).append(folder)
    out, replaced = [], set()
    for change in reversed(changes):
        if change not in by_change:
            out.append(change)  # not split, or empty
            continue
        values = {folder: folder.rpartition("=")[2] for folder in by_change[change]}
        out += [f for f, value in values.items() if value not in replaced and (wanted is None or value in wanted)]
        if change.endswith(PARTS):
            replaced.update(values.values())
    return out


def read(spark: SparkSession, path: str, schema: StructType, parts: Iterable | None = None) -> DataFrame:
    """The table as it stands, or some of its parts."""
    found = folders(spark, path, parts)
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def write(spark: SparkSession, path: str, rows: DataFrame, kind: str = ALL, part: str | None = None) -> None:
    """Make one change. ``part`` names the column of ``rows`` that splits the table."""
    numbers = [int(CHANGE.search(f)[1]) for f in _found(spark, f"{path}/change-*") if CHANGE.search(f)]
    writer = rows.write.mode("errorifexists")
    if part:
        writer = writer.partitionBy(part)
    writer.parquet(f"{path}/change-{max(numbers, default=0) + 1:09d}-{kind}")


def undo(spark: SparkSession, path: str) -> None:
    """Take back the latest change that stands, whatever its kind. The first one cannot be taken back."""
    if len(_kept(spark, path)) < 2:
        raise ValueError(f"{path} has no change to take back")
    write(spark, path, spark.range(0), UNDO)
