"""Shared helpers: reading corpus tables, bounded training samples, staged tables and connected components.

Corpus tables lie in ``<folder>/<name>.parquet``: ``documents(doc_id, text, lang, source, n_chars)``,
``labels(doc_id, quality, toxic)`` and ``embeddings(vec_id, embedding)``. Operators take only the columns they
name, so further columns, whatever they are called, never clash with the columns that an operator makes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from keyseries.session import job_dir, make_importable


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    A lost executor then costs a re-read of the written files, never a replay of the steps before them.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(n: int, column: str = "doc_id") -> Column:
    """crc32 of the id as text, modulo ``n``: a split of documents that is the same in every run."""
    return F.crc32(F.col(column).cast("string")) % n


def sample_ids(labelled: DataFrame, per_label: int) -> DataFrame:
    """doc_id and label of the first ``per_label`` distinct ids of each label by a hash of the id.

    A label's ids are first cut to those with a low hash, about three times as many as wanted, so the ranking gets a
    bounded number of rows however large the corpus is. There should be few labels, since each has its own sample.
    """
    rows, place = labelled.select("doc_id", "label").dropna(), F.xxhash64("doc_id")
    sizes = rows.groupBy("label").agg(F.approx_count_distinct("doc_id").alias("size"))
    share = F.least(F.lit(1.0), (3 * per_label + 50) / F.col("size"))
    few = rows.join(F.broadcast(sizes), "label").filter(place / 2.0**64 + 0.5 <= share).select("doc_id", "label").distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy(place, "doc_id"))
    return few.withColumn("_rank", rank).filter(F.col("_rank") <= per_label).select("doc_id", "label")


def training_sample(documents: DataFrame, labelled: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """(text, label) of at most ``per_label`` documents of each label, chosen by a hash of their ids.

    ``labelled`` has the columns doc_id and label. Only ids and labels are ranked; texts are then read by a join
    with the chosen ids, whose number is at most ``per_label`` times the number of labels. An id that occurs many times
    gives one text, the first in text order. Rows without text, id or label are never chosen. This sample is the only
    part of a corpus that model fitting sees.
    """
    ids = sample_ids(labelled, per_label)
    texts = documents.select("doc_id", "text").dropna().join(F.broadcast(ids), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return [(r.text, r.label) for r in texts.orderBy(F.xxhash64("doc_id"), "doc_id", "label").select("text", "label").collect()]


def map_rows(df: DataFrame, make: Callable[[], Callable[[dict[str, list]], dict[str, list]]], schema: str) -> DataFrame:
    """Apply a function of column lists to ``df``, a few hundred rows at a time.

    ``make`` runs once in each task and returns the function, so caches live as long as one task.
    """
    make_importable(df.sparkSession)
    out = df.sparkSession.createDataFrame([], schema).schema
    kinds, names = to_arrow_schema(out), out.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                made = step(batch.slice(start, 256).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(made[n], kinds.field(n).type) for n in names], schema=kinds)

    return df.mapInArrow(run, out)


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Component of every node in ``edges(a, b)``: columns node and component, the smallest id reachable.

    Alternates two steps until nothing changes. First every node hands its larger neighbours to its smallest one,
    then every node hands its smaller neighbours on to the smallest. Each step is a grouped minimum, combined
    before the shuffle, and a join that Spark can split where a node has very many neighbours. The number of
    passes grows with the logarithm of the longest chain. Self loops and repeated edges are harmless.
    """
    current = stage(edges.select("a", "b").filter("a <> b").distinct(), name)
    before = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        current = stage(small.select("e.a", "e.b").filter("a <> b").distinct(), name)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select("b", "b").distinct()))
