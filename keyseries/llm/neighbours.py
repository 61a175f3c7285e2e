"""Approximate nearest neighbours by largest inner product: a forest of sorted hash strings.

Every vector gets one bit string per tree, the sides of random hyperplanes on which it lies. A tree is the sorted
array of its strings, so the vectors that share a prefix with a query are one range of it. A search descends to the
longest matching prefix in each tree, then ascends in all trees at once, one bit at a time, until the ranges
together hold enough entries; whole ranges are taken, so equal vectors are found together. The candidates are scored
exactly. One more component makes all vectors of a shard equally long, which turns the largest inner product
into the smallest angle.

Vectors are dealt by a hash of their id into shards of bounded size, each with its own forest, and queries into
blocks. Each (shard, block) is one task; the best of all shards are merged. No group follows the data's own
clusters, so a vector that makes up a third of all rows changes nothing.

Vectors that are null, empty, all zero, or hold null or non-finite components take no part. Only vectors of equal
length are compared. Rows that repeat an id are further candidates with the same id. Ties go to the smaller id.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyseries.llm.corpus import read_corpus
from keyseries.session import make_importable

TREES, BITS = 48, 16
SHARD_ROWS, BLOCK_QUERIES = 16_384, 4_096
#: The ascent ends when the ranges of all trees hold this many entries for each vector of the shard.
ENTRIES_PER_ROW = 0.5
NEIGHBOURS = 20


@lru_cache(maxsize=4)
def hyperplanes(length: int) -> np.ndarray:
    """Normals of TREES * BITS hyperplanes, orthogonal within each group of ``length``, which evens out the bits."""
    random, planes = np.random.default_rng(20), []
    while len(planes) * length < TREES * BITS:
        planes.append(np.linalg.qr(random.standard_normal((length, length)))[0])
    return np.hstack(planes)[:, :TREES * BITS]


def hash_strings(vectors: np.ndarray) -> np.ndarray:
    """(vectors, trees) array of bit strings as integers, the first bit highest."""
    sides = (vectors @ hyperplanes(vectors.shape[1]) > 0).reshape(len(vectors), TREES, BITS)
    return sides @ (1 << np.arange(BITS - 1, -1, -1))


class Forest:
    def __init__(self, vectors: np.ndarray):
        norms = (vectors ** 2).sum(axis=1)
        rest = np.sqrt(np.maximum(norms.max() - norms, 0))
        strings = hash_strings(np.column_stack([vectors, rest]))
        self.order = np.argsort(strings, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(strings.T, self.order, axis=1)
        self.size = len(vectors)

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query and tree, the range of entries at the depth where the common ascent ends."""
        strings = hash_strings(np.column_stack([queries, np.zeros(len(queries))]))
        low, high = np.zeros((2, len(queries), TREES), np.int64)
        open_ = np.ones(len(queries), bool)
        for cut in range(BITS + 1):
            first = strings[open_] >> cut << cut
            for t in range(TREES):
                low[open_, t] = np.searchsorted(self.sorted[t], first[:, t])
                high[open_, t] = np.searchsorted(self.sorted[t], first[:, t] + (1 << cut))
            open_ &= (high - low).sum(axis=1) < ENTRIES_PER_ROW * self.size + NEIGHBOURS * TREES
            if not open_.any():
                break
        return low, high

    def candidates(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Positions of the vectors in any of one query's ranges."""
        found = np.zeros(self.size, bool)
        for t in range(TREES):
            found[self.order[t, low[t]:high[t]]] = True
        return np.flatnonzero(found)


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates of each query in one shard, without the query's own id."""
    forest = Forest(vectors)
    out = []
    for query_id, query, low, high in zip(query_ids, queries, *forest.ranges(queries)):
        found = forest.candidates(low, high)
        found = found[ids[found] != query_id]
        scores = np.einsum("ij,j->i", vectors[found], query)
        if len(found) > k:
            best = scores >= np.partition(scores, -k)[-k]
            found, scores = found[best], scores[best]
        order = np.lexsort((ids[found], -scores))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found[order]], "score": scores[order]}))
    return pd.concat(out)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest vectors of each row that ``is_query`` selects."""
    make_importable(vectors.sparkSession)
    usable = (F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.filter(F.coalesce(usable, F.lit(False))).select(
        "vec_id", "embedding", F.size("embedding").alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    shards, blocks = -(-counts.n // SHARD_ROWS) or 1, -(-counts.q // BLOCK_QUERIES) or 1

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = rows.select("vec_id", "embedding", "length", dealt(shards).alias("shard"), every(blocks).alias("block"))
    asked = rows.filter("asks").select("vec_id", "embedding", "length", dealt(blocks).alias("block"), every(shards).alias("shard"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        # All rows of one id meet here, and one of them counts.
        left, right = left.drop_duplicates("vec_id"), right.drop_duplicates("vec_id")
        a, b = (np.stack(side["embedding"].to_list()).astype(np.float64) for side in (left, right))
        return search_shard(left["vec_id"].to_numpy(), a, right["vec_id"].to_numpy(), b, k)

    keys = ("length", "shard", "block")
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by id."""
    return nearest_neighbours(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
