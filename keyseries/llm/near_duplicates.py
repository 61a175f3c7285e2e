r"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A document is the set of its distinct five-word shingles: ``A-Z`` lower-cased, words ``[^\x20\x09-\x0D]+``, the whole
sequence if it has fewer than five words. Two documents are linked when the Jaccard similarity of their sets is 0.75
or more; a document's component is the smallest id that links lead to.

1. Each set gets a sketch of 215 coordinates. In round i every shingle is hashed to one bin and a value that grows
   with i; a bin keeps its least value. After enough rounds for random filling, round i serves bin i alone, so every
   coordinate fills, however small the set. Equal coordinates estimate the similarity.
2. Equal sets are one representative from here on, so a text copied a million times costs one row.
3. Forty-three bands of five coordinates are hashed. Sets with a similarity of 0.75 share a band with probability
   1 - (1 - 0.75^5)^43, which leaves out one such pair in 100,000, and fewer of more similar ones.
4. Sets that share bands, directly or through others, form a family. A family is compared in blocks: each pair of
   blocks is one group of bounded size, which returns a spanning forest of the exact links, never all pairs.
5. Components of the links are the result.

Null and empty texts have no shingles and are linked with nothing. Rows that repeat an id are one document with the
links of all its rows. A null id takes no part in links: its component is null and it is kept.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries.llm.corpus import connected_components, map_rows, read_corpus, stage

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 75
BANDS, BAND_SIZE = 43, 5
BINS = BANDS * BAND_SIZE
#: A block of a family holds about so many documents and so many characters.
BLOCK_DOCUMENTS, BLOCK_CHARACTERS = 400, 4_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(dict):
    """64-bit hash of each word, remembered; the same in every process."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, words: Words) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text; empty without words."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    size = min(SHINGLE_WORDS, len(h))
    out = np.zeros(len(h) - size + 1, np.uint64)
    for i in range(size):
        out = mix(out + MIX + h[i:i + len(out)])
    return np.unique(out)


def sketch(elements: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The similarity sketch of a non-empty set: one value for each bin, all filled.

    Rounds are worked off several at a time. Later rounds have larger values and so never change a filled bin.
    """
    filled = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    at, chunk = 0, max(1, -(-8 * bins // len(elements)))
    while at < 2 * bins and filled.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(at, min(at + chunk, 2 * bins), dtype=np.uint64)[:, None]
        h = mix(elements[None, :] ^ mix(rounds + MIX))
        place = np.where(rounds < bins, ((h >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32), rounds % np.uint64(bins))
        np.minimum.at(filled, place.ravel().astype(np.int64), ((rounds << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF))).ravel())
        at += chunk
    return filled


def _sketcher() -> Callable[[dict[str, list]], dict[str, list]]:
    words = Words()

    def step(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": rows["doc_id"], "n_shingles": [], "set_key": [], "bands": []}
        for text in rows["text"]:
            elements = shingles(text, words)
            out["n_shingles"].append(len(elements))
            if not len(elements):
                out["set_key"].append(None)
                out["bands"].append(None)
                continue
            order = np.arange(len(elements), dtype=np.uint64)
            out["set_key"].append(mix(np.array([mix(elements + order).sum(), elements.sum()])).tobytes())
            bands = np.arange(BANDS, dtype=np.uint64)
            for column in sketch(elements).reshape(BANDS, BAND_SIZE).T:
                bands = mix(bands + MIX + column)
            out["bands"].append(bands.view(np.int64))
        return out

    return step


def exact_links(sets: list[np.ndarray], left: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of the links between similar sets, of which one at least has ``left`` set."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    values = values[counts > 1]
    owner = np.repeat(np.arange(n), sizes)
    place = np.searchsorted(values, flat := np.concatenate(sets))
    shared = (place < len(values)) & (values[np.minimum(place, len(values) - 1)] == flat) if len(values) else np.zeros(len(flat), bool)
    owner, place = owner[shared], place[shared]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    both = np.zeros((n, n), np.float32)
    for start in range(0, len(values), 4096):
        a, b = np.searchsorted(place, (start, start + 4096))
        part = np.zeros((n, min(4096, len(values) - start)), np.float32)
        part[owner[a:b], place[a:b] - start] = 1
        both += part @ part.T
    both = both.astype(np.int64)
    similar = np.triu(100 * both >= SIMILAR_PERCENT * (sizes[:, None] + sizes[None, :] - both), 1)
    similar &= left[:, None] | left[None, :]
    root, forest = list(range(n)), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, j in zip(*np.nonzero(similar)):
        a, b = find(i), find(j)
        if a != b:
            root[b] = a
            forest.append((i, j))
    return forest


def _verify(rows: pd.DataFrame) -> pd.DataFrame:
    """Links inside one group: of block x with itself, or of block x with block y."""
    words = Words()
    ids, sets = rows["doc_id"].to_numpy(), [shingles(t, words) for t in rows["text"]]
    same = rows["x"].iloc[0] == rows["y"].iloc[0]
    left = np.ones(len(rows), bool) if same else (rows["block"] == rows["x"]).to_numpy()
    return pd.DataFrame([(ids[i], ids[j]) for i, j in exact_links(sets, left)], columns=["a", "b"]).astype("int64")


def families(rows: DataFrame) -> DataFrame:
    """Family of each representative that shares a band with another one: columns node and component."""
    bands = rows.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).filter("a < z")
    edges = bands.join(shared, "band").filter("doc_id <> a").select("a", F.col("doc_id").alias("b"))
    return connected_components(edges, "families")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept (doc_id is the component's) of every row."""
    rows = stage(map_rows(documents.select("doc_id", "text"), _sketcher,
                          "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    known = rows.filter("doc_id is not null and set_key is not null")
    # Equal sets have equal bands, so any of them will do.
    firsts = known.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))
    family = stage(families(firsts.select("doc_id", "bands")), "families")

    # The families are the small side at any size of corpus: hashing them spares sorting the texts.
    members = family.withColumnRenamed("node", "doc_id").hint("shuffle_hash")
    texts = documents.select("doc_id", "text").join(members, "doc_id").dropDuplicates(["doc_id", "text"])
    texts = stage(texts, "family-texts")
    sizes = texts.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum(F.length("text")) / BLOCK_CHARACTERS)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    grouped = (texts.join(sizes, "component").withColumn("block", block).withColumn("other", other)
               .select("component", "doc_id", "text", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))
    links = grouped.groupBy("component", "x", "y").applyInPandas(_verify, "a long, b long")

    copies = known.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    same = known.join(copies, "set_key").filter("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    component = connected_components(links.union(same), "links").select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    out = rows.select("doc_id", "n_shingles").join(component, "doc_id", "left")
    own = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document."""
    return near_duplicates(read_corpus(spark, folder))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id, unchanged. Rows of one id stay or go together."""
    return documents.join(near_duplicates(documents).filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
