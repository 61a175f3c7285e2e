"""Text quality by logistic regression over hashed word n-grams, trained with follow-the-regularised-leader updates.

Tokens are runs of word characters and runs of other signs. Single tokens and pairs of neighbours are hashed into
2^20 weights; a pair of equal tokens is one feature whatever the token, and so is a word in capitals. A text's vector
holds the share of each feature, and its score is the logistic function of one sparse dot product. The updates keep
most weights at exactly zero.

Training sees a bounded sample of labelled documents and only their texts. Null and empty texts have an empty vector
and get the score of the bias alone; without labelled rows every score is 0.5. Whole texts are scored.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries.llm.corpus import id_remainder, map_rows, read_corpus, training_sample

TOKEN = re.compile(r"\w+|[^\w\s]+")
SPACE = 1 << 20
BIAS, TWICE, CAPITALS = 0, 1, 2
#: Labelled documents of each class to learn from, and passes over them.
SAMPLE_PER_CLASS, PASSES = 2500, 3
ACCEPT = 0.3
#: Step size, smoothing, and the two penalties of the updates.
ALPHA, BETA, LASSO, RIDGE = 0.5, 1.0, 0.02, 0.1
#: Scale of a text's vector, whose entries add up to this for single tokens and again for pairs.
SCALE = 10.0
CACHED_TOKENS = 400_000


class Tokens(dict):
    """Feature number of each token, remembered."""

    def __missing__(self, token: str) -> int:
        import xxhash

        if len(self) > CACHED_TOKENS:
            self.clear()
        capitals = len(token) > 1 and token.isupper()
        self[token] = value = CAPITALS if capitals else 3 + xxhash.xxh32_intdigest(token.encode("utf-8", "surrogatepass")) % (SPACE - 3)
        return value


def text_features(text: str | None, tokens: Tokens) -> np.ndarray:
    """Feature numbers of all tokens, then of all pairs of neighbours, with repeats."""
    words = TOKEN.findall(text or "")
    single = np.fromiter(map(tokens.__getitem__, words), np.int64, len(words))
    left, right = single[:-1], single[1:]
    pairs = 3 + ((left * 1_000_003) ^ (right * 7_919 + 12_345)) % (SPACE - 3)
    return np.concatenate([single, np.where(left == right, TWICE, pairs)])


def fit_quality(sample: list[tuple[str, int]]) -> np.ndarray:
    """Weights after a few passes of updates in a shuffled order that is the same in every run."""
    tokens, random = Tokens(), np.random.default_rng(8)
    rows = []
    for text, label in sample:
        places, counts = np.unique(text_features(text, tokens), return_counts=True)
        rows.append((np.append(places, BIAS), np.append(SCALE * counts / max(1, counts.sum()), 1.0), label))
    z, n = np.zeros(SPACE), np.zeros(SPACE)

    def weight(at: np.ndarray | slice) -> np.ndarray:
        free = np.where(np.abs(z[at]) > LASSO, z[at] - np.sign(z[at]) * LASSO, 0.0)
        return -free / ((BETA + np.sqrt(n[at])) / ALPHA + RIDGE)

    for _ in range(PASSES):
        for i in random.permutation(len(rows)):
            places, values, label = rows[i]
            w = weight(places)
            slope = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            squares = slope ** 2
            z[places] += slope - (np.sqrt(n[places] + squares) - np.sqrt(n[places])) / ALPHA * w
            n[places] += squares
    return weight(slice(None)).astype(np.float32)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score, between 0 and 1, of every row."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def scorer() -> Callable[[dict[str, list]], dict[str, list]]:
        known, tokens = shared.value, Tokens()

        def score(text: str | None) -> float:
            places = text_features(text, tokens)
            total = known[BIAS] + (SCALE * known[places].mean(dtype=np.float64) if len(places) else 0.0)
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return lambda rows: {"doc_id": rows["doc_id"], "score": [score(t) for t in rows["text"]]}

    return map_rows(documents.select("doc_id", "text"), scorer, "doc_id long, score double")


def predict_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents, by a hash of their ids, is never learned from."""
    documents, held_out = read_corpus(spark, folder), id_remainder(5) == 0
    labels = read_corpus(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    weights = fit_quality(training_sample(documents, labels, SAMPLE_PER_CLASS))
    return score_quality(documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
