"""Bounded training samples, short texts and repeated rows. All texts and vectors are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyseries.llm import neighbours
from keyseries.llm.corpus import training_sample
from keyseries.llm.language_id import fit_languages, forward_backward, label_languages


def test_an_id_that_occurs_often_gives_one_text(corpus):
    documents = corpus(*[(1, "same", "aa")] * 300, *((i, f"t{i}", "aa") for i in range(2, 9)), (9, None, "aa"), (10, "x", None))
    sample = training_sample(documents, documents.select("doc_id", F.col("lang").alias("label")), 500)
    assert sorted(sample) == sorted([("same", "aa")] + [(f"t{i}", "aa") for i in range(2, 9)])


def test_a_sample_takes_the_first_ids_by_hash(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"),
                                      (F.col("id") % 10 == 0).cast("int").alias("label"))
    sample = training_sample(rows, rows.select("doc_id", "label"), 100)
    for label in (0, 1):
        first = rows.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id")).limit(100).collect()
        assert [t for t, of in sample if of == label] == [r.text for r in first]


@pytest.mark.parametrize("lengths", [(8, 8), (8, 30), (1, 1)])
def test_short_texts_teach_a_language(corpus, lengths):
    rng = random.Random(2)
    words = {"aa": ["kata", "kito", "kuma", "kelo"], "bb": ["zorb", "zing", "zexy", "zulp"]}
    sample = [(" ".join(rng.choices(words[lang], k=n)), lang) for lang, n in zip(words, lengths) for _ in range(300)]
    texts = corpus((1, "kito kuma"), (2, "Zing!"), (3, "½ ² Ⅷ 12 _"), (4, None), (5, "zulp½zorb"))
    got = {r.doc_id: (r.lang_pred, r.n_words) for r in label_languages(texts, fit_languages(sample)).collect()}
    assert got == {1: ("aa", 2), 2: ("bb", 1), 3: ("und", 0), 4: ("und", 0), 5: ("bb", 2)}


def test_forward_backward_equals_the_sum_over_all_labellings():
    random_, words, languages = np.random.default_rng(1), 4, 3
    scores, switches = random_.normal(size=(1, words, languages)), random_.normal(size=(languages, languages))
    for n in (1, 3, words):
        real = np.arange(words)[None] < n
        weights = {path: np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(switches[a, b] for a, b in itertools.pairwise(path)))
                   for path in itertools.product(range(languages), repeat=n)}
        total = sum(weights.values())
        chances, moves = forward_backward(scores, switches, real)
        for t, k in itertools.product(range(n), range(languages)):
            assert np.isclose(chances[0, t, k], sum(w for p, w in weights.items() if p[t] == k) / total)
        for a, b in itertools.product(range(languages), repeat=2):
            assert np.isclose(moves[a, b], sum(w * sum(m == (a, b) for m in itertools.pairwise(p)) for p, w in weights.items()) / total)


def test_repeated_vectors_count_once(spark):
    vectors = np.random.default_rng(4).normal(size=(60, 8))
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:10] * 3, "vec_id long, embedding array<double>, shard string, rank int")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    for query in (0, 20, 40):
        near = [(r.rank, r.vec_id) for r in got if r.query_id == query]
        best = [i for i in np.argsort(-(vectors @ vectors[query]), kind="stable") if i != query][:20]
        assert near == list(zip(range(1, 21), best))
