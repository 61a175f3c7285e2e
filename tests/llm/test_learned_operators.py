"""Learned operators on made-up texts in made-up languages, and every operator on empty tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyseries.llm import bpe_stream, language_id, mixing, near_duplicates, neighbours, quality_model, quality_rules, secret_scan, token_counts, toxicity
from keyseries.llm.corpus import sample_ids

SOUNDS = {"aa": ["ka", "to", "mi", "ra"], "bb": ["esch", "ung", "pfer", "ich"]}


def text(lang: str, seed: int, extra: str = "") -> str:
    r = random.Random(seed)
    words = ["".join(r.choices(SOUNDS[lang], k=r.randint(1, 3))) for _ in range(60)]
    if extra:
        words[20:20] = [extra]
        words[45:45] = [extra]
    return " ".join(words)


@pytest.fixture(scope="module")
def tables(spark, corpus):
    rows = [(i, text("aa" if i % 3 else "bb", i, ("blorgen", "vexhole")[i % 2] if i % 5 == 0 else ""), "aa" if i % 3 else "bb") for i in range(300)]
    rows += [(1000, None, "aa"), (1001, "", None), (1002, "123 ++", "bb")]
    labels = spark.createDataFrame([(i, int(i % 7 != 0), int(i % 5 == 0)) for i in range(300)] + [(1000, None, None)], "doc_id long, quality int, toxic int")
    return corpus(*rows), labels


def test_language_of_unseen_texts(spark, tables, folder):
    got = {r.doc_id: r for r in language_id.predict_languages(spark, folder(documents=tables[0])).collect()}
    assert all(got[i].lang_pred == ("aa" if i % 3 else "bb") for i in range(300))
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3


def test_toxic_texts_misspelled_and_quoted():
    sample = [(text("aa", i, "blorgen" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    random.Random(1).shuffle(sample)
    model = toxicity.fit_toxicity(sample)
    plain, misspelled = model.score(text("aa", 999, "blorgen")), model.score(text("aa", 999, "blargen"))
    assert plain > 0.5 and misspelled > 0.5 and model.score(text("aa", 999)) < 0.5
    assert model.score(text("aa", 999, '"blorgen"')) < plain
    assert 0 <= model.score(None) == model.score("") < 0.5


def test_samples_are_cut_before_they_are_ranked(spark):
    labelled = spark.range(90_000).selectExpr("id as doc_id", "int(id % 3 = 0) as label")
    picked = sample_ids(labelled, 2500)
    ranked = picked._jdf.queryExecution().optimizedPlan().toString()
    assert ranked.index("Window") < ranked.index("Aggregate [doc_id") < ranked.index("Join")
    assert {r.label: r["count"] for r in picked.groupBy("label").count().collect()} == {0: 2500, 1: 2500}


def test_quality_model_separates_junk():
    sample = [(text("aa", i) if i % 2 else text("aa", i).replace(" ", "### "), i % 2) for i in range(200)]
    weights, tokens = quality_model.fit_quality(sample), quality_model.Tokens()

    def total(t):
        return weights[quality_model.text_features(t, tokens)].mean()

    assert total(text("bb", 1)) > total(text("bb", 1).replace(" ", "### "))


def by_language(documents):
    return documents.select("doc_id", F.col("lang").alias("domain"))


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_rates_meet_the_targets(tables, least):
    documents = tables[0]
    rows = mixing.mix_to_targets(documents, by_language(documents), {"aa": 1.0, "bb": 3.0}, least).collect()
    sums = [sum(r.rate * r.tokens * r.posterior[d] for r in rows) for d in ("aa", "bb")]
    assert len(rows) == documents.count() and min(r.rate for r in rows) >= least
    assert abs(3 * sums[0] - sums[1]) < 0.001 * sums[1]


def test_words_tell_the_domain_of_unlabelled_documents(tables):
    documents = tables[0]
    domains, rows = mixing.domain_posteriors(documents, by_language(documents).filter("doc_id % 2 = 0"))
    assert domains == ["aa", "bb"]
    held_out = rows.join(documents.select("doc_id", "lang"), "doc_id").filter("doc_id % 2 = 1 and tokens > 0").collect()
    assert sum((r.p0 > 0.5) == (r.lang == "aa") for r in held_out) > 0.98 * len(held_out) > 0


def test_repeated_documents_bring_sources_to_their_weights(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "repeat('word ', int(10 + id % 7)) as text", "if(id % 8 = 0, 'small', 'large') as source", "id as _rate2")
    weights = mixing.tempered_weights(rows, 0.5)
    mixed = mixing.repeat_to_targets(rows, mixing.filed_sources(rows), weights)
    sizes = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    assert mixed.columns == rows.columns and mixed.select("doc_id").distinct().count() == 4000
    assert abs(sizes["small"] / sizes["large"] / (weights["small"] / weights["large"]) - 1) < 0.1


def test_pipeline_keeps_clean_documents(spark, tables, folder):
    where = folder(documents=tables[0], labels=tables[1])
    kept = {r.doc_id for r in corpus_pipeline.run(spark, where).select("doc_id").collect()}
    assert {i for i in range(300) if i % 5} <= kept
    assert len(kept & set(range(0, 300, 5))) < 15


def test_empty_tables_give_empty_results(spark, tables, folder):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    where = folder(documents=tables[0].limit(0), labels=tables[1].limit(0), embeddings=vectors)
    for query in (secret_scan.scan_secrets, language_id.predict_languages, toxicity.predict_toxicity, token_counts.count_tokens,
                  bpe_stream.encode_corpus, neighbours.search_embeddings, quality_rules.apply_quality_rules, quality_model.predict_quality,
                  mixing.mix_sources, near_duplicates.find_near_duplicates, corpus_pipeline.run):
        assert query(spark, where).count() == 0, query.__name__
