"""From raw documents to training tokens: five stages, each over everything that the one before it kept.

Each stage takes the session, its documents and the folder of the corpus tables. All but the last return documents
with the same columns; the last returns token ids. ``run`` writes each stage's result to the shared folder and reads it
back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyseries.llm.bpe_stream import encode_documents
from keyseries.llm.corpus import read_corpus, stage
from keyseries.llm.mixing import filed_sources, repeat_to_targets, tempered_weights
from keyseries.llm.near_duplicates import drop_near_duplicates
from keyseries.llm.secret_scan import redact_secrets
from keyseries.llm.token_counts import read_definition
from keyseries.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    return drop_toxic(docs, read_corpus(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights; none is left out."""
    return repeat_to_targets(docs, filed_sources(docs), tempered_weights(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, read_definition("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_corpus(spark, tables_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
