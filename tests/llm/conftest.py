"""Small corpora for the operator tests. All texts, keys and labels in these tests are made up for them."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents from (id, text) or (id, text, lang) rows, with columns whose names operators use for their own."""
    def build(*rows) -> DataFrame:
        full = [(i, t, (*rest, None)[0], "made-up", len(t or ""), 1.0, True, "x") for i, t, *rest in rows]
        return spark.createDataFrame(full, DOCUMENT + ", score double, kept boolean, component_id string")

    return build


@pytest.fixture()
def folder(scratch):
    """Write tables as a corpus folder and return its path."""
    def write(**tables: DataFrame) -> str:
        for name, table in tables.items():
            table.write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write
