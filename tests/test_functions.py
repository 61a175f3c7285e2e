"""Scalar expressions: period codes, number cleaning, thresholds, quota errors, categories, month keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyseries.functions import (
    clean_census_number,
    default_category,
    freshness_threshold,
    is_quota_error,
    month_key,
    period_to_date,
    plain_number,
    source_name,
)


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_period_to_date(spark):
    rows = [("2024", "M06"), ("2024", "Q03"), ("2024", "A01"), ("2024", "X99"), ("2024", "M13"), ("2024", "Q02"),
            ("2024", "Q05"), ("20x4", "M01"), (None, "M01"), ("2024", None)]
    got = _one(spark, period_to_date(F.col("y"), F.col("p")), rows, "y string, p string")
    assert got == [dt.date(2024, 6, 1), dt.date(2024, 7, 1), dt.date(2024, 1, 1), None, None, dt.date(2024, 4, 1),
                   None, None, None, None]


def test_plain_number_rejects_non_plain_text(spark):
    rows = [(".",), ("1,000",), ("1d",), ("NaN",), ("1e3",), ("-2.5",), ("+.5",), ("",), (None,), ("Infinity",), (" 7",)]
    got = _one(spark, plain_number(F.col("t")), rows, "t string")
    assert got == [None, None, None, None, 1000.0, -2.5, 0.5, None, None, None, None]


def test_census_number_drops_placeholders(spark):
    rows = [("-",), ("(X)",), ("(NA)",), ("(S)",), ("",), ("  12.5\t",), ("1,2",), (None,)]
    got = _one(spark, clean_census_number(F.col("t")), rows, "t string")
    assert got == [None, None, None, None, None, 12.5, None, None]


def test_freshness_threshold_by_first_letter(spark):
    rows = [("Daily",), (" daily",), ("Weekly, Ending Friday",), ("Monthly, End of Period",), ("quarterly",),
            ("Annual",), ("Irregular (as auctioned)",), (None,), ("\tmonthly",)]
    got = _one(spark, freshness_threshold(F.col("f")), rows, "f string")
    assert got == [10, 10, 28, 90, 200, 550, 180, 180, 90]


def test_quota_error_needs_both_phrases(spark):
    rows = [("Request could not be serviced: the daily threshold for this key has been reached.",),
            ("request could not be serviced",), ("daily threshold",), (None,)]
    assert _one(spark, is_quota_error(F.col("m")), rows, "m string") == [True, False, False, False]


def test_default_category_and_source(spark):
    rows = [(1, " bls "), (2, None), (7, ""), (3, "Census")]
    df = spark.createDataFrame(rows, "tier int, source string")
    got = df.select(default_category("tier").alias("c"), source_name("source").alias("s")).collect()
    assert [(r.c, r.s) for r in got] == [("core", "BLS"), ("extended", "FRED"), ("tier_7", "FRED"), ("tier_3", "CENSUS")]


def test_month_key(spark):
    rows = [("2024-03",), ("2024-03-17",), ("2024-13",), ("March 2024",), ("2024-02-30",), (None,)]
    got = _one(spark, month_key(F.col("d")), rows, "d string")
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None, None]
