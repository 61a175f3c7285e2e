"""Routing configured series to their provider's rows, the BLS quota fallback and per-series fetch statistics.

Every job here reads the landed payloads once: one pass splits them by provider, and :func:`fetched` normalises each
provider's folder into one row set (data rows, provider error rows and HTTP failures), which is written once to the
shared folder and then feeds routing, the fallback decision and the statistics.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyseries.functions.scalars import KNOWN_SOURCES, is_quota_error, source_name
from keyseries.operators.catalog import configured_series, request_id
from keyseries.operators.quality import expected_pairs
from keyseries.session import job_dir, materialize
from keyseries.sources.landing import land, landed
from keyseries.sources.providers import provider_rows

OK_STATUSES = [200, 204]


def routed_series(config: DataFrame) -> DataFrame:
    """Configured series with their normalised source and provider request id."""
    return configured_series(config).select(
        "series_id", "ordinal", source_name("source").alias("source"),
        request_id("source_series_id", "series_id").alias("request_id"))


def pending_runs(payloads: DataFrame) -> DataFrame:
    """One row per pending run: mode, requested start and the landing window."""
    return payloads.groupBy("run_id").agg(
        F.first("mode").alias("mode"), F.min("requested_start").alias("requested_start"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))


@dataclass
class Fetched:
    """The parsed landing of pending runs, shared by routing, fallback and statistics."""

    series: DataFrame   # configured series: series_id, ordinal, source, request_id
    rows: DataFrame     # run_id, source, request_id, page, observation_date, value, error, http_error
    runs: DataFrame     # pending runs


def fetched(config: DataFrame, payloads: DataFrame, mapping: DataFrame, sources: Collection[str] = KNOWN_SOURCES,
            keep: bool = True) -> Fetched:
    """Normalise the payloads of the given providers; the run list always covers all of them.

    HTTP failures (a status other than 200 or 204) become error rows of their request. One row with a NULL
    ``http_error`` marks each request that got any response, so statistics can tell "no rows" from "no response". With
    ``keep``, the rows are written once to the shared folder, for jobs that read them several times.
    """
    spark, path = payloads.sparkSession, job_dir(payloads.sparkSession, "payloads")
    land(payloads, path)
    responses = materialize(landed(spark, path).drop("body"), "responses")
    failed = ~F.col("http_status").isin(OK_STATUSES)
    answers = responses.groupBy("run_id", source_name("source").alias("source"), "request_id",
                                F.when(failed, F.col("page")).alias("page"), failed.alias("http_error")).agg(
        F.min(F.when(failed, F.coalesce("error", F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))))).alias("error"))
    marks = answers.select("run_id", "source", "request_id").distinct().withColumns(
        {"page": F.lit(None).cast("int"), "error": F.lit(None).cast("string"), "http_error": F.lit(None).cast("boolean")})
    others = answers.where("http_error").unionByName(marks).withColumns(
        {"observation_date": F.lit(None).cast("date"), "value": F.lit(None).cast("double")})
    rows = provider_rows(lambda name: landed(spark, path, name), mapping, sources) \
        .withColumn("http_error", F.lit(False)).unionByName(others)
    return Fetched(routed_series(config), materialize(rows, "fetched-rows") if keep else rows,
                   materialize(pending_runs(responses), "pending-runs"))


def route_sources(config: DataFrame, payloads: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every configured series' rows from its own provider's normaliser, per pending run.

    The join runs on (source, request id), so one request can feed several series. A
    series whose source is unknown gets one error row per run; nothing else is affected.
    """
    f = fetched(config, payloads, mapping, keep=False)
    known = F.col("source").isin(KNOWN_SOURCES)
    data = f.rows.where(~F.col("http_error")).join(f.series.where(known).drop("ordinal"), ["source", "request_id"]).select(
        "run_id", "series_id", "observation_date", "value", "error")
    unknown = expected_pairs(f.runs.select("run_id"), f.series.where(~known)).select(
        "run_id", "series_id", F.lit(None).cast("date").alias("observation_date"), F.lit(None).cast("double").alias("value"),
        F.concat(F.lit("unknown source: "), F.col("source")).alias("error"))
    return data.unionByName(unknown)


def _requests(f: Fetched) -> DataFrame:
    """Per run and configured series: the source and request that it takes its rows from.

    After a run's first BLS quota error in config order, that and all later BLS series are ``switched``: they take the
    FRED response requested under their own id.
    """
    quota = f.rows.where((F.col("source") == "BLS") & (F.col("http_error") == F.lit(False)) & F.col("observation_date").isNull()
                         & is_quota_error(F.col("error"))).select("run_id", "source", "request_id").distinct()
    cut = quota.join(f.series, ["source", "request_id"]).groupBy("run_id").agg(F.min("ordinal").alias("cut"))
    switched = F.coalesce((F.col("source") == "BLS") & (F.col("ordinal") >= F.col("cut")), F.lit(False))
    return expected_pairs(f.runs.join(cut, "run_id", "left"), f.series).select(
        "run_id", "series_id", F.col("source").alias("own_source"), switched.alias("switched"),
        F.when(switched, F.lit("FRED")).otherwise(F.col("source")).alias("source"),
        F.when(switched, F.col("series_id")).otherwise(F.col("request_id")).alias("request_id"))


def source_fallback(config: DataFrame, payloads: DataFrame, mapping: DataFrame) -> DataFrame:
    """After a run's first BLS quota error in config order, that and all later BLS series use FRED.

    A switched series whose FRED response is absent or failed counts as ingested with 0 rows.
    """
    f = fetched(config, payloads, mapping, sources=("BLS", "FRED"))
    got = f.rows.where(F.col("observation_date").isNotNull()).groupBy("run_id", "source", "request_id").agg(
        F.count(F.lit(1)).alias("n"))
    return _requests(f).where(F.col("own_source") == "BLS").join(got, ["run_id", "source", "request_id"], "left").select(
        "run_id", "series_id", F.col("source").alias("used_source"), F.coalesce("n", F.lit(0)).alias("rows_fetched"))


@dataclass
class SeriesRows:
    """What each series of each pending run got: the requests, and their rows joined to the series once."""

    requests: DataFrame  # run_id, series_id, own_source, switched, source, request_id, and the columns of the run
    rows: DataFrame      # run_id, series_id, page, observation_date, value, error, answered, in_window, fetch times


def series_rows(f: Fetched) -> SeriesRows:
    """Rows of every configured series after the fallback. Failures of a switched series are soft: no error, no rows.

    ``in_window`` rows lie between the run's requested start and the date of its last response.
    """
    requests = materialize(_requests(f), "series-requests")
    known = requests.where(F.col("source").isin(KNOWN_SOURCES))
    date = F.col("observation_date")
    rows = f.rows.join(known, ["run_id", "source", "request_id"]).where(~F.col("switched") | date.isNotNull()) \
        .join(f.runs, "run_id").select(
            "run_id", "series_id", "page", "observation_date", "value", "error", F.col("http_error").isNull().alias("answered"),
            F.coalesce((date >= F.col("requested_start")) & (date <= F.to_date("last_fetch")), F.lit(False)).alias("in_window"),
            "first_fetch", "last_fetch")
    return SeriesRows(requests, materialize(rows, "series-rows"))


def _days(date: Column) -> Column:
    """Number of distinct days among dates of one year: each day is a bit in one of six words."""
    day = F.dayofyear(date) - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day % 64)
    words = [F.bit_or(F.when(F.floor(day / 64) == word, bit)) for word in range(6)]
    return reduce(Column.__add__, (F.coalesce(F.bit_count(w), F.lit(0)) for w in words))


def fetch_stats(s: SeriesRows) -> DataFrame:
    """Per pending run and configured series: rows fetched, rows kept in the run window, outcome and error.

    Dates are first counted by year, so a task keeps one small group for each year of a series and none of its rows.
    Errors, of which a response has one at most, are aggregated apart: their texts would make Spark sort all rows.
    """
    date, key = F.col("observation_date"), ["run_id", "series_id"]
    years = s.rows.groupBy(*key, F.year(date).alias("year")).agg(
        F.count(date).alias("fetched"), _days(F.when(F.col("in_window"), date)).alias("processed"), F.max("answered").alias("answered"))
    per = years.groupBy(*key).agg(
        F.sum("fetched").alias("fetched"), F.sum("processed").cast("long").alias("processed"), F.max("answered").alias("answered"))
    errors = s.rows.where(F.col("error").isNotNull()).groupBy(*key).agg(
        F.min(F.struct(F.coalesce("page", F.lit(0)).alias("p"), "error")).alias("first"))
    error = F.when(~F.col("own_source").isin(KNOWN_SOURCES), F.concat(F.lit("unknown source: "), F.col("own_source"))) \
        .when(F.col("first").isNotNull(), F.col("first.error")) \
        .when(~F.col("switched") & ~F.coalesce("answered", F.lit(False)), F.lit("no response"))
    return s.requests.join(per, key, "left").join(errors, key, "left").select(
        "run_id", "series_id", F.coalesce("fetched", F.lit(0)).alias("rows_fetched"),
        F.coalesce("processed", F.lit(0)).alias("rows_processed"),
        F.when(error.isNull(), "ok").otherwise("error").alias("outcome"),
        F.concat("series_id", F.lit(": "), error).alias("error"))


def series_fetch_stats(config: DataFrame, payloads: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per pending run and configured series: rows fetched, rows kept, outcome and error text."""
    return fetch_stats(series_rows(fetched(config, payloads, mapping)))
