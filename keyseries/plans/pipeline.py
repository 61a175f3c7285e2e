"""The ingestion job: landed responses of pending runs to an updated store, run log, findings and alerts.

One plan handles every pending run of a mode and every series at once:

1. seed the catalog with configured series it lacks;
2. split the payloads by provider, normalise them (routing, aliases, BLS quota fallback) and
   append the row counts per run and series;
3. keep rows inside each run's window and drop rows that break the table rules;
4. upsert them into the stored observations, rewriting only the touched years;
5. run the quality checks and append the findings; what concerns the
   whole table is stored once, under the run that landed last;
6. roll each run up to a log row (with the true inserted and updated counts) and append it;
7. evaluate the alert rules, apply cooldowns from the history and append emitted alerts.

A bad series never stops the others: its rows are missing and its error is in the run's
statistics and log message. Critical findings mark the run failed but keep the write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyseries import versions
from keyseries.operators import alerts as AL
from keyseries.operators import catalog as C
from keyseries.operators import quality as Q
from keyseries.operators import runs as R
from keyseries.operators.analytics import OBS_KEY
from keyseries.operators.quality import valid_observations
from keyseries.plans import store
from keyseries.session import job_dir, materialize
from keyseries.sources import routing as RT
from keyseries.tables import STORED_TABLES, read_table, table_path

# ---------------------------------------------------------------------------- store

def prepare_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> str:
    """A store that starts with the stored tables of ``tables_dir``; tables that it has already stay.

    Only valid observations are taken: a catalog series, a date, and one row per key.
    """
    target = store_dir or job_dir(spark, "store")
    for name in (*STORED_TABLES, "run_series_stats"):
        if name != "observations":
            store.copy_table(spark, tables_dir, target, name)
        elif not versions.exists(spark, table_path(target, name)) and versions.exists(spark, table_path(tables_dir, name)):
            observations = read_table(spark, tables_dir, name)
            store.write_table(valid_observations(observations, read_table(spark, target, "series_catalog")), target, name)
        else:
            store.copy_table(spark, tables_dir, target, name)
    return target


# ---------------------------------------------------------------------------- steps

def windowed_rows(series: RT.SeriesRows, catalog: DataFrame) -> DataFrame:
    """Data rows of each pending run inside its window, valid for the store.

    Rows need a date and a catalog series; repeats of a key keep the greatest value.
    """
    kept = series.rows.where("in_window").join(catalog.select("series_id"), "series_id", "left_semi")
    return kept.groupBy("run_id", *OBS_KEY).agg(
        F.max("value").alias("value"), F.max("last_fetch").alias("load_timestamp"), F.max("first_fetch").alias("first_fetch"))


def key_counts(run_rows: DataFrame, observations: DataFrame) -> DataFrame:
    """Per run: keys inserted and updated, applying runs in landing order against the stored table."""
    w = Window.partitionBy(*OBS_KEY).orderBy("first_fetch", "run_id")
    chained = run_rows.select("run_id", *OBS_KEY, F.lag("run_id").over(w).alias("prev_run"))
    stored = observations.select(*OBS_KEY).distinct().withColumn("stored", F.lit(True))
    j = chained.join(stored, OBS_KEY, "left")
    present = F.col("prev_run").isNotNull() | F.col("stored").isNotNull()
    return j.groupBy("run_id").agg(F.count_if(~present).alias("total_rows_inserted"),
                                   F.count_if(present).alias("total_rows_updated"))


def merge_runs(stored: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Stored rows of the touched years with the runs' rows upserted; a later run wins."""
    base = stored.select(*OBS_KEY, F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("first_fetch"),
                         "load_timestamp", "value")
    new = run_rows.select(*OBS_KEY, F.lit(1).alias("src"), "first_fetch", "load_timestamp", "value")
    best = base.unionByName(new).groupBy(*OBS_KEY).agg(
        F.max(F.struct("src", "first_fetch", "load_timestamp", "value")).alias("b"))
    return best.select(*OBS_KEY, F.col("b.value").alias("value"), F.col("b.load_timestamp").alias("load_timestamp"))


def log_rows(stats: DataFrame, findings: DataFrame, runs: DataFrame, counts: DataFrame) -> DataFrame:
    """New ingestion_log rows: the run rollup with timing and true inserted and updated counts."""
    roll = R.run_rollup(stats, findings)
    return roll.join(runs, "run_id").join(counts, "run_id", "left").select(
        "run_id", F.col("first_fetch").alias("run_timestamp"), "mode", "series_ingested", "total_rows_fetched",
        F.coalesce("total_rows_inserted", F.lit(0)).cast("long").alias("total_rows_inserted"),
        F.coalesce("total_rows_updated", F.lit(0)).cast("long").alias("total_rows_updated"),
        (F.unix_micros("last_fetch") - F.unix_micros("first_fetch")).cast("double").alias("duration_us"),
        "status", "error_message",
    ).withColumn("duration_seconds", F.col("duration_us") / 1e6).drop("duration_us")


# ---------------------------------------------------------------------------- jobs

def ingest(spark: SparkSession, tables_dir: str, store_dir: str, mode: str = "incremental",
           as_of=None) -> DataFrame:
    """Ingest every pending run of ``mode`` from ``tables_dir`` into the store at ``store_dir``.

    Returns one row per processed run: status, counts, findings and alerts raised.
    """
    config = read_table(spark, tables_dir, "series_config")
    payloads_all = read_table(spark, tables_dir, "payloads")
    mapping = read_table(spark, tables_dir, "source_mapping")
    rules = read_table(spark, tables_dir, "alert_rules")
    log_before = read_table(spark, store_dir, "ingestion_log")
    payloads = payloads_all.where(F.col("mode") == mode).join(log_before.select("run_id"), "run_id", "left_anti")

    # 1. seed the catalog
    new_catalog, _ = C.seed_catalog(config, read_table(spark, store_dir, "series_catalog"))
    catalog = store.write_table(new_catalog.drop("seeded"), store_dir, "series_catalog")

    # 2-3. normalise once, join to the series once, then window and validate
    fetched = RT.fetched(config, payloads, mapping)
    runs, series = fetched.runs, RT.series_rows(fetched)
    all_stats = store.append_rows(spark, store_dir, "run_series_stats", RT.fetch_stats(series), "run_id", "series_id")
    stats = all_stats.join(runs.select("run_id"), "run_id", "left_semi")
    run_rows = materialize(windowed_rows(series, catalog), "run-rows")

    # 4. upsert, touched years only. Counts are stored before the rows, and a rerun keeps them: a stop in between
    # cannot make new keys look like updated ones.
    counts = store.append_rows(spark, store_dir, "run_key_counts",
                               key_counts(run_rows, read_table(spark, store_dir, "observations")), "run_id")
    store.apply_change(spark, table_path(store_dir, "observations"), run_rows, merge_runs)
    observations = read_table(spark, store_dir, "observations")

    # 5. quality checks per run, appended once
    check_as_of = as_of if as_of is not None else dt.date.today()
    last_run = runs.orderBy(F.desc("last_fetch"), F.desc("run_id")).limit(1)
    findings = Q.run_quality_checks(config, catalog, observations, stats, runs.select("run_id", "mode"), check_as_of, last_run)
    dq = store.append_rows(spark, store_dir, "dq_report", Q.stamp_findings(findings, check_as_of), "report_id")

    # 6. run log
    new_log = log_rows(stats, dq.join(runs.select("run_id"), "run_id", "left_semi"), runs, counts)
    log = store.append_rows(spark, store_dir, "ingestion_log", new_log, "run_id")

    # 7. alerts over all logged runs, cooldown from history, appended once
    history = read_table(spark, store_dir, "alert_history")
    notes = AL.alert_notifications(log, dq, all_stats, observations, catalog, rules, history)
    alerts = materialize(AL.alert_rows(notes).join(history.select("alert_id"), "alert_id", "left_anti"), "alerts")
    store.append_rows(spark, store_dir, "alert_history", alerts, "alert_id")

    f_counts = dq.join(runs.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("findings"), F.count_if(F.col("severity") == "critical").alias("critical"))
    a_counts = alerts.groupBy("run_id").agg(F.count(F.lit(1)).alias("alerts"))
    return log.join(runs.select("run_id"), "run_id", "left_semi").join(f_counts, "run_id", "left") \
        .join(a_counts, "run_id", "left").select(
            "run_id", "mode", "status", "total_rows_fetched", "total_rows_inserted", "total_rows_updated",
            F.coalesce("findings", F.lit(0)).cast("long").alias("findings"),
            F.coalesce("critical", F.lit(0)).cast("long").alias("critical"),
            F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"), "error_message")


def run_ingestion(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                  as_of=dt.date(2026, 12, 31)) -> DataFrame:
    """One incremental ingestion job end to end over the pending runs (see the module docstring)."""
    target = prepare_store(spark, tables_dir, store_dir)
    return ingest(spark, tables_dir, target, "incremental", as_of)


def run_backfill(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                 as_of=dt.date(2026, 12, 31)) -> DataFrame:
    """The ingestion job for backfill runs (3,650-day window, missing-series check)."""
    target = prepare_store(spark, tables_dir, store_dir)
    return ingest(spark, tables_dir, target, "backfill", as_of)


def daily_flow(spark: SparkSession, tables_dir: str, store_dir: str | None = None, as_of=dt.date(2026, 12, 31),
               fail_on_status: bool = True, fail_on_critical: bool = True, fail_on_warning: bool = False) -> DataFrame:
    """Scheduled daily entry point: prepare the store, ingest incrementally, report run health with gates."""
    target = prepare_store(spark, tables_dir, store_dir)
    done = ingest(spark, tables_dir, target, "incremental", as_of)
    health = R.run_health(read_table(spark, target, "ingestion_log"), read_table(spark, target, "dq_report"),
                          fail_on_status, fail_on_critical, fail_on_warning)
    return health.join(done.select("run_id"), "run_id", "left_semi")


def append_run_log(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append one log row per pending run not yet logged, and return the new log."""
    config = read_table(spark, tables_dir, "series_config")
    payloads = read_table(spark, tables_dir, "payloads")
    mapping = read_table(spark, tables_dir, "source_mapping")
    catalog = read_table(spark, tables_dir, "series_catalog")
    target = store_dir or job_dir(spark, "log")
    store.copy_table(spark, tables_dir, target, "ingestion_log")
    pending = payloads.join(read_table(spark, target, "ingestion_log").select("run_id"), "run_id", "left_anti")
    fetched = RT.fetched(config, pending, mapping)
    series = RT.series_rows(fetched)
    counts = key_counts(windowed_rows(series, catalog), read_table(spark, tables_dir, "observations"))
    new_log = log_rows(RT.fetch_stats(series), read_table(spark, tables_dir, "dq_report"), fetched.runs, counts)
    after = store.append_rows(spark, target, "ingestion_log", new_log, "run_id")
    return after.select("run_id", "run_timestamp", "mode", "total_rows_fetched", "status")


def append_run_series_stats(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the fetch statistics of pending runs, so that roll-ups and error rates see them. Stored pairs stay."""
    target = store_dir or job_dir(spark, "stats")
    store.copy_table(spark, tables_dir, target, "run_series_stats")
    fresh = RT.series_fetch_stats(*(read_table(spark, tables_dir, n) for n in ("series_config", "payloads", "source_mapping")))
    return store.append_rows(spark, target, "run_series_stats", fresh, "run_id", "series_id")


def init_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create absent stored tables in ``tables_dir`` and register the analytical views."""
    return store.init_store(spark, tables_dir)
