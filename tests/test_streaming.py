"""Each stream equals its batch form, also when stopped after part of the input and restarted."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from keyseries.operators import alerts as AL
from keyseries.operators import changes as X
from keyseries.streaming import cooldown, digest, upsert
from keyseries.tables import read_table

T = dt.datetime


def _parts(df, key, parts):
    """Split ``df`` into ``parts`` slices in ``key`` order: the files that land one after another."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    return [ranked.where(F.col("_part") == p).drop("_part") for p in range(1, parts + 1)]


def _land(part, landing, i):
    part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i:03d}"))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_upsert_equals_replay_across_restart(spark, sf01, scratch):
    obs = read_table(spark, sf01, "observations")
    revs = read_table(spark, sf01, "revisions")
    landing = os.path.join(scratch, "landing")
    store_path = os.path.join(scratch, "store")
    upsert.seed_store(obs, store_path)
    ckpt = os.path.join(scratch, "ckpt")
    for i, part in enumerate(_parts(revs, "batch_id", 4)):
        _land(part, landing, i)
        if i in (1, 3):
            q = upsert.start_upsert_stream(spark, f"{landing}/*", store_path, ckpt)
            q.awaitTermination()
    # reprocessing the same input from a fresh checkpoint changes nothing
    q = upsert.start_upsert_stream(spark, f"{landing}/*", store_path, os.path.join(scratch, "ckpt2"))
    q.awaitTermination()
    cols = ["series_id", "observation_date", "value", "load_timestamp"]
    assert _rows(upsert.read_upserted(spark, store_path), cols) == _rows(X.apply_revision_log(obs, revs), cols)


def test_stream_cooldown_keeps_state_across_restart(spark, scratch):
    base = T(2026, 3, 1)
    rows = [(f"a{i:03d}", "x" if i % 3 else "y", "info", None, base + dt.timedelta(minutes=17 * i), "d", "{}", None)
            for i in range(60)]
    hist = spark.createDataFrame(rows, "alert_id string, rule_name string, severity string, description string, "
                                       "timestamp timestamp, details string, metadata string, acknowledged boolean")
    rules = spark.createDataFrame([("x", True, "info", "d", 1.0, None)],
                                  "name string, enabled boolean, severity string, description string, cooldown_hours double, "
                                  "condition struct<type:string>")
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(_parts(hist, "timestamp", 3)):
        _land(part, landing, i)
        cooldown.start_cooldown_stream(spark, f"{landing}/*", rules, out, ckpt).awaitTermination()
    got = sorted((r.alert_id, r.rule_name, r.timestamp) for r in spark.read.parquet(out).collect())
    cands = hist.select(F.col("alert_id").alias("run_id"), "rule_name", "timestamp")
    empty = hist.limit(0)
    expected = sorted(tuple(r) for r in AL.alert_cooldown(cands, rules, empty).select("run_id", "rule_name", "timestamp").collect())
    assert got == expected


def test_stream_digest_equals_batch_digest(spark, sf01, scratch):
    hist = read_table(spark, sf01, "alert_history")
    extra = hist.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 40 DAYS")) \
        .withColumn("alert_id", F.concat("alert_id", F.lit("-later")))
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first, second, third = _parts(hist.unionByName(extra), "timestamp", 3)
    # files land in time order; the first one lands twice, and its repeats count once
    for i, part in enumerate([first, first, second, third]):
        _land(part, landing, i)
        digest.start_digest_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
    cols = ["day", "critical", "warning", "info", "total"]
    assert _rows(digest.read_digest(spark, out), cols) == _rows(AL.alert_digest(hist.unionByName(extra)), cols)
