"""Alert cooldown over a stream of candidate alerts, with the last emitted time per rule as state.

Candidates are grouped by rule with ``applyInPandasWithState``: each rule's group holds only
the micro-batch's candidates of that rule, and the state is one timestamp. Within a batch,
candidates are taken in (timestamp, alert_id) order; a candidate is emitted when the rule
has not emitted before or its time is at or after the last emitted time plus the rule's
cooldown. The state lives in the checkpoint, so it survives restarts.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyseries.operators.alerts import DEFAULT_COOLDOWN_HOURS
from keyseries.session import job_dir, make_importable
from keyseries.tables import SCHEMAS, read_table, stream_path

OUTPUT_SCHEMA = "alert_id string, rule_name string, timestamp timestamp"
STATE_SCHEMA = "last_emitted_us long"


def _cooldown_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the rule's candidates that fall outside the cooldown, updating the last emitted time."""
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True)
    rows["us"] = (pd.to_datetime(rows["timestamp"]).astype("datetime64[us]").astype("int64"))
    rows = rows.sort_values(["us", "alert_id"], kind="mergesort")
    last = state.get[0] if state.exists else None
    kept = []
    for us, gap_h, alert_id, ts in zip(rows["us"], rows["cooldown_hours"], rows["alert_id"], rows["timestamp"]):
        gap = int(round(float(gap_h) * 3600 * 1_000_000))
        if last is None or us >= last + gap:
            last = int(us)
            kept.append((alert_id, key[0], ts))
    state.update((last,))
    if kept:
        yield pd.DataFrame(kept, columns=["alert_id", "rule_name", "timestamp"])


def cooldown_stream(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """The streaming cooldown plan: candidates (alert_id, rule_name, timestamp) joined to rule cooldowns."""
    cool = rules.select(F.col("name").alias("rule_name"), "cooldown_hours")
    c = candidates.join(cool, "rule_name", "left").select(
        "alert_id", "rule_name", "timestamp",
        F.coalesce("cooldown_hours", F.lit(DEFAULT_COOLDOWN_HOURS)).alias("cooldown_hours"))
    return c.groupBy("rule_name").applyInPandasWithState(
        _cooldown_step, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_cooldown_stream(spark: SparkSession, source_path: str, rules: DataFrame, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    make_importable(spark)
    reader = spark.readStream.schema(SCHEMAS["alert_history"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cands = reader.parquet(source_path).select("alert_id", "rule_name", "timestamp")
    return cooldown_stream(cands, rules).writeStream.format("parquet").outputMode("append") \
        .option("path", output).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_cooldown(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cooldown over the stored alert history read as a stream; returns the emitted alerts."""
    work = work_dir or job_dir(spark, "stream-cooldown")
    q = start_cooldown_stream(spark, stream_path(tables_dir, "alert_history"), read_table(spark, tables_dir, "alert_rules"),
                              f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{work}/out")
