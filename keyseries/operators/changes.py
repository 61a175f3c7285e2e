"""Changes to the observations table: dedupe, upsert and revision replay.

Parquet has no MERGE, so every change is a function from the old table to the new one.
Merges are written as ``union`` + ``groupBy(key).agg(max(struct(...)))``: one shuffle on the
fine-grained (series, date) key with a map-side combine, instead of a join. The struct's
first field ranks the source of a row (stored, then revision), the next fields rank rows
within a source, and ``max`` keeps the winner. Repeated keys, which can hold a large share
of a batch, collapse before they are shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyseries.operators.analytics import OBS_KEY

OBS_COLUMNS = ["series_id", "observation_date", "value", "load_timestamp"]


def reduce_observations(observations: DataFrame) -> DataFrame:
    """One row per key: the latest load time (NULL oldest), ties to the greater value (NULL lowest)."""
    best = observations.groupBy(*OBS_KEY).agg(F.max(F.struct("load_timestamp", "value")).alias("b"))
    return best.select(*OBS_KEY, F.col("b.value").alias("value"), F.col("b.load_timestamp").alias("load_timestamp"))


def dedupe_revisions(revisions: DataFrame) -> DataFrame:
    """Collapse each batch to one row per key, keeping the last-arrived row, with the number of copies."""
    best = revisions.groupBy("batch_id", *OBS_KEY).agg(
        F.max(F.struct("load_timestamp", "value")).alias("b"), F.count(F.lit(1)).alias("copies"))
    return best.select("batch_id", *OBS_KEY, F.col("b.value").alias("value"),
                       F.col("b.load_timestamp").alias("load_timestamp"), "copies")


DEDUPE_REVISIONS_SQL = """
SELECT batch_id, series_id, observation_date, value, load_timestamp, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, series_id, observation_date
             ORDER BY load_timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY batch_id, series_id, observation_date) AS copies
  FROM revisions) WHERE rn = 1
"""


def build_vintages(observations: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version of each observation with the time that it held.

    The stored row comes first and has no start (``valid_from`` NULL); the last-arrived row of each batch follows in
    order of load time, the greatest batch among equal times. A row that repeats the value before it starts no new
    version. The current version has no end. Windows run over one key, so a series re-sent in every batch spreads out.
    """
    stored = reduce_observations(observations).select(*OBS_KEY, F.lit(None).cast("timestamp").alias("valid_from"), "value")
    arrived = dedupe_revisions(revisions).groupBy(*OBS_KEY, F.col("load_timestamp").alias("valid_from")).agg(
        F.max_by("value", "batch_id").alias("value"))
    by_time = Window.partitionBy(*OBS_KEY).orderBy(F.asc_nulls_first("valid_from"))
    first = F.row_number().over(by_time) == 1
    starts = stored.unionByName(arrived).withColumn("starts", first | ~F.col("value").eqNullSafe(F.lag("value").over(by_time)))
    return starts.where("starts").select(*OBS_KEY, F.row_number().over(by_time).cast("long").alias("version"), "value", "valid_from",
                                         F.lead("valid_from").over(by_time).alias("valid_to"))


def as_of(vintages: DataFrame, moment) -> DataFrame:
    """The observations as they stood at a moment, from their versions."""
    at = F.lit(moment).cast("timestamp")
    return vintages.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*OBS_KEY, "value")


BUILD_VINTAGES_SQL = "WITH d AS (" + DEDUPE_REVISIONS_SQL + """),
r AS (SELECT series_id, observation_date, load_timestamp AS valid_from, arg_max(struct_pack(v := value), batch_id).v AS value
      FROM d GROUP BY ALL
      UNION ALL
      SELECT series_id, observation_date, NULL, value FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, observation_date
            ORDER BY load_timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM observations) WHERE rn = 1),
s AS (SELECT *, lag(value) OVER w AS before, row_number() OVER w AS n FROM r
      WINDOW w AS (PARTITION BY series_id, observation_date ORDER BY valid_from NULLS FIRST))
SELECT series_id, observation_date, row_number() OVER w AS version, value, valid_from, lead(valid_from) OVER w AS valid_to
FROM s WHERE n = 1 OR value IS DISTINCT FROM before
WINDOW w AS (PARTITION BY series_id, observation_date ORDER BY valid_from NULLS FIRST)
"""


def series_revision_history(revisions: DataFrame) -> DataFrame:
    """Per key: how often it arrived, how often its value changed, and by how much in all and at most."""
    order = F.struct("load_timestamp", "batch_id")
    w = Window.partitionBy(*OBS_KEY).orderBy("load_timestamp", "batch_id")
    rows = dedupe_revisions(revisions).withColumn("before", F.lag("value").over(w)).withColumn("n", F.row_number().over(w))
    first, last = F.min_by("value", order), F.max_by("value", order)
    return rows.groupBy(*OBS_KEY).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if((F.col("n") > 1) & ~F.col("value").eqNullSafe(F.col("before"))).alias("revisions"),
        first.alias("first_value"), last.alias("last_value"), (last - first).alias("net_change"),
        F.max(F.abs(F.col("value") - F.col("before"))).alias("largest_change"))


SERIES_REVISION_HISTORY_SQL = "WITH d AS (" + DEDUPE_REVISIONS_SQL + """),
o AS (SELECT *, lag(value) OVER w AS before, row_number() OVER w AS n,
             row_number() OVER (PARTITION BY series_id, observation_date ORDER BY load_timestamp DESC, batch_id DESC) AS back
      FROM d WINDOW w AS (PARTITION BY series_id, observation_date ORDER BY load_timestamp, batch_id))
SELECT series_id, observation_date, count(*) AS arrivals,
       count(*) FILTER (WHERE n > 1 AND value IS DISTINCT FROM before) AS revisions,
       max(value) FILTER (WHERE n = 1) AS first_value, max(value) FILTER (WHERE back = 1) AS last_value,
       max(value) FILTER (WHERE back = 1) - max(value) FILTER (WHERE n = 1) AS net_change,
       max(abs(value - before)) AS largest_change
FROM o GROUP BY series_id, observation_date
"""


def latest_batch_id(revisions: DataFrame) -> DataFrame:
    return revisions.agg(F.max("batch_id").alias("batch_id"))


def upsert_observations(observations: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one batch into stored observations by (series, date).

    A batch key takes the batch's last-arrived value, even NULL, and its load time; other
    keys keep the stored row (reduced to one per key). Nothing is deleted. Upserting the
    same batch twice gives the same table as once.
    """
    stored = observations.select(*OBS_KEY, F.lit(0).alias("src"), "load_timestamp", "value")
    incoming = batch.select(*OBS_KEY, F.lit(1).alias("src"), "load_timestamp", "value")
    best = stored.unionByName(incoming).groupBy(*OBS_KEY).agg(
        F.max(F.struct("src", "load_timestamp", "value")).alias("b"))
    return best.select(*OBS_KEY, F.col("b.value").alias("value"), F.col("b.load_timestamp").alias("load_timestamp"))


_REDUCED_SQL = """
stored AS (
  SELECT series_id, observation_date, value, load_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, observation_date
        ORDER BY load_timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM observations) WHERE rn = 1),
b AS (
  SELECT series_id, observation_date, value, load_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, observation_date
        ORDER BY load_timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM revisions WHERE batch_id = (SELECT max(batch_id) FROM revisions)) WHERE rn = 1)
"""

UPSERT_OBSERVATIONS_SQL = "WITH " + _REDUCED_SQL + """
SELECT * FROM b
UNION ALL
SELECT s.* FROM stored s ANTI JOIN b USING (series_id, observation_date)
"""


def upsert_counts(observations: DataFrame, batch: DataFrame) -> DataFrame:
    """Inserted, updated and unchanged-value key counts of one batch against stored observations.

    One row; ``batch_id`` is the batch's id (NULL for an empty batch).
    """
    b = batch.groupBy(*OBS_KEY).agg(F.max(F.struct("load_timestamp", "value")).alias("m"), F.max("batch_id").alias("batch_id"))
    stored = reduce_observations(observations).select(
        *OBS_KEY, F.col("value").alias("stored_value"), F.lit(True).alias("present"))
    joined = b.join(stored, OBS_KEY, "left")
    return joined.agg(
        F.max("batch_id").alias("batch_id"),
        F.count_if(F.col("present").isNull()).alias("inserted"),
        F.count_if(F.col("present")).alias("updated"),
        F.count_if(F.col("present") & F.col("m.value").eqNullSafe(F.col("stored_value"))).alias("unchanged_values"),
    )


UPSERT_COUNTS_SQL = "WITH " + _REDUCED_SQL + """
SELECT (SELECT max(batch_id) FROM revisions) AS batch_id,
       count(*) FILTER (WHERE s.series_id IS NULL) AS inserted,
       count(*) FILTER (WHERE s.series_id IS NOT NULL) AS updated,
       count(*) FILTER (WHERE s.series_id IS NOT NULL AND b.value IS NOT DISTINCT FROM s.value) AS unchanged_values
FROM b LEFT JOIN stored s USING (series_id, observation_date)
"""


def apply_revision_log(observations: DataFrame, revisions: DataFrame) -> DataFrame:
    """Replay every revision batch onto stored observations; the final table, one row per key.

    Revisions beat stored rows; among revisions the greatest (load time, batch id) wins,
    then the greater value. That equals applying batches one at a time in batch id order
    with last-writer-wins by load time, and replaying any batch again changes nothing.
    """
    stored = observations.select(*OBS_KEY, F.lit(0).alias("src"), "load_timestamp",
                                 F.lit(None).cast("string").alias("batch_id"), "value")
    revs = revisions.select(*OBS_KEY, F.lit(1).alias("src"), "load_timestamp", "batch_id", "value")
    best = stored.unionByName(revs).groupBy(*OBS_KEY).agg(
        F.max(F.struct("src", "load_timestamp", "batch_id", "value")).alias("b"))
    return best.select(*OBS_KEY, F.col("b.value").alias("value"), F.col("b.load_timestamp").alias("load_timestamp"))


APPLY_REVISION_LOG_SQL = """
WITH allrows AS (
  SELECT series_id, observation_date, value, load_timestamp, 0 AS src, NULL::VARCHAR AS batch_id FROM observations
  UNION ALL
  SELECT series_id, observation_date, value, load_timestamp, 1, batch_id FROM revisions)
SELECT series_id, observation_date, value, load_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, observation_date
      ORDER BY src DESC, load_timestamp DESC NULLS LAST, batch_id DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM allrows) WHERE rn = 1
"""


def real_time_panel(observations: DataFrame, revisions: DataFrame, catalog: DataFrame, moments: list[datetime]) -> DataFrame:
    """The newest observation of each catalog series that was known at each moment, as it was then and as it is now.

    A key is known once a row of it is loaded (stored rows without a load time always are). Both that and a date's being past
    stay true, so each row counts from its first moment on and no row is repeated for every moment. Only rows of the keys
    found, at most one a moment and series, are then read for their values.
    """
    first = F.lit(None).cast("timestamp")
    for moment in sorted(moments, reverse=True):
        at = F.lit(moment).cast("timestamp")
        known = (F.col("load_timestamp").isNull() | (F.col("load_timestamp") <= at)) & (F.col("observation_date") < F.to_date(at))
        first = F.when(known, at).otherwise(first)
    stored = observations.select(*OBS_KEY, "load_timestamp", "value", F.lit(0).alias("src"), F.lit(None).cast("string").alias("batch_id"))
    rows = stored.unionByName(revisions.select(*OBS_KEY, "load_timestamp", "value", F.lit(1).alias("src"), "batch_id"))
    newest = rows.join(catalog.select("series_id"), "series_id", "left_semi").withColumn("since", first) \
        .where("since IS NOT NULL").groupBy("series_id", "since").agg(F.max("observation_date").alias("newest"))
    held = newest.withColumn("moment", F.explode(F.array(*(F.lit(m).cast("timestamp") for m in moments)))).where("since <= moment")
    chosen = held.groupBy("series_id", "moment").agg(F.max("newest").alias("observation_date"))

    rank = F.struct("src", "load_timestamp", "batch_id", "value")
    then = F.col("load_timestamp").isNull() | (F.col("load_timestamp") <= F.col("moment"))
    panel = rows.join(chosen, OBS_KEY).groupBy("moment", *OBS_KEY).agg(
        F.max(F.when(then, rank)).alias("then"), F.max(rank).alias("now"))
    value, current = F.col("then.value"), F.col("now.value")
    return panel.select(F.to_date("moment").alias("as_of"), *OBS_KEY, value.alias("value"), current.alias("current_value"),
                        (~value.eqNullSafe(current)).alias("revised"))


REAL_TIME_PANEL_SQL = """
WITH moments AS (SELECT unnest(generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)) AS m),
r AS (SELECT series_id, observation_date, value, load_timestamp, 0 AS src, NULL::VARCHAR AS batch_id FROM observations
      UNION ALL SELECT series_id, observation_date, value, load_timestamp, 1, batch_id FROM revisions),
current AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, observation_date
              ORDER BY src DESC, load_timestamp DESC NULLS LAST, batch_id DESC NULLS LAST, value DESC NULLS LAST) AS n FROM r) WHERE n = 1),
past AS (SELECT * FROM (SELECT m, r.*, row_number() OVER (PARTITION BY m, series_id
              ORDER BY observation_date DESC, src DESC, load_timestamp DESC NULLS LAST, batch_id DESC NULLS LAST, value DESC NULLS LAST) AS n
           FROM r SEMI JOIN series_catalog USING (series_id)
           JOIN moments ON (load_timestamp IS NULL OR load_timestamp <= m) AND observation_date < CAST(m AS DATE)) WHERE n = 1)
SELECT CAST(m AS DATE) AS as_of, series_id, observation_date, past.value AS value, current.value AS current_value,
       past.value IS DISTINCT FROM current.value AS revised
FROM past JOIN current USING (series_id, observation_date)
"""


def revision_counts_by_run(observations: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per batch: keys, and how many it inserts, updates and actually changes.

    Batches apply in batch id order with the upsert rule (a batch key always takes the
    batch's row). The state before a batch is therefore the previous batch holding the key,
    found with ``lag`` over the key's batches, else the stored row. The window partitions by
    the fine-grained (series, date) key, so a series re-sent in every batch spreads out.
    """
    per_batch = dedupe_revisions(revisions).select("batch_id", *OBS_KEY, "value")
    w = Window.partitionBy(*OBS_KEY).orderBy("batch_id")
    chained = per_batch.select(
        "batch_id", *OBS_KEY, "value",
        F.lag("value").over(w).alias("prev_batch_value"),
        F.lag("batch_id").over(w).alias("prev_batch"))
    stored = reduce_observations(observations).select(
        *OBS_KEY, F.col("value").alias("stored_value"), F.lit(True).alias("stored"))
    joined = chained.join(stored, OBS_KEY, "left")
    present = F.col("prev_batch").isNotNull() | F.col("stored").isNotNull()
    before = F.when(F.col("prev_batch").isNotNull(), F.col("prev_batch_value")).otherwise(F.col("stored_value"))
    return joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(~present).alias("inserted"),
        F.count_if(present).alias("updated"),
        F.count_if(present & ~F.col("value").eqNullSafe(before)).alias("changed"),
    )


REVISION_COUNTS_BY_RUN_SQL = """
WITH b AS (
  SELECT batch_id, series_id, observation_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, series_id, observation_date
        ORDER BY load_timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM revisions) WHERE rn = 1),
stored AS (
  SELECT series_id, observation_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, observation_date
        ORDER BY load_timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM observations) WHERE rn = 1),
c AS (
  SELECT b.*, lag(value) OVER w AS prev_value, lag(batch_id) OVER w AS prev_batch
  FROM b WINDOW w AS (PARTITION BY series_id, observation_date ORDER BY batch_id)),
j AS (
  SELECT c.*, s.value AS stored_value, s.series_id IS NOT NULL AS in_stored FROM c
  LEFT JOIN stored s USING (series_id, observation_date))
SELECT batch_id, count(*) AS keys,
       count(*) FILTER (WHERE prev_batch IS NULL AND NOT in_stored) AS inserted,
       count(*) FILTER (WHERE prev_batch IS NOT NULL OR in_stored) AS updated,
       count(*) FILTER (WHERE (prev_batch IS NOT NULL OR in_stored) AND value IS DISTINCT FROM
                        (CASE WHEN prev_batch IS NOT NULL THEN prev_value ELSE stored_value END)) AS changed
FROM j GROUP BY batch_id
"""
