"""Alert rules over ingestion runs, cooldowns, digests and the stored alert history.

Rules are a small fixed configuration table; each rule is evaluated against every logged
run. The run context (status, finding counts, series outcomes) is built with combining
aggregates. Stale and missing series are counted per run through a per-date summary of
each series' latest observation, so the work scales with calendar dates, not with
(runs x series).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyseries.functions.scalars import stable_id
from keyseries.operators.runs import SEVERITIES
from keyseries.session import materialize

DEFAULT_AS_OF = dt.date(2026, 12, 31)
DEFAULT_COOLDOWN_HOURS = 24.0
DEFAULT_ERROR_RATE = 0.2
DIGEST_CAPS = {"critical": 10, "warning": 10, "info": 5}
LIST_LIMIT = 5
#: Days from year 1 to year 9999 fit into so many bits.
DAY_BITS = 22

CANDIDATE_COLUMNS = ["run_id", "rule_name", "timestamp"]


def enabled_rules(rules: DataFrame, kind: str | None = None) -> DataFrame:
    """Enabled rules with the documented defaults; optionally one condition type."""
    r = rules.where(F.coalesce(F.col("enabled"), F.lit(True)))
    if kind is not None:
        r = r.where(F.col("condition.type") == kind)
    return r.select(
        F.col("name").alias("rule_name"),
        F.coalesce("severity", F.lit("info")).alias("severity"),
        "description",
        F.coalesce("cooldown_hours", F.lit(DEFAULT_COOLDOWN_HOURS)).alias("cooldown_hours"),
        F.col("condition.type").alias("kind"),
        F.col("condition.statuses").alias("statuses"),
        F.col("condition.severity").alias("cond_severity"),
        F.col("condition.threshold").alias("threshold"),
        F.col("condition.operator").alias("operator"),
        F.col("condition.max_age_days").alias("max_age_days"),
        F.col("condition.days").alias("days"),
    )


def _each_rule(runs: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (run, rule) pair: the rule side is fixed configuration."""
    return runs.crossJoin(rules)


def _compare(left: Column, op: Column, right: Column, allowed=(">=", ">", "=")) -> Column:
    out = F.lit(False)
    if ">=" in allowed:
        out = F.when(op == ">=", left >= right).otherwise(out)
    if ">" in allowed:
        out = F.when(op == ">", left > right).otherwise(out)
    if "=" in allowed:
        out = F.when(op == "=", left == right).otherwise(out)
    return F.coalesce(out, F.lit(False))


# ---------------------------------------------------------------------------- single rules

def _status_matches(log: DataFrame, rules: DataFrame) -> DataFrame:
    r = enabled_rules(rules, "ingestion_status").select("rule_name", "severity", F.explode("statuses").alias("status"))
    return log.select("run_id", "run_timestamp", "status").join(r, "status") \
        .select("run_id", "rule_name", "severity", F.col("run_timestamp").alias("timestamp"), "status").distinct()


def alert_ingestion_status(log: DataFrame, rules: DataFrame) -> DataFrame:
    """A candidate per (run, rule) whose status is in the rule's status list (an equi-join on status)."""
    return _status_matches(log, rules).drop("status")


ALERT_INGESTION_STATUS_SQL = """
SELECT DISTINCT l.run_id, r.name AS rule_name, coalesce(r.severity, 'info') AS severity, l.run_timestamp AS timestamp
FROM ingestion_log l JOIN alert_rules r
  ON coalesce(r.enabled, true) AND r.condition.type = 'ingestion_status' AND list_contains(r.condition.statuses, l.status)
"""


def _count_matches(log: DataFrame, findings: DataFrame, rules: DataFrame) -> DataFrame:
    r = enabled_rules(rules, "dq_count").select(
        "rule_name", "severity", F.coalesce("cond_severity", F.lit("critical")).alias("count_severity"),
        F.coalesce("operator", F.lit(">=")).alias("op"), F.coalesce("threshold", F.lit(1.0)).alias("thr"))
    counts = findings.groupBy("run_id", F.col("severity").alias("count_severity")).agg(F.count(F.lit(1)).alias("found"))
    j = _each_rule(log.select("run_id", "run_timestamp"), r).join(counts, ["run_id", "count_severity"], "left") \
        .withColumn("count", F.coalesce("found", F.lit(0)).cast("long"))
    return j.where(_compare(F.col("count"), F.col("op"), F.col("thr"))).select(
        "run_id", "rule_name", "severity", F.col("run_timestamp").alias("timestamp"), "count", "count_severity", "thr")


def alert_dq_count(log: DataFrame, findings: DataFrame, rules: DataFrame) -> DataFrame:
    """Fire when a run's count of one severity meets the rule's threshold by '>=', '>' or '='."""
    return _count_matches(log, findings, rules).drop("count_severity", "thr")


ALERT_DQ_COUNT_SQL = """
WITH r AS (SELECT name AS rule_name, coalesce(severity, 'info') AS severity,
                  coalesce(condition.severity, 'critical') AS cs, coalesce(condition.operator, '>=') AS op,
                  coalesce(condition.threshold, 1) AS thr
           FROM alert_rules WHERE coalesce(enabled, true) AND condition.type = 'dq_count'),
c AS (SELECT l.run_id, l.run_timestamp, r.*,
             (SELECT count(*) FROM dq_report d WHERE d.run_id = l.run_id AND d.severity = r.cs) AS count
      FROM ingestion_log l CROSS JOIN r)
SELECT run_id, rule_name, severity, run_timestamp AS timestamp, count FROM c
WHERE (op = '>=' AND count >= thr) OR (op = '>' AND count > thr) OR (op = '=' AND count = thr)
"""


def _series_last_dates(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Latest observation date per catalog series; NULL for catalog series without rows."""
    last = observations.groupBy("series_id").agg(F.max("observation_date").alias("last_date"))
    return catalog.select("series_id").distinct().join(last, "series_id", "left")


def _day_blocks(day: Column) -> Column:
    """The blocks of 1, 2, 4, ... days that hold a day, as an array of (level, block)."""
    return F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright(day, k).alias("block")) for k in range(DAY_BITS)])


def _blocks_before(day: Column) -> Column:
    """The few blocks that together hold exactly the days before ``day``: one for each bit that is set in it."""
    return F.filter(F.array(*[
        F.when(F.shiftright(day, k).bitwiseAND(1) == 1,
               F.struct(F.lit(k).alias("level"), (F.shiftright(day, k) - 1).alias("block"))) for k in range(DAY_BITS)]),
        lambda b: b.isNotNull())


def _per_block(series_dates: DataFrame) -> DataFrame:
    """Series summarised per block of latest dates: how many, and the five smallest ids.

    Series are first reduced to one row per date, so everything after that is bounded by the calendar. The five
    smallest ids come from ``row_number`` (a partial top-k before the shuffle). Series without rows have a block of
    their own.
    """
    w = Window.partitionBy("last_date").orderBy("series_id")
    firsts = series_dates.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= LIST_LIMIT) \
        .groupBy(F.col("last_date").alias("first_date")).agg(F.collect_list("series_id").alias("ids"))
    counts = series_dates.groupBy("last_date").agg(F.count(F.lit(1)).alias("cnt"))
    # NULL (no rows at all) is a group of its own, so the two summaries join null-safely.
    per_date = counts.join(firsts, counts.last_date.eqNullSafe(firsts.first_date))
    blocks = F.when(F.col("last_date").isNull(), F.array(_no_rows_block())).otherwise(_day_blocks(_day_number("last_date")))
    return per_date.select("cnt", "ids", F.explode(blocks).alias("b")).groupBy("b.level", "b.block").agg(
        F.sum("cnt").alias("cnt"), F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, LIST_LIMIT).alias("ids"))


def _no_rows_block() -> Column:
    return F.struct(F.lit(-1).alias("level"), F.lit(0).alias("block"))


def _day_number(date: str) -> Column:
    return F.datediff(F.col(date), F.lit("0001-01-01").cast("date"))


def _probe_counts(per_block: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe (run, rule, kind, cut): series with last_date < cut (and, for missing data,
    series without rows), their number and the first five ids in id order."""
    blocks = _blocks_before(_day_number("cut"))
    blocks = F.when(F.col("kind") == "missing_data", F.concat(blocks, F.array(_no_rows_block()))).otherwise(blocks)
    keys = probes.columns
    j = probes.select(*keys, F.explode(blocks).alias("b")).select(*keys, "b.level", "b.block").join(per_block, ["level", "block"])
    agg = j.groupBy(*keys).agg(F.sum("cnt").alias("n"), F.flatten(F.collect_list("ids")).alias("ids"))
    return agg.select(*keys, "n", F.slice(F.array_sort("ids"), 1, LIST_LIMIT).alias("first_ids"))


def stale_and_missing(observations: DataFrame, catalog: DataFrame, log: DataFrame, rules: DataFrame) -> DataFrame:
    """Both series-age rules in one pass: per (run, rule) the count and listing of stale or missing series.

    Stale: catalog series with rows whose latest date is more than max_age_days (default
    60) before the run date. Missing: catalog series with no row on or after the run date
    minus ``days`` (default 30).
    """
    r = enabled_rules(rules).where(F.col("kind").isin("data_freshness", "missing_data")).select(
        "rule_name", "kind",
        F.when(F.col("kind") == "data_freshness", F.coalesce("max_age_days", F.lit(60)))
        .otherwise(F.coalesce("days", F.lit(30))).alias("days"))
    probes = _each_rule(log.select("run_id", "run_timestamp"), r).select(
        "run_id", "rule_name", "kind", "days", "run_timestamp", F.date_sub(F.to_date("run_timestamp"), F.col("days")).alias("cut"))
    c = _probe_counts(_per_block(_series_last_dates(observations, catalog)), probes)
    more = F.col("n") - F.size("first_ids")
    listed = F.concat(F.array_join("first_ids", ", "),
                      F.when(more > 0, F.concat(F.lit(" and "), more.cast("string"), F.lit(" more"))).otherwise(F.lit("")))
    return c.where(F.col("n") > 0).select(
        "run_id", "rule_name", "kind", F.col("run_timestamp").alias("timestamp"), F.col("n").cast("long").alias("n"), "days",
        listed.alias("series"))


def alert_data_freshness(observations: DataFrame, catalog: DataFrame, log: DataFrame, rules: DataFrame) -> DataFrame:
    """Fire when catalog series with rows are older than max_age_days at the run date; list the first five."""
    r = rules.where(F.col("condition.type") == "data_freshness")
    return stale_and_missing(observations, catalog, log, r).select(
        "run_id", "rule_name", "timestamp", F.col("n").alias("stale_count"),
        F.concat(F.col("n").cast("string"), F.lit(" series stale: "), "series").alias("details"))


ALERT_DATA_FRESHNESS_SQL = """
WITH r AS (SELECT name AS rule_name, coalesce(condition.max_age_days, 60) AS age FROM alert_rules
           WHERE coalesce(enabled, true) AND condition.type = 'data_freshness'),
last AS (SELECT c.series_id, max(o.observation_date) AS last_date FROM series_catalog c
         JOIN observations o USING (series_id) GROUP BY c.series_id),
p AS (SELECT l.run_id, l.run_timestamp, r.rule_name, CAST(l.run_timestamp AS DATE) - r.age AS cut
      FROM ingestion_log l CROSS JOIN r),
s AS (SELECT p.run_id, p.rule_name, p.run_timestamp, count(*) AS n,
             list_sort(list(last.series_id))[1:5] AS ids
      FROM p JOIN last ON last.last_date < p.cut GROUP BY ALL)
SELECT run_id, rule_name, run_timestamp AS timestamp, n AS stale_count,
       n || ' series stale: ' || array_to_string(ids, ', ') || CASE WHEN n > 5 THEN ' and ' || (n - 5) || ' more' ELSE '' END AS details
FROM s
"""


def alert_missing_data(observations: DataFrame, catalog: DataFrame, log: DataFrame, rules: DataFrame) -> DataFrame:
    """Fire when catalog series have no row on or after the run date minus ``days``; list the first five."""
    r = rules.where(F.col("condition.type") == "missing_data")
    return stale_and_missing(observations, catalog, log, r).select(
        "run_id", "rule_name", "timestamp", F.col("n").alias("missing_count"),
        F.concat(F.col("n").cast("string"), F.lit(" series missing: "), "series").alias("details"))


ALERT_MISSING_DATA_SQL = """
WITH r AS (SELECT name AS rule_name, coalesce(condition.days, 30) AS days FROM alert_rules
           WHERE coalesce(enabled, true) AND condition.type = 'missing_data'),
last AS (SELECT c.series_id, coalesce(max(o.observation_date), DATE '0001-01-01') AS last_date FROM series_catalog c
         LEFT JOIN observations o USING (series_id) GROUP BY c.series_id),
p AS (SELECT l.run_id, l.run_timestamp, r.rule_name, CAST(l.run_timestamp AS DATE) - r.days AS cut
      FROM ingestion_log l CROSS JOIN r),
s AS (SELECT p.run_id, p.rule_name, p.run_timestamp, count(*) AS n,
             list_sort(list(last.series_id))[1:5] AS ids
      FROM p JOIN last ON last.last_date < p.cut GROUP BY ALL)
SELECT run_id, rule_name, run_timestamp AS timestamp, n AS missing_count,
       n || ' series missing: ' || array_to_string(ids, ', ') || CASE WHEN n > 5 THEN ' and ' || (n - 5) || ' more' ELSE '' END AS details
FROM s
"""


def alert_error_rate(stats: DataFrame, log: DataFrame, rules: DataFrame) -> DataFrame:
    """Fire when failed / total series of a run meets the threshold by '>=' or '>'; never when total is 0."""
    per_run = stats.groupBy("run_id").agg(F.count(F.lit(1)).alias("total"),
                                          F.count_if(F.col("outcome") == "error").alias("failed"))
    runs = log.select("run_id", "run_timestamp").join(per_run, "run_id").where(F.col("total") > 0) \
        .withColumn("rate", F.col("failed") / F.col("total"))
    r = enabled_rules(rules, "error_rate").select("rule_name", F.coalesce("operator", F.lit(">=")).alias("op"),
                                                    F.coalesce("threshold", F.lit(DEFAULT_ERROR_RATE)).alias("thr"))
    j = _each_rule(runs, r)
    return j.where(_compare(F.col("rate"), F.col("op"), F.col("thr"), allowed=(">=", ">"))).select(
        "run_id", "rule_name", F.col("run_timestamp").alias("timestamp"),
        F.col("failed").cast("long").alias("failed"), F.col("total").cast("long").alias("total"), "rate")


ALERT_ERROR_RATE_SQL = """
WITH s AS (SELECT run_id, count(*) AS total, count(*) FILTER (WHERE outcome = 'error') AS failed
           FROM run_series_stats GROUP BY run_id),
r AS (SELECT name AS rule_name, coalesce(condition.operator, '>=') AS op, coalesce(condition.threshold, 0.2) AS thr
      FROM alert_rules WHERE coalesce(enabled, true) AND condition.type = 'error_rate'),
c AS (SELECT l.run_id, l.run_timestamp, s.failed, s.total, s.failed / s.total AS rate, r.*
      FROM ingestion_log l JOIN s USING (run_id) CROSS JOIN r WHERE s.total > 0)
SELECT run_id, rule_name, run_timestamp AS timestamp, failed, total, rate FROM c
WHERE (op = '>=' AND rate >= thr) OR (op = '>' AND rate > thr)
"""


# ---------------------------------------------------------------------------- all rules

def candidate_alerts(log: DataFrame, findings: DataFrame, stats: DataFrame, observations: DataFrame,
                     catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Every firing (run, rule) of the enabled rules, with a message, the series that it lists, and its figures as JSON."""
    def described(fired: DataFrame, details: tuple, *figures: Column, series: Column = F.lit(None)) -> DataFrame:
        text = F.concat(*(F.lit(part) if isinstance(part, str) else part.cast("string") for part in details))
        return fired.select(*CANDIDATE_COLUMNS, text.alias("details"), series.cast("string").alias("series"),
                            F.to_json(F.struct(*figures)).alias("metadata"))

    count, severity, failed, total, n, days, series = map(F.col, ("count", "count_severity", "failed", "total", "n", "days", "series"))
    status = described(_status_matches(log, rules), ("Ingestion run completed with status: ", F.col("status")),
                       F.col("run_id"), F.col("status"))
    plain_threshold = F.regexp_replace(F.col("thr").cast("decimal(38,9)").cast("string"), r"\.?0+$", "")
    dq = described(_count_matches(log, findings, rules),
                   (count, " ", severity, " DQ findings detected (threshold: ", plain_threshold, ")"),
                   count, severity.alias("severity"), F.col("thr").alias("threshold"))
    percent = F.bround(F.lit(100) * failed / total, 1).cast("decimal(5,1)")
    err = described(alert_error_rate(stats, log, rules), ("High API error rate: ", percent, "% (", failed, "/", total, " series failed)"),
                    F.col("rate").alias("error_rate"), failed, total)
    ages = stale_and_missing(observations, catalog, log, rules)
    stale = described(ages.where(F.col("kind") == "data_freshness"), (n, " series haven't been updated in ", days, " days"),
                      n.alias("stale_count"), days.alias("max_age_days"), series, series=series)
    missing = described(ages.where(F.col("kind") == "missing_data"), (n, " series have no data in the last ", days, " days"),
                        n.alias("missing_count"), days, series, series=series)
    return status.unionByName(dq).unionByName(err).unionByName(stale).unionByName(missing)


def alert_notifications(log: DataFrame, findings: DataFrame, stats: DataFrame, observations: DataFrame,
                        catalog: DataFrame, rules: DataFrame, history: DataFrame) -> DataFrame:
    """Every alert that the cooldown lets through, with its rule's severity and description, message and figures."""
    found = materialize(candidate_alerts(log, findings, stats, observations, catalog, rules), "alert-candidates")
    texts = found.groupBy("run_id", "rule_name").agg(F.min(F.struct("details", "series", "metadata")).alias("d"))
    emitted = alert_cooldown(found.select(*CANDIDATE_COLUMNS).distinct(), rules, history)
    return emitted.join(texts, ["run_id", "rule_name"]).join(
        enabled_rules(rules).select("rule_name", "severity", "description"), "rule_name").select(
        "run_id", "rule_name", "severity", "description", "timestamp", "d.details", "d.series", "d.metadata")


def evaluate_rules(log: DataFrame, findings: DataFrame, stats: DataFrame, observations: DataFrame,
                   catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply every enabled rule to every logged run; unknown condition types never fire."""
    c = candidate_alerts(log, findings, stats, observations, catalog, rules).select(*CANDIDATE_COLUMNS).distinct()
    r = enabled_rules(rules).select("rule_name", "severity", "description")
    return c.join(r, "rule_name").select("run_id", "rule_name", "severity", "description", "timestamp")


EVALUATE_RULES_SQL = (
    "WITH c AS (SELECT run_id, rule_name FROM (" + ALERT_INGESTION_STATUS_SQL + ")"
    " UNION SELECT run_id, rule_name FROM (" + ALERT_DQ_COUNT_SQL + ")"
    " UNION SELECT run_id, rule_name FROM (" + ALERT_DATA_FRESHNESS_SQL + ")"
    " UNION SELECT run_id, rule_name FROM (" + ALERT_MISSING_DATA_SQL + ")"
    " UNION SELECT run_id, rule_name FROM (" + ALERT_ERROR_RATE_SQL + "))"
    """
SELECT c.run_id, c.rule_name, coalesce(r.severity, 'info') AS severity, r.description,
       l.run_timestamp AS timestamp
FROM c JOIN alert_rules r ON r.name = c.rule_name JOIN ingestion_log l USING (run_id)
""")


# ---------------------------------------------------------------------------- cooldown

def _next_allowed(moments: DataFrame) -> DataFrame:
    """For every moment (rule_name, t, gap), the rule's first moment at least its gap later, as ``next`` (NULL: none).

    Moments and the times that look for one are dealt by minute. Within a minute a window finds the answer; a time with
    nothing after it in its own minute takes the first moment of the rule's next minute that has any. So no task sorts
    more than one minute of a rule, or the minutes of its history.
    """
    minute = F.floor(F.col("at") / 60_000_000)
    marks = moments.select("rule_name", F.col("t").alias("at"), "t", F.lit(None).cast("long").alias("asker")).unionByName(
        moments.select("rule_name", (F.col("t") + F.col("gap")).alias("at"), F.lit(None).cast("long").alias("t"),
                       F.col("t").alias("asker"))).withColumn("minute", minute)
    later = Window.partitionBy("rule_name", "minute").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    after = Window.partitionBy("rule_name").orderBy("minute").rowsBetween(1, Window.unboundedFollowing)
    minutes = marks.groupBy("rule_name", "minute").agg(F.min("t").alias("first")) \
        .select("rule_name", "minute", F.min("first").over(after).alias("beyond"))
    return marks.withColumn("within", F.min("t").over(later)).where(F.col("asker").isNotNull()) \
        .join(minutes, ["rule_name", "minute"]).select(
            "rule_name", F.col("asker").alias("t"), F.coalesce("within", "beyond").alias("next"))


def _reached(starts: DataFrame, jumps: DataFrame) -> DataFrame:
    """Every (rule_name, t) that the jumps lead to from the starts, these included.

    Each pass also joins the jumps with themselves, which doubles their length, so the number of passes grows with the
    logarithm of the longest chain.
    """
    reached, jumps = starts, materialize(jumps.where(F.col("next").isNotNull()), "cooldown-jumps")
    while not jumps.isEmpty():
        landed = reached.join(jumps, ["rule_name", "t"]).select("rule_name", F.col("next").alias("t"))
        reached = materialize(reached.unionByName(landed).distinct(), "cooldown-reached")
        onward = jumps.select("rule_name", F.col("t").alias("next"), F.col("next").alias("last"))
        jumps = materialize(jumps.join(onward, ["rule_name", "next"]).select("rule_name", "t", F.col("last").alias("next")),
                            "cooldown-jumps")
    return reached


def alert_cooldown(candidates: DataFrame, rules: DataFrame, history: DataFrame) -> DataFrame:
    """Per rule, keep candidates outside the cooldown after the last emitted alert.

    Candidates are taken in (timestamp, run_id) order; the first is compared with the
    rule's newest stored alert. A dropped candidate does not extend the cooldown. So each
    candidate has one successor, the first that is allowed after it, and those are kept that
    the rule's first one leads to. Without a cooldown every candidate is kept.
    """
    cool = rules.groupBy(F.col("name").alias("rule_name")).agg(F.first("cooldown_hours").alias("hours"))
    last = history.groupBy("rule_name").agg(F.max("timestamp").alias("last_alert"))
    due = candidates.join(cool, "rule_name", "left").join(last, "rule_name", "left").select(
        "run_id", "rule_name", "timestamp", F.unix_micros("timestamp").alias("t"), F.unix_micros("last_alert").alias("last"),
        F.round(F.coalesce("hours", F.lit(DEFAULT_COOLDOWN_HOURS)) * 3_600_000_000).cast("long").alias("gap")) \
        .where(F.col("last").isNull() | (F.col("t") >= F.col("last") + F.col("gap")))
    due = materialize(due, "cooldown-due")
    # Of candidates at the same time, the first run stands for all.
    moments = due.where("gap > 0").groupBy("rule_name", "t").agg(F.min("run_id").alias("run_id"), F.first("gap").alias("gap"))
    starts = moments.groupBy("rule_name").agg(F.min("t").alias("t"))
    kept = _reached(starts, _next_allowed(moments)).join(moments, ["rule_name", "t"]).select("run_id", "rule_name", "t")
    return due.join(kept, ["run_id", "rule_name", "t"], "left_semi").unionByName(due.where("gap <= 0")).select(*CANDIDATE_COLUMNS)


# ---------------------------------------------------------------------------- history

def alert_rows(notifications: DataFrame) -> DataFrame:
    """Emitted alerts in the stored alert_history schema, with deterministic ids, and their run."""
    return notifications.select(
        stable_id("rule_name", "run_id").alias("alert_id"), "rule_name", "severity", "description", "timestamp", "details",
        "metadata", F.lit(False).alias("acknowledged"), "run_id")


def acknowledge_alerts(history: DataFrame, alert_ids=None) -> DataFrame:
    """Mark the given alerts acknowledged (default: every info alert); others keep their value."""
    if alert_ids is None:
        hit = F.col("severity") == "info"
        out = history.withColumn("acknowledged", F.when(hit, F.lit(True)).otherwise(F.col("acknowledged")))
    else:
        ids = alert_ids if isinstance(alert_ids, DataFrame) else history.sparkSession.createDataFrame(
            [(i,) for i in alert_ids], "alert_id string")
        marks = ids.select("alert_id").distinct().withColumn("_hit", F.lit(True))
        out = history.join(marks, "alert_id", "left").withColumn(
            "acknowledged", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("acknowledged"))).drop("_hit")
    return out.select(*history.columns)


ACKNOWLEDGE_ALERTS_SQL = """
SELECT alert_id, CASE WHEN severity = 'info' THEN true ELSE acknowledged END AS acknowledged FROM alert_history
"""


def alert_digest(history: DataFrame) -> DataFrame:
    """Per UTC day with alerts: critical, warning, info and total counts."""
    return history.groupBy(F.to_date("timestamp").alias("day")).agg(
        *[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITIES], F.count(F.lit(1)).alias("total"))


ALERT_DIGEST_SQL = """
SELECT CAST(timestamp AS DATE) AS day,
       count(*) FILTER (WHERE severity = 'critical') AS critical,
       count(*) FILTER (WHERE severity = 'warning') AS warning,
       count(*) FILTER (WHERE severity = 'info') AS info,
       count(*) AS total
FROM alert_history GROUP BY 1
"""


def digest_top_alerts(history: DataFrame) -> DataFrame:
    """Per day and severity: the first alerts in arrival order up to the cap, with the number left out."""
    caps = F.create_map(*[x for s, c in DIGEST_CAPS.items() for x in (F.lit(s), F.lit(c))])
    h = history.where(F.col("severity").isin(list(DIGEST_CAPS))).withColumn("day", F.to_date("timestamp"))
    w = Window.partitionBy("day", "severity").orderBy("timestamp", "alert_id")
    top = h.withColumn("position", F.row_number().over(w)).where(F.col("position") <= max(DIGEST_CAPS.values()))
    top = top.where(F.col("position") <= caps[F.col("severity")])
    counts = h.groupBy("day", "severity").agg(F.count(F.lit(1)).alias("n"))
    return top.join(counts, ["day", "severity"]).select(
        "day", "severity", F.col("position").cast("int").alias("position"), "alert_id", "rule_name",
        F.greatest(F.col("n") - caps[F.col("severity")], F.lit(0)).cast("long").alias("left_out"))


DIGEST_TOP_ALERTS_SQL = """
WITH h AS (SELECT *, CAST(timestamp AS DATE) AS day,
                  CASE severity WHEN 'critical' THEN 10 WHEN 'warning' THEN 10 WHEN 'info' THEN 5 END AS cap
           FROM alert_history WHERE severity IN ('critical', 'warning', 'info')),
r AS (SELECT *, row_number() OVER (PARTITION BY day, severity ORDER BY timestamp, alert_id) AS position,
             count(*) OVER (PARTITION BY day, severity) AS n FROM h)
SELECT day, severity, CAST(position AS INTEGER) AS position, alert_id, rule_name, greatest(n - cap, 0) AS left_out
FROM r WHERE position <= cap
"""


def daily_digest(history: DataFrame, day: dt.date | None = None) -> DataFrame:
    """The digest of one day (default: that of the newest alert): its counts with the top alerts of each severity."""
    if day is None:
        newest = history.agg(F.to_date(F.max("timestamp")).alias("day"))
        of_day = history.withColumn("day", F.to_date("timestamp")).join(newest, "day", "left_semi").drop("day")
    else:
        of_day = history.where(F.to_date("timestamp") == F.lit(day).cast("date"))
    return digest_top_alerts(of_day).join(alert_digest(of_day), "day").select(
        "day", "severity", "position", "alert_id", *SEVERITIES, "total").orderBy("severity", "position")


DAILY_DIGEST_SQL = """
WITH t AS (""" + DIGEST_TOP_ALERTS_SQL + """), d AS (""" + ALERT_DIGEST_SQL + """)
SELECT t.day, t.severity, t.position, t.alert_id, d.critical, d.warning, d.info, d.total FROM t JOIN d USING (day)
WHERE t.day = (SELECT CAST(max(timestamp) AS DATE) FROM alert_history)
"""


def _since(as_of, days: int) -> Column:
    # As text, the time is read in the session's zone; a datetime literal would be read in the driver's own.
    base = F.lit(str(as_of)).cast("timestamp") if not isinstance(as_of, Column) else as_of
    return base - F.make_dt_interval(F.lit(days))


def alert_summary(history: DataFrame, days: int = 7, as_of=dt.datetime(2026, 12, 31)) -> DataFrame:
    """Alert totals over the last N days by severity and acknowledgement; one row, zeros when empty."""
    h = history.where(F.col("timestamp") >= _since(as_of, days))
    return h.agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITIES],
        F.count_if(F.col("acknowledged")).alias("acknowledged"),
        F.count_if(~F.coalesce(F.col("acknowledged"), F.lit(False))).alias("unacknowledged"))


ALERT_SUMMARY_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE severity = 'critical') AS critical,
       count(*) FILTER (WHERE severity = 'warning') AS warning,
       count(*) FILTER (WHERE severity = 'info') AS info,
       count(*) FILTER (WHERE acknowledged) AS acknowledged,
       count(*) FILTER (WHERE acknowledged IS NOT TRUE) AS unacknowledged
FROM alert_history WHERE timestamp >= TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 7 DAY
"""


def recent_alert_history(history: DataFrame, days: int = 30, as_of=dt.datetime(2026, 12, 31), severities=None,
                         unacknowledged_only: bool = False) -> DataFrame:
    """Alerts of the last N days, newest first, by severity set and acknowledgement."""
    h = history.where(F.col("timestamp") >= _since(as_of, days))
    if severities:
        h = h.where(F.col("severity").isin(list(severities)))
    if unacknowledged_only:
        h = h.where(~F.coalesce(F.col("acknowledged"), F.lit(False)))
    return h.orderBy(F.col("timestamp").desc(), F.col("alert_id")).select(
        "alert_id", "rule_name", "severity", "timestamp", "acknowledged")


RECENT_ALERT_HISTORY_SQL = """
SELECT alert_id, rule_name, severity, timestamp, acknowledged FROM alert_history
WHERE timestamp >= TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 30 DAY ORDER BY timestamp DESC, alert_id
"""
