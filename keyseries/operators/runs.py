"""Ingestion-run reports: finding counts, health verdicts, rollups and top-N lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEVERITIES = ["critical", "warning", "info"]

DEFAULT_AS_OF = dt.date(2026, 12, 31)


def newest_run_id(log: DataFrame) -> DataFrame:
    """One row with the newest logged run: greatest run_timestamp, ties to the greatest run_id."""
    return log.agg(F.max(F.struct("run_timestamp", "run_id")).alias("m")).select(F.col("m.run_id").alias("run_id"))


def _run_filter(log: DataFrame, run_id) -> DataFrame:
    """The run ids to report on: the given one, or the newest logged run."""
    if run_id is None:
        return newest_run_id(log)
    return log.sparkSession.createDataFrame([(run_id,)], "run_id string")


def severity_counts(findings: DataFrame, log: DataFrame, run_id=None) -> DataFrame:
    """Findings per severity for one run: always three rows, zeros included."""
    runs = _run_filter(log, run_id)
    mine = findings.join(runs, "run_id", "left_semi")
    counts = mine.agg(*[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITIES])
    stacked = ", ".join(f"'{s}', `{s}`" for s in SEVERITIES)
    return counts.select(F.expr(f"stack({len(SEVERITIES)}, {stacked}) AS (severity, count)"))


SEVERITY_COUNTS_SQL = """
WITH r AS (SELECT run_id FROM ingestion_log ORDER BY run_timestamp DESC, run_id DESC LIMIT 1),
s(severity, o) AS (VALUES ('critical', 1), ('warning', 2), ('info', 3))
SELECT s.severity, count(d.report_id) AS count
FROM s LEFT JOIN (SELECT * FROM dq_report WHERE run_id IN (SELECT run_id FROM r)) d ON d.severity = s.severity
GROUP BY s.severity
"""


def finding_counts(findings: DataFrame) -> DataFrame:
    """Per run: total, critical, warning and info findings (one combining aggregate)."""
    return findings.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITIES])


def dq_summary_by_run(log: DataFrame, findings: DataFrame) -> DataFrame:
    """Per logged run: total, critical, warning and info finding counts, zeros for clean runs."""
    counts = finding_counts(findings)
    return log.select("run_id", "run_timestamp", "status").join(counts, "run_id", "left").select(
        "run_id", "run_timestamp", "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["total", *SEVERITIES]])


DQ_SUMMARY_BY_RUN_SQL = """
SELECT l.run_id, l.run_timestamp, l.status, count(d.report_id) AS total,
       count(d.report_id) FILTER (WHERE d.severity = 'critical') AS critical,
       count(d.report_id) FILTER (WHERE d.severity = 'warning') AS warning,
       count(d.report_id) FILTER (WHERE d.severity = 'info') AS info
FROM ingestion_log l LEFT JOIN dq_report d USING (run_id)
GROUP BY l.run_id, l.run_timestamp, l.status
"""


def dq_trend_by_series(findings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per (series, code, severity): count, first and last seen over the last ``days`` days."""
    since = F.to_timestamp(F.date_sub(F.lit(as_of).cast("date"), days))
    return findings.where((F.col("finding_timestamp") >= since) & F.col("series_id").isNotNull()) \
        .groupBy("series_id", "code", "severity").agg(
            F.count(F.lit(1)).alias("findings"),
            F.min("finding_timestamp").alias("first_seen"),
            F.max("finding_timestamp").alias("last_seen"))


DQ_TREND_BY_SERIES_SQL = """
SELECT series_id, code, severity, count(*) AS findings,
       min(finding_timestamp) AS first_seen, max(finding_timestamp) AS last_seen
FROM dq_report
WHERE finding_timestamp >= CAST(DATE '2026-12-31' - 30 AS TIMESTAMP) AND series_id IS NOT NULL
GROUP BY ALL
"""


def finding_label() -> Column:
    """'code(series_id)', or 'code' for a run-level finding."""
    return F.when(F.col("series_id").isNotNull(), F.concat(F.col("code"), F.lit("("), F.col("series_id"), F.lit(")"))) \
        .otherwise(F.col("code"))


def summarize(findings: DataFrame, keys: list[str], order: list[Column], limit: int = 5) -> DataFrame:
    """Per group of ``keys``: the first ``limit`` findings as text, then ', +N more'.

    The top ``limit`` rows per group come from ``row_number`` (a partial top-k before the
    shuffle) and the total from a combining count, so no group is ever collected whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    top = findings.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= limit) \
        .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("pos", finding_label().alias("label")))).alias("top"))
    totals = findings.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    joined = top.join(totals, keys)
    text = F.concat(
        F.array_join(F.transform("top", lambda x: x["label"]), ", "),
        F.when(F.col("n") > limit, F.concat(F.lit(", +"), (F.col("n") - limit).cast("string"), F.lit(" more"))).otherwise(F.lit("")))
    return joined.select(*keys, text.alias("summary"), "n")


def summarize_findings(log: DataFrame, findings: DataFrame, limit: int = 5) -> DataFrame:
    """One short text per logged run listing its first findings; 'No findings.' when clean."""
    s = summarize(findings, ["run_id"], [F.col("finding_timestamp"), F.col("report_id")], limit)
    return log.select("run_id").join(s, "run_id", "left").select(
        "run_id", F.coalesce("summary", F.lit("No findings.")).alias("summary"))


SUMMARIZE_FINDINGS_SQL = """
WITH r AS (
  SELECT run_id, CASE WHEN series_id IS NOT NULL THEN code || '(' || series_id || ')' ELSE code END AS label,
         row_number() OVER (PARTITION BY run_id ORDER BY finding_timestamp, report_id) AS pos,
         count(*) OVER (PARTITION BY run_id) AS n
  FROM dq_report),
s AS (
  SELECT run_id, string_agg(label, ', ' ORDER BY pos) || CASE WHEN max(n) > 5 THEN ', +' || (max(n) - 5) || ' more' ELSE '' END AS summary
  FROM r WHERE pos <= 5 GROUP BY run_id)
SELECT l.run_id, coalesce(s.summary, 'No findings.') AS summary FROM ingestion_log l LEFT JOIN s USING (run_id)
"""


def run_health(log: DataFrame, findings: DataFrame, fail_on_status: bool = True, fail_on_critical: bool = True,
               fail_on_warning: bool = True) -> DataFrame:
    """Health report per logged run: status, severity counts, total and a gate verdict with reasons."""
    s = dq_summary_by_run(log, findings)
    reasons = F.concat_ws(", ", F.array_compact(F.array(
        F.when(F.lit(fail_on_status) & (F.col("status") != "success"), F.concat(F.lit("status="), F.col("status"))),
        F.when(F.lit(fail_on_critical) & (F.col("critical") > 0), F.concat(F.lit("critical_findings="), F.col("critical").cast("string"))),
        F.when(F.lit(fail_on_warning) & (F.col("warning") > 0), F.concat(F.lit("warning_findings="), F.col("warning").cast("string"))),
    )))
    return s.select("run_id", "status", "critical", "warning", "info", F.col("total").alias("dq_total"),
                    F.when(reasons != "", F.lit("fail")).otherwise(F.lit("pass")).alias("verdict"),
                    reasons.alias("reasons"))


RUN_HEALTH_SQL = "WITH s AS (" + DQ_SUMMARY_BY_RUN_SQL + """),
r AS (SELECT *, concat_ws(', ',
        CASE WHEN status <> 'success' THEN 'status=' || status END,
        CASE WHEN critical > 0 THEN 'critical_findings=' || critical END,
        CASE WHEN warning > 0 THEN 'warning_findings=' || warning END) AS reasons FROM s)
SELECT run_id, status, critical, warning, info, total AS dq_total,
       CASE WHEN reasons <> '' THEN 'fail' ELSE 'pass' END AS verdict, reasons FROM r
"""


def run_rollup(stats: DataFrame, findings: DataFrame) -> DataFrame:
    """Roll per-series outcomes and findings of each run into totals, ingested ids and a status.

    Status: failed with any critical finding, else partial with any series error, else
    success. The error message lists the series errors (already 'series_id: text') ordered
    by series id, then 'dq_critical=' and a summary of the critical findings.
    """
    per_run = stats.groupBy("run_id").agg(
        F.sum("rows_fetched").alias("total_rows_fetched"),
        F.sum("rows_processed").alias("total_rows_processed"),
        F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("outcome") == "ok", F.col("series_id"))))).alias("series_ingested"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.sort_array(F.collect_list(F.when((F.col("outcome") == "error") & F.col("error").isNotNull(),
                                           F.struct("series_id", F.col("error").alias("e"))))).alias("errs"),
    )
    critical = findings.where(F.col("severity") == "critical")
    crit_summary = summarize(critical, ["run_id"], [F.col("finding_timestamp"), F.col("report_id")]) \
        .select("run_id", F.col("n").alias("critical"), F.col("summary").alias("critical_summary"))
    joined = per_run.join(crit_summary, "run_id", "left").withColumn("critical", F.coalesce("critical", F.lit(0)).cast("long"))
    error_texts = F.transform("errs", lambda x: x["e"])
    parts = F.concat(error_texts, F.when(F.col("critical") > 0, F.array(
        F.concat(F.lit("dq_critical="), "critical_summary")))
        .otherwise(F.array().cast("array<string>")))
    status = F.when(F.col("critical") > 0, "failed").when(F.col("errors") > 0, "partial").otherwise("success")
    return joined.select(
        "run_id", "total_rows_fetched", "total_rows_processed", "series_ingested", "errors", "critical",
        status.alias("status"),
        F.when(F.size(parts) > 0, F.array_join(parts, "; ")).alias("error_message"))


def recent_runs(log: DataFrame, n: int = 10) -> DataFrame:
    """The N newest logged runs (ties by run id)."""
    return log.orderBy(F.col("run_timestamp").desc(), F.col("run_id")).limit(n) \
        .select("run_id", "run_timestamp", "mode", "status", "total_rows_fetched")


RECENT_RUNS_SQL = """
SELECT run_id, run_timestamp, mode, status, total_rows_fetched FROM ingestion_log
ORDER BY run_timestamp DESC, run_id LIMIT 10
"""


def run_findings(findings: DataFrame, log: DataFrame, run_id=None, severity: str = "all", n: int = 50) -> DataFrame:
    """The N newest findings of one run, for one severity or all."""
    mine = findings.join(_run_filter(log, run_id), "run_id", "left_semi")
    if severity != "all":
        mine = mine.where(F.col("severity") == severity)
    return mine.orderBy(F.col("finding_timestamp").desc(), F.col("report_id")).limit(n) \
        .select("report_id", "finding_timestamp", "severity", "code", "series_id", "message")


RUN_FINDINGS_SQL = """
SELECT report_id, finding_timestamp, severity, code, series_id, message FROM dq_report
WHERE run_id = (SELECT run_id FROM ingestion_log ORDER BY run_timestamp DESC, run_id DESC LIMIT 1)
ORDER BY finding_timestamp DESC, report_id LIMIT 50
"""


def active_warnings(findings: DataFrame, n: int = 50) -> DataFrame:
    """The N newest warning or critical findings across all runs."""
    return findings.where(F.col("severity").isin("warning", "critical")) \
        .orderBy(F.col("finding_timestamp").desc(), F.col("report_id")).limit(n) \
        .select("report_id", "run_id", "finding_timestamp", "severity", "code", "series_id")


ACTIVE_WARNINGS_SQL = """
SELECT report_id, run_id, finding_timestamp, severity, code, series_id FROM dq_report
WHERE severity IN ('warning', 'critical') ORDER BY finding_timestamp DESC, report_id LIMIT 50
"""


def run_by_id(log: DataFrame, run_id="latest") -> DataFrame:
    """One run's log row; NULL, empty or 'latest' (any case) means the newest run."""
    cols = ["run_id", "run_timestamp", "mode", "total_rows_fetched", "status", "error_message"]
    if run_id is None or run_id.strip() == "" or run_id.strip().lower() == "latest":
        return log.join(newest_run_id(log), "run_id", "left_semi").select(*cols)
    return log.where(F.col("run_id") == run_id).select(*cols)


RUN_BY_ID_SQL = """
SELECT run_id, run_timestamp, mode, total_rows_fetched, status, error_message FROM ingestion_log
ORDER BY run_timestamp DESC, run_id DESC LIMIT 1
"""


def latest_findings(log: DataFrame, findings: DataFrame) -> DataFrame:
    """Every logged run, newest first, with its totals and all fields of its findings; for ad-hoc questions."""
    runs = log.select("run_id", "run_timestamp", "mode", F.col("status").alias("run_status"), "total_rows_fetched",
                      "total_rows_inserted", "duration_seconds")
    found = findings.select("run_id", "report_id", "finding_timestamp", "severity", "code", "series_id", "message", "metadata")
    return runs.join(found, "run_id", "left").orderBy(F.col("run_timestamp").desc(), F.col("finding_timestamp").desc())


def runs_with_findings(log: DataFrame, findings: DataFrame) -> DataFrame:
    """Every logged run with each of its findings; a clean run appears once with NULL finding fields."""
    f = findings.select("run_id", "report_id", "severity", "code", "series_id", "finding_timestamp")
    return log.select("run_id", "run_timestamp", "status").join(f, "run_id", "left") \
        .orderBy(F.col("run_timestamp").desc(), F.col("run_id"), F.col("finding_timestamp")) \
        .select("run_id", "run_timestamp", "status", "report_id", "severity", "code", "series_id")


RUNS_WITH_FINDINGS_SQL = """
SELECT l.run_id, l.run_timestamp, l.status, d.report_id, d.severity, d.code, d.series_id
FROM ingestion_log l LEFT JOIN dq_report d USING (run_id)
ORDER BY l.run_timestamp DESC, l.run_id, d.finding_timestamp
"""


def _with_status(log: DataFrame, status: Column, message: Column) -> DataFrame:
    new = {"status": status, "error_message": message}
    return log.withColumns(new)


def patch_run_status(log: DataFrame, findings: DataFrame) -> DataFrame:
    """Mark runs with critical findings failed and end their message in 'dq_critical=N'.

    Returns the whole log with patched status and error_message; other columns unchanged. A message that ends so
    already is kept, whatever else it holds.
    """
    patch = findings.where(F.col("severity") == "critical").groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    note, message = F.concat(F.lit("dq_critical="), F.col("_n").cast("string")), F.col("error_message")
    ended = (message == note) | message.endswith(F.concat(F.lit("; "), note))
    patched = F.when(F.col("_n").isNull() | ended, message).otherwise(F.concat_ws("; ", message, note))
    return _with_status(log.join(patch, "run_id", "left"), F.when(F.col("_n").isNull(), F.col("status")).otherwise("failed"),
                        patched).select(*log.columns)


PATCH_RUN_STATUS_SQL = """
WITH p AS (SELECT run_id, 'dq_critical=' || count(*) AS note FROM dq_report WHERE severity = 'critical' GROUP BY run_id)
SELECT l.run_id,
       CASE WHEN p.note IS NOT NULL THEN 'failed' ELSE l.status END AS status,
       CASE WHEN p.note IS NULL OR l.error_message = p.note OR ends_with(l.error_message, '; ' || p.note) THEN l.error_message
            ELSE concat_ws('; ', l.error_message, p.note) END AS error_message
FROM ingestion_log l LEFT JOIN p USING (run_id)
"""

UNSTORED = "dq_report_logging_failed"


def flag_unstored_findings(log: DataFrame, findings: DataFrame) -> DataFrame:
    """Find runs whose message tells of critical findings, but that have none stored.

    Returns the whole log and ``flagged``. A flagged run is partial, unless it failed, and its message says so once.
    """
    stored = findings.where(F.col("severity") == "critical").select("run_id").distinct().withColumn("_stored", F.lit(True))
    message = F.col("error_message")
    flagged = F.coalesce(message.contains("dq_critical=") & F.col("_stored").isNull(), F.lit(False))
    rows = log.join(stored, "run_id", "left").withColumn("flagged", flagged)
    return _with_status(
        rows, F.when(F.col("flagged") & ~F.col("status").eqNullSafe("failed"), "partial").otherwise(F.col("status")),
        F.when(F.col("flagged") & ~message.endswith(UNSTORED), F.concat(message, F.lit(f"; {UNSTORED}"))).otherwise(message),
    ).select(*log.columns, "flagged")


FLAG_UNSTORED_FINDINGS_SQL = """
WITH f AS (SELECT *, coalesce(contains(error_message, 'dq_critical='), false)
                     AND run_id NOT IN (SELECT run_id FROM dq_report WHERE severity = 'critical') AS flagged FROM ingestion_log)
SELECT run_id, CASE WHEN flagged AND status <> 'failed' THEN 'partial' ELSE status END AS status,
       CASE WHEN flagged AND NOT ends_with(error_message, 'dq_report_logging_failed')
            THEN error_message || '; dq_report_logging_failed' ELSE error_message END AS error_message, flagged
FROM f
"""


def ingestion_health_trend(log: DataFrame, findings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Runs, findings and alerts per day, each on its own day; days without any of them show zeros."""
    def event(rows: DataFrame, kind: str, at: str, label) -> DataFrame:
        return rows.select(F.to_date(at).alias("day"), F.lit(kind).alias("kind"), label.alias("label"))

    events = event(log, "run", "run_timestamp", F.col("status")).unionByName(
        event(findings, "finding", "finding_timestamp", F.col("severity"))).unionByName(
        event(alerts, "alert", "timestamp", F.lit(None).cast("string"))).where(F.col("day").isNotNull())

    def count(kind: str, name: str, label: str | None = None):
        return F.count_if((F.col("kind") == kind) & (F.lit(True) if label is None else F.col("label") == label)).alias(name)

    counted = events.groupBy("day").agg(
        count("run", "runs"), count("run", "failed_runs", "failed"), count("run", "partial_runs", "partial"),
        count("finding", "findings"), *(count("finding", s, s) for s in ("critical", "warning", "info")), count("alert", "alerts"))
    days = counted.agg(F.min("day").alias("a"), F.max("day").alias("z")).where(F.col("a").isNotNull()) \
        .select(F.explode(F.sequence("a", "z")).alias("day"))
    totals = counted.columns[1:]
    return days.join(counted, "day", "left").select("day", *(F.coalesce(c, F.lit(0)).alias(c) for c in totals)).orderBy("day")


INGESTION_HEALTH_TREND_SQL = """
WITH e AS (SELECT CAST(run_timestamp AS DATE) AS day, 'run' AS kind, status AS label FROM ingestion_log
           UNION ALL SELECT CAST(finding_timestamp AS DATE), 'finding', severity FROM dq_report
           UNION ALL SELECT CAST(timestamp AS DATE), 'alert', NULL FROM alert_history),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM e)
SELECT d.day, count(*) FILTER (WHERE kind = 'run') AS runs,
       count(*) FILTER (WHERE kind = 'run' AND label = 'failed') AS failed_runs,
       count(*) FILTER (WHERE kind = 'run' AND label = 'partial') AS partial_runs,
       count(*) FILTER (WHERE kind = 'finding') AS findings,
       count(*) FILTER (WHERE kind = 'finding' AND label = 'critical') AS critical,
       count(*) FILTER (WHERE kind = 'finding' AND label = 'warning') AS warning,
       count(*) FILTER (WHERE kind = 'finding' AND label = 'info') AS info,
       count(*) FILTER (WHERE kind = 'alert') AS alerts
FROM d LEFT JOIN e USING (day) GROUP BY 1 ORDER BY 1
"""
