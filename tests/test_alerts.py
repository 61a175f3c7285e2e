"""Alert rules, the cooldown chain against a brute-force fold, digests and history views."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from keyseries.operators import alerts as AL
from keyseries.operators import runs as R

T = dt.datetime
D = dt.date
RULES = ("name string, enabled boolean, severity string, description string, cooldown_hours double, "
         "condition struct<type:string, statuses:array<string>, severity:string, threshold:double, operator:string, "
         "max_age_days:int, days:int>")
LOG = ("run_id string, run_timestamp timestamp, mode string, series_ingested array<string>, total_rows_fetched bigint, "
       "total_rows_inserted bigint, total_rows_updated bigint, duration_seconds double, status string, error_message string")
DQ = ("report_id string, run_id string, finding_timestamp timestamp, severity string, code string, series_id string, "
      "message string, metadata string")
HISTORY = ("alert_id string, rule_name string, severity string, description string, timestamp timestamp, details string, "
           "metadata string, acknowledged boolean")
CANDS = "run_id string, rule_name string, timestamp timestamp"


def _log(spark, rows):
    return spark.createDataFrame([(r, t, "incremental", [], 0, 0, 0, 1.0, s, None) for r, t, s in rows], LOG)


def _rule(name, kind, cooldown=1.0, enabled=True, severity="warning", **cond):
    c = {"type": kind, "statuses": None, "severity": None, "threshold": None, "operator": None, "max_age_days": None, "days": None}
    c.update(cond)
    return (name, enabled, severity, "d", cooldown, c)


def test_dq_count_three_critical_fires_and_bad_operator_never(spark):
    log = _log(spark, [("r1", T(2026, 1, 1), "success"), ("r2", T(2026, 1, 2), "success")])
    dq = spark.createDataFrame([(f"f{i}", "r1", T(2026, 1, 1), "critical", "c", None, "m", None) for i in range(3)]
                               + [("w1", "r1", T(2026, 1, 1), "warning", "c", None, "m", None)], DQ)
    rules = spark.createDataFrame([_rule("many", "dq_count", severity="critical", threshold=3.0, operator=">="),
                                   _rule("odd", "dq_count", threshold=0.0, operator="<"),
                                   _rule("dflt", "dq_count", severity=None),
                                   _rule("off", "dq_count", enabled=False, threshold=0.0, operator=">=")], RULES)
    got = sorted((r.run_id, r.rule_name, r["count"], r.severity) for r in AL.alert_dq_count(log, dq, rules).collect())
    assert got == [("r1", "dflt", 3, "info"), ("r1", "many", 3, "critical")]


def test_ingestion_status_and_unknown_types(spark):
    log = _log(spark, [("r1", T(2026, 1, 1), "failed"), ("r2", T(2026, 1, 2), "partial")])
    rules = spark.createDataFrame([_rule("fail", "ingestion_status", statuses=["failed", "critical"]),
                                   _rule("lat", "latency", threshold=1.0, operator=">")], RULES)
    got = [(r.run_id, r.rule_name) for r in AL.alert_ingestion_status(log, rules).collect()]
    assert got == [("r1", "fail")]


def test_freshness_and_missing_lists(spark):
    obs = spark.createDataFrame([(f"S{i}", D(2025, 1, 1), 1.0, None) for i in range(7)] + [("NEW", D(2026, 6, 1), 1.0, None)],
                                "series_id string, observation_date date, value double, load_timestamp timestamp")
    cat = spark.createDataFrame([(s,) for s in [f"S{i}" for i in range(7)] + ["NEW", "EMPTY"]], "series_id string")
    log = _log(spark, [("r1", T(2026, 6, 10, 5), "success")])
    rules = spark.createDataFrame([_rule("stale", "data_freshness", max_age_days=60), _rule("miss", "missing_data", days=30)], RULES)
    f = AL.alert_data_freshness(obs, cat, log, rules).collect()[0]
    assert (f.stale_count, f.details) == (7, "7 series stale: S0, S1, S2, S3, S4 and 2 more")
    m = AL.alert_missing_data(obs, cat, log, rules).collect()[0]
    assert (m.missing_count, m.details) == (8, "8 series missing: EMPTY, S0, S1, S2, S3 and 3 more")


def test_series_ages_equal_a_plain_count_on_every_date(spark):
    rng = random.Random(5)
    last = {f"S{i:03d}": D(1999, 12, 25) + dt.timedelta(rng.randrange(40)) for i in range(60)} | {"EMPTY": None}
    obs = spark.createDataFrame([(s, d, 1.0, None) for s, d in last.items() if d],
                                "series_id string, observation_date date, value double, load_timestamp timestamp")
    cat = spark.createDataFrame([(s,) for s in last], "series_id string")
    days = [D(1999, 12, 20) + dt.timedelta(i) for i in range(60)]
    log = _log(spark, [(str(d), T(d.year, d.month, d.day, 5), "success") for d in days])
    rules = spark.createDataFrame([_rule("stale", "data_freshness", max_age_days=3), _rule("miss", "missing_data", days=3)], RULES)
    want = {}
    for day in days:
        cut = day - dt.timedelta(3)
        stale = sorted(s for s, d in last.items() if d and d < cut)
        for rule, ids in (("stale", stale), ("miss", sorted([*stale, "EMPTY"]))):
            if ids:
                want[str(day), rule] = (len(ids), 3, ", ".join(ids[:5]) + (f" and {len(ids) - 5} more" if len(ids) > 5 else ""))
    got = AL.stale_and_missing(obs, cat, log, rules).collect()
    assert {(r.run_id, r.rule_name): (r.n, r.days, r.series) for r in got} == want


def test_notifications_tell_what_made_each_rule_fire(spark):
    log = _log(spark, [("r1", T(2026, 1, 1), "failed")])
    dq = spark.createDataFrame([("f1", "r1", T(2026, 1, 1), "critical", "c", None, "m", None)], DQ)
    stats = spark.createDataFrame([("r1", str(i), "error" if i < 1 else "ok") for i in range(16)], "run_id string, series_id string, outcome string")
    obs = spark.createDataFrame([("OLD", D(2020, 1, 1), 1.0, None)],
                                "series_id string, observation_date date, value double, load_timestamp timestamp")
    cat = spark.createDataFrame([(s,) for s in ("OLD", "E1", "E2", "E3", "E4", "E5")], "series_id string")
    rules = spark.createDataFrame([
        _rule("fail", "ingestion_status", statuses=["failed"]), _rule("dq", "dq_count", severity=None),
        _rule("half", "dq_count", threshold=0.5, operator=">"), _rule("rate", "error_rate", threshold=0.05),
        _rule("stale", "data_freshness"), _rule("miss", "missing_data", days=10)], RULES)
    got = {r.rule_name: r for r in AL.alert_notifications(log, dq, stats, obs, cat, rules, spark.createDataFrame([], HISTORY)).collect()}
    listed = "E1, E2, E3, E4, E5 and 1 more"
    assert {n: (r.details, r.series) for n, r in got.items()} == {
        "fail": ("Ingestion run completed with status: failed", None),
        "dq": ("1 critical DQ findings detected (threshold: 1)", None),
        "half": ("1 critical DQ findings detected (threshold: 0.5)", None),
        "rate": ("High API error rate: 6.2% (1/16 series failed)", None),
        "stale": ("1 series haven't been updated in 60 days", "OLD"),
        "miss": ("6 series have no data in the last 10 days", listed)}
    assert got["dq"].severity == "info" and got["fail"].description == "d"
    assert {n: json.loads(r.metadata) for n, r in got.items()} == {
        "fail": {"run_id": "r1", "status": "failed"}, "dq": {"count": 1, "severity": "critical", "threshold": 1.0},
        "half": {"count": 1, "severity": "critical", "threshold": 0.5}, "rate": {"error_rate": 0.0625, "failed": 1, "total": 16},
        "stale": {"stale_count": 1, "max_age_days": 60, "series": "OLD"},
        "miss": {"missing_count": 6, "days": 10, "series": listed}}


def test_error_rate_never_fires_without_series(spark):
    stats = spark.createDataFrame([("r1", "a", 1, 1, "error", "e"), ("r1", "b", 1, 1, "ok", None),
                                   ("r1", "c", 1, 1, "ok", None), ("r1", "d", 1, 1, "ok", None), ("r1", "e", 1, 1, "ok", None)],
                                  "run_id string, series_id string, rows_fetched bigint, rows_processed bigint, outcome string, error string")
    log = _log(spark, [("r1", T(2026, 1, 1), "partial"), ("r0", T(2026, 1, 1), "success")])
    rules = spark.createDataFrame([_rule("ge", "error_rate", threshold=0.2, operator=">="),
                                   _rule("gt", "error_rate", threshold=0.2, operator=">")], RULES)
    got = [(r.run_id, r.rule_name, r.failed, r.total, r.rate) for r in AL.alert_error_rate(stats, log, rules).collect()]
    assert got == [("r1", "ge", 1, 5, 0.2)]


def _brute_cooldown(cands, cooldowns, last):
    out = []
    for rule in sorted({c[1] for c in cands}):
        prev = last.get(rule)
        for run_id, _, ts in sorted([c for c in cands if c[1] == rule], key=lambda c: (c[2], c[0])):
            if prev is None or ts >= prev + dt.timedelta(hours=cooldowns.get(rule, 24.0)):
                out.append((run_id, rule, ts))
                prev = ts
    return sorted(out)


def test_cooldown_chain_minutes(spark):
    base = T(2026, 3, 1, 8)
    cands = [(f"r{m}", "x", base + dt.timedelta(minutes=m)) for m in (0, 30, 60, 90, 119, 120)]
    rules = spark.createDataFrame([_rule("x", "dq_count", cooldown=1.0)], RULES)
    got = sorted(AL.alert_cooldown(spark.createDataFrame(cands, CANDS), rules, spark.createDataFrame([], HISTORY)).collect())
    assert [r.run_id for r in sorted(got, key=lambda r: r.timestamp)] == ["r0", "r60", "r120"]


def test_cooldown_matches_brute_force_with_history(spark):
    rng = random.Random(7)
    base = T(2026, 1, 1)
    cands = [(f"r{i}", rng.choice(["a", "b", "c"]), base + dt.timedelta(minutes=rng.randrange(0, 3000))) for i in range(120)]
    cooldowns = {"a": 1.0, "b": 0.5}
    rules = spark.createDataFrame([_rule("a", "dq_count", cooldown=1.0), _rule("b", "dq_count", cooldown=0.5),
                                   _rule("c", "dq_count", cooldown=None)], RULES)
    history = spark.createDataFrame([("h1", "a", "info", None, base + dt.timedelta(minutes=600), "d", "{}", None)], HISTORY)
    got = sorted(tuple(r) for r in AL.alert_cooldown(spark.createDataFrame(cands, CANDS), rules, history).collect())
    assert got == _brute_cooldown(cands, cooldowns, {"a": base + dt.timedelta(minutes=600)})


def test_cooldown_of_long_chains_ties_and_rules_without_one(spark):
    rng = random.Random(1)
    base = T(2026, 1, 1)
    cands = [(f"r{i}", rng.choice("abc"), base + dt.timedelta(seconds=rng.randrange(40) * rng.choice([1, 60, 3600]))) for i in range(400)]
    cands += [(f"s{i}", "a", base + dt.timedelta(hours=50 + i)) for i in range(300)]
    hours = {"a": 1.0, "b": 0.01, "c": 0.0}
    rules = spark.createDataFrame([_rule(r, "dq_count", cooldown=h) for r, h in hours.items()], RULES)
    got = sorted(tuple(r) for r in AL.alert_cooldown(spark.createDataFrame(cands, CANDS), rules, spark.createDataFrame([], HISTORY)).collect())
    assert got == _brute_cooldown(cands, hours, {}) and sum(r == "a" for _, r, _ in got) > 300


def test_digest_counts_and_top_caps(spark):
    rows = [(f"a{i:02d}", "r", "info", None, T(2026, 12, 30, 1, i), "d", "{}", None) for i in range(7)]
    rows += [("c1", "r", "critical", None, T(2026, 12, 30, 2), "d", "{}", True), ("x1", "r", "debug", None, T(2026, 12, 30, 3), "d", "{}", False),
             ("n1", "r", "warning", None, T(2026, 12, 29, 23, 59), "d", "{}", None)]
    h = spark.createDataFrame(rows, HISTORY)
    dig = {r.day: (r.critical, r.warning, r.info, r.total) for r in AL.alert_digest(h).collect()}
    assert dig == {D(2026, 12, 30): (1, 0, 7, 9), D(2026, 12, 29): (0, 1, 0, 1)}
    top = [(r.severity, r.position, r.alert_id, r.left_out) for r in AL.digest_top_alerts(h).where("day = '2026-12-30'").collect()]
    assert sorted(top) == [("critical", 1, "c1", 0)] + [("info", i + 1, f"a{i:02d}", 2) for i in range(5)]
    daily = AL.daily_digest(h, D(2026, 12, 30)).collect()
    assert len(daily) == 6 and {(r.critical, r.warning, r.info, r.total) for r in daily} == {(1, 0, 7, 9)}
    assert AL.daily_digest(h).collect() == daily and AL.daily_digest(h.limit(0)).collect() == []


def test_alert_summary_zero_row_and_acknowledgement(spark):
    h = spark.createDataFrame([("a", "r", "info", None, T(2026, 12, 28), "d", "{}", True),
                               ("b", "r", "critical", None, T(2026, 12, 27), "d", "{}", None),
                               ("c", "r", "warning", None, T(2026, 11, 1), "d", "{}", False)], HISTORY)
    s = AL.alert_summary(h, 7, T(2026, 12, 31)).collect()[0]
    assert tuple(s) == (2, 1, 0, 1, 1, 1)
    z = AL.alert_summary(h, 1, T(2026, 12, 31)).collect()[0]
    assert tuple(z) == (0, 0, 0, 0, 0, 0)
    unack = [r.alert_id for r in AL.recent_alert_history(h, 90, T(2026, 12, 31), unacknowledged_only=True).collect()]
    assert unack == ["b", "c"]
    acked = {r.alert_id: r.acknowledged for r in AL.acknowledge_alerts(h, ["c", "zz"]).collect()}
    assert acked == {"a": True, "b": None, "c": True}


def test_run_health_gates(spark):
    log = _log(spark, [("r1", T(2026, 1, 1), "partial"), ("r2", T(2026, 1, 2), "success")])
    dq = spark.createDataFrame([("f1", "r1", T(2026, 1, 1), "critical", "c", None, "m", None)], DQ)
    got = {r.run_id: (r.verdict, r.reasons) for r in R.run_health(log, dq).collect()}
    assert got == {"r1": ("fail", "status=partial, critical_findings=1"), "r2": ("pass", "")}
    off = {r.run_id: r.verdict for r in R.run_health(log, dq, False, False, False).collect()}
    assert off == {"r1": "pass", "r2": "pass"}


def test_patch_run_status_is_idempotent(spark):
    log = _log(spark, [("r1", T(2026, 1, 1), "partial"), ("r2", T(2026, 1, 2), "success")])
    log = log.withColumn("error_message", F.when(F.col("run_id") == "r1", F.lit("A: boom")))
    dq = spark.createDataFrame([("f1", "r1", T(2026, 1, 1), "critical", "c", None, "m", None),
                                ("f2", "r2", T(2026, 1, 1), "critical", "c", None, "m", None)], DQ)
    once = R.patch_run_status(log, dq)
    twice = R.patch_run_status(once, dq)
    got = {r.run_id: (r.status, r.error_message) for r in twice.collect()}
    assert got == {"r1": ("failed", "A: boom; dq_critical=1"), "r2": ("failed", "dq_critical=1")}


def test_patched_messages_end_in_the_number_of_findings(spark):
    messages = ["dq_critical=5", "x; dq_critical=3", "dq_critical=3; later", "dq_critical=3", "xdq_critical=3", ""]
    log = spark.createDataFrame([(f"r{i}", "partial", m) for i, m in enumerate(messages)], "run_id string, status string, error_message string")
    dq = spark.createDataFrame([(f"r{i}", "critical") for i in range(len(messages)) for _ in range(3)], "run_id string, severity string")
    once = R.patch_run_status(log, dq)
    expected = ["dq_critical=5; dq_critical=3", "x; dq_critical=3", "dq_critical=3; later; dq_critical=3", "dq_critical=3",
                "xdq_critical=3; dq_critical=3", "; dq_critical=3"]
    for rows in (once, R.patch_run_status(once, dq)):
        assert [r.error_message for r in rows.orderBy("run_id").collect()] == expected


def test_runs_whose_findings_were_not_stored_are_flagged_once(spark):
    log = spark.createDataFrame([("lost", "success", "a; dq_critical=c(S)"), ("failed", "failed", "dq_critical=2"), ("clean", "success", None),
                                 ("kept", "failed", "dq_critical=1")], "run_id string, status string, error_message string")
    dq = spark.createDataFrame([("kept", "critical"), ("lost", "warning"), ("other", "critical")], "run_id string, severity string")
    once = R.flag_unstored_findings(log, dq)
    expected = {("lost", "partial", "a; dq_critical=c(S); dq_report_logging_failed", True), ("clean", "success", None, False),
                ("failed", "failed", "dq_critical=2; dq_report_logging_failed", True), ("kept", "failed", "dq_critical=1", False)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in R.flag_unstored_findings(once.drop("flagged"), dq).collect()} == expected


def test_summaries(spark):
    log = _log(spark, [("r1", T(2026, 1, 1), "partial"), ("r2", T(2026, 1, 2), "success")])
    dq = spark.createDataFrame([(f"f{i}", "r1", T(2026, 1, 1, 0, i), "warning", f"c{i}", None if i == 0 else "S", "m", None)
                                for i in range(7)], DQ)
    got = {r.run_id: r.summary for r in R.summarize_findings(log, dq).collect()}
    assert got == {"r1": "c0, c1(S), c2(S), c3(S), c4(S), +2 more", "r2": "No findings."}
