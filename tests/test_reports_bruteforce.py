"""One run's findings list and the run rollup, checked over whole tables against independent computations."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from keyseries.operators import quality as Q
from keyseries.plans import quality_jobs

from comparison import duck


def _expected_findings(tables_dir, run_id, mode):
    con = duck(tables_dir)
    out = []
    if mode == "backfill":
        rows = con.execute(f"SELECT m.*, c.ordinal FROM ({Q.CHECK_MISSING_SERIES_SQL}) m JOIN (SELECT series_id, min(ordinal) AS ordinal "
                           f"FROM series_config GROUP BY 1) c USING (series_id) WHERE run_id = ? ORDER BY c.ordinal", [run_id]).fetchall()
        out += [(1, "critical", "missing_series_data", r[3], {"mode": "backfill", "rows_fetched": r[5]}) for r in rows]
    else:
        logged = con.execute("SELECT count(*) FROM ingestion_log WHERE run_id = ?", [run_id]).fetchall()[0][0]
        rows = con.execute(f"SELECT * FROM ({Q.CHECK_NO_NEW_ROWS_SQL}) WHERE run_id = ?", [run_id]).fetchall()
        if not logged:
            fetched = con.execute("SELECT coalesce(sum(rows_fetched), 0) FROM run_series_stats s WHERE run_id = ? AND series_id IN "
                                  "(SELECT series_id FROM series_config)", [run_id]).fetchall()[0][0]
            rows = [(run_id, "warning", "incremental_no_new_rows", None, 0)] if fetched == 0 else []
        out += [(2, r[1], r[2], None, {"mode": mode, "total_fetched": r[4]}) for r in rows]
    for r in con.execute(Q.CHECK_DUPLICATES_SQL).fetchall():
        out.append((3, r[2], r[3], r[0], {"observation_date": str(r[1]), "duplicate_count": r[4]}))
    for r in con.execute(Q.CHECK_FRESHNESS_SQL).fetchall():
        meta = {"frequency": r[3]}
        if r[4] is not None:
            meta.update(age_days=r[4], threshold_days=r[5])
        out.append((4, r[1], r[2], r[0], meta))
    for r in con.execute(Q.CHECK_RAPID_CHANGE_SQL).fetchall():
        out.append((5, r[1], r[2], r[0], {"pct_change": r[3]}))
    return [(i + 1, *f) for i, f in enumerate(out)]


@pytest.mark.parametrize("run", [None, ("adhoc-2026-12-31", "incremental")])
def test_quality_checks_order_numbering_and_metadata(spark, sf01, run):
    if run is None:
        rid, mode = quality_jobs.resolve_run(spark, sf01)
        df = quality_jobs.quality_checks(spark, sf01)
    else:
        rid, mode = run
        df = quality_jobs.quality_checks(spark, sf01, run_id=rid, mode=mode)
    got = [(r.seq, r.check_order, r.severity, r.code, r.series_id, json.loads(r.metadata) if r.metadata else {})
           for r in df.orderBy("seq").collect()]
    assert got == _expected_findings(sf01, rid, mode)


def brute_rollup(stats, findings):
    by_run = defaultdict(list)
    for s in stats:
        by_run[s["run_id"]].append(s)
    critical = defaultdict(list)
    for f in sorted(findings, key=lambda f: (f["finding_timestamp"], f["report_id"])):
        if f["severity"] == "critical":
            critical[f["run_id"]].append(f["code"] + (f"({f['series_id']})" if f["series_id"] is not None else ""))
    out = {}
    for run, rows in by_run.items():
        errs = sorted((r["series_id"], r["error"] or "") for r in rows if r["outcome"] == "error")
        crit = critical.get(run, [])
        parts = [e for _, e in errs if e]
        if crit:
            summary = ", ".join(crit[:5]) + (f", +{len(crit) - 5} more" if len(crit) > 5 else "")
            parts.append(f"dq_critical={summary}")
        status = "failed" if crit else "partial" if errs else "success"
        out[run] = (sum(r["rows_fetched"] for r in rows), sum(r["rows_processed"] for r in rows),
                    sorted({r["series_id"] for r in rows if r["outcome"] == "ok"}), len(errs), len(crit), status,
                    "; ".join(parts) if parts else None)
    return out
