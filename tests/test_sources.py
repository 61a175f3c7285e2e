"""Provider normalisers, time-slot choice, routing and the quota fallback on small landed payloads.

All payload bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from keyseries.sources import routing as RT

D = dt.date
T = dt.datetime
PAYLOADS = ("run_id string, mode string, source string, request_id string, page int, http_status int, body string, "
            "error string, requested_start date, fetched_at timestamp")
MAPPING = ("request_id string, dataset string, predicates map<string,string>, date_field string, value_field string, "
           "date_format string, has_slots boolean")
CONFIG = ("series_id string, source_series_id string, title string, units string, frequency string, "
          "seasonal_adjustment string, tier int, source string, description string, category string, ordinal bigint")
QUOTA = "Request could not be serviced: the daily threshold for this key has been reached."


def _p(run, source, req, body, status=200, page=1, error=None, start=D(2024, 1, 1), at=T(2024, 3, 15)):
    return (run, "incremental", source, req, page, status, body, error, start, at)


def _bls(status, data=None, message=None):
    body = {"status": status, "message": message or [], "Results": {}}
    if data is not None:
        body["Results"] = {"series": [{"seriesID": "X", "data": [{"year": y, "period": p, "value": v} for y, p, v in data]}]}
    return json.dumps(body)


def _census_mapping(spark):
    return spark.createDataFrame([
        ("C1", "trade", {}, "time", "ALL_VAL_MO|GEN_VAL_MO", "yyyy-MM", False),
        ("CS", "inv", {}, "time_slot_date", "cell_value", "yyyy-MM", True)], MAPPING)


def _slots(rows):
    return json.dumps([["time_slot_id", "time_slot_date", "cell_value", "category_code"]] + rows)


def _config(spark, rows):
    return spark.createDataFrame([(sid, alias, sid, "u", "Monthly", None, 1, src, None, None, i)
                                  for i, (sid, alias, src) in enumerate(rows)], CONFIG)


def test_quota_error_switches_this_and_later_bls_series(spark):
    cfg = _config(spark, [("F1", None, "FRED"), ("B0_BLS", "LZ0", "bls"), ("B1_BLS", "LZ1", "BLS"), ("B2_BLS", "LZ2", "BLS")])
    fred_b2 = json.dumps({"observations": [{"date": "2024-01-01", "value": "1"}, {"date": "2024-02-01", "value": "2"}]})
    df = spark.createDataFrame([
        _p("r", "BLS", "LZ1", _bls("REQUEST_NOT_PROCESSED", message=[QUOTA])),
        _p("r", "BLS", "LZ2", _bls("REQUEST_SUCCEEDED", [("2024", "M01", "9")])),
        _p("r", "BLS", "LZ0", _bls("REQUEST_SUCCEEDED", [("2024", "M01", "9")])),
        _p("r", "FRED", "B2_BLS", fred_b2), _p("r", "FRED", "F1", fred_b2)], PAYLOADS)
    m = spark.createDataFrame([], MAPPING)
    fb = {r.series_id: (r.used_source, r.rows_fetched) for r in RT.source_fallback(cfg, df, m).collect()}
    assert fb == {"B1_BLS": ("FRED", 0), "B2_BLS": ("FRED", 2), "B0_BLS": ("BLS", 1)}
    stats = {r.series_id: (r.rows_fetched, r.outcome, r.error) for r in RT.series_fetch_stats(cfg, df, m).collect()}
    assert stats == {"F1": (2, "ok", None), "B1_BLS": (0, "ok", None), "B2_BLS": (2, "ok", None), "B0_BLS": (1, "ok", None)}


def test_routing_unknown_source_and_shared_request(spark):
    cfg = _config(spark, [("A", "SHARED", "FRED"), ("B", "SHARED", " fred "), ("C", None, "OECDX"), ("D", None, "FRED")])
    body = json.dumps({"observations": [{"date": "2024-01-01", "value": "1"}]})
    df = spark.createDataFrame([_p("r", "FRED", "SHARED", body), _p("r", "FRED", "D", None, 503, error="upstream 503")], PAYLOADS)
    m = spark.createDataFrame([], MAPPING)
    routed = sorted((r.series_id, r.observation_date, r.error) for r in RT.route_sources(cfg, df, m).collect())
    assert routed == [("A", D(2024, 1, 1), None), ("B", D(2024, 1, 1), None), ("C", None, "unknown source: OECDX")]
    stats = {r.series_id: (r.outcome, r.error) for r in RT.series_fetch_stats(cfg, df, m).collect()}
    assert stats == {"A": ("ok", None), "B": ("ok", None), "C": ("error", "C: unknown source: OECDX"),
                     "D": ("error", "D: upstream 503")}


def test_series_without_payload_reports_no_response(spark):
    cfg = _config(spark, [("A", None, "FRED"), ("Z", None, "FRED")])
    body = json.dumps({"observations": [{"date": "2024-01-01", "value": "1"}, {"date": "2023-06-01", "value": "1"},
                                        {"date": "2024-01-01", "value": "2"}]})
    df = spark.createDataFrame([_p("r", "FRED", "A", body)], PAYLOADS)
    stats = {r.series_id: (r.rows_fetched, r.rows_processed, r.outcome, r.error)
             for r in RT.series_fetch_stats(cfg, df, spark.createDataFrame([], MAPPING)).collect()}
    assert stats == {"A": (3, 1, "ok", None), "Z": (0, 0, "error", "Z: no response")}


def test_fetch_stats_count_every_day_once(spark):
    days = [D(1967, 12, 30) + dt.timedelta(n) for n in range(1200)]  # over a leap day and the year 1970
    body = json.dumps({"observations": [{"date": str(d), "value": "1"} for d in (*days, *days[::7])]})
    df = spark.createDataFrame([_p("r", "FRED", "A", body, start=days[1])], PAYLOADS)
    stats, = RT.series_fetch_stats(_config(spark, [("A", None, "FRED")]), df, spark.createDataFrame([], MAPPING)).collect()
    assert (stats.rows_fetched, stats.rows_processed, stats.outcome) == (len(days) + len(days[::7]), len(days) - 1, "ok")
