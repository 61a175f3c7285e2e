"""Comparing results with SQL over the same tables, regardless of row order."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb

from keyseries.tables import SCHEMAS


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of the folder registered as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{files}'")
    return con


def _split(row):
    key = tuple("~float" if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return repr(key), floats


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(sorted(a, key=repr), sorted(b, key=repr)):
        for u, v in zip(x, y):
            if (u is None) != (v is None):
                return False
            if u is None or (math.isnan(u) and math.isnan(v)):
                continue
            if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                return False
    return True


def same_rows(left, right) -> list:
    """Multiset comparison of two row lists; floats compare with a relative tolerance.

    Returns the keys (non-float fields) whose rows differ; empty when equal.
    """
    a, b = defaultdict(list), defaultdict(list)
    for r in left:
        k, f = _split(tuple(r))
        a[k].append(f)
    for r in right:
        k, f = _split(tuple(r))
        b[k].append(f)
    return [k for k in set(a) | set(b) if not _close(a.get(k, []), b.get(k, []))]


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    res = duck(tables_dir).execute(sql)
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert expected, "the comparison would hold for an empty result"
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols
    bad = same_rows(got, expected)
    assert not bad, f"{len(bad)} differing keys, e.g. {bad[:3]}"
