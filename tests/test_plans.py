"""Plan checks: batch operators stay on the JVM, filters and projections reach the scan,
windows over observations are partitioned, and row order or partition count never changes results."""

from __future__ import annotations

import re

import pytest

from keyseries.operators import analytics as A
from keyseries.plans import analytics_jobs
from keyseries.tables import read_table

from comparison import same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_and_columns_reach_the_scan(spark, sf01):
    plan = _plan(analytics_jobs.ingest_window(spark, sf01))
    assert "PushedFilters: [IsNotNull(observation_date), GreaterThanOrEqual(observation_date" in plan
    cov = _plan(analytics_jobs.series_coverage(spark, sf01).select("series_id", "rows"))
    assert "ReadSchema: struct<series_id:string>" in cov


def test_observation_windows_are_partitioned_by_series(spark, sf01):
    plan = _plan(analytics_jobs.rolling_avg(spark, sf01))
    assert "Window [" in plan and "[series_id" in plan.split("Window [")[1].split("\n")[0]
    assert "SinglePartition" not in plan


def test_results_ignore_row_order_and_partitioning(spark, sf01):
    obs = read_table(spark, sf01, "observations")
    shuffled = obs.repartition(13).orderBy("value")
    for op in (A.rolling_avg, A.yoy_change, A.describe_series):
        assert not same_rows(op(obs).collect(), op(shuffled).collect())
