"""Jobs over the observations table and the catalog.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the documented
defaults, reads the tables it needs with their fixed schemas and returns a DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from keyseries.operators import analytics as A
from keyseries.operators import changes as X
from keyseries.operators import outlook as O
from keyseries.operators import signals as G
from keyseries.tables import read_table


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def _cat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_catalog")


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, first and last date per series."""
    return A.series_coverage(_obs(spark, tables_dir))


def describe_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact summary statistics of every series."""
    return A.describe_series(_obs(spark, tables_dir))


def approx_describe_series(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Summary statistics with sketch-based quartiles, for very large series."""
    return A.approx_describe_series(_obs(spark, tables_dir), accuracy)


def rolling_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 3, 6 and 12 calendar-month means of every observation."""
    return A.rolling_avg(_obs(spark, tables_dir))


def yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year percent change of every observation."""
    return A.yoy_change(_obs(spark, tables_dir))


def recent_yoy(spark: SparkSession, tables_dir: str, as_of=A.DEFAULT_AS_OF) -> DataFrame:
    """The last twelve months against the twelve before."""
    return A.recent_yoy(_obs(spark, tables_dir), as_of)


def latest_values(spark: SparkSession, tables_dir: str, tier=None) -> DataFrame:
    """Newest value, previous value and change per catalog series."""
    return A.latest_values(_obs(spark, tables_dir), _cat(spark, tables_dir), tier)


def latest_observation(spark: SparkSession, tables_dir: str, tier=None) -> DataFrame:
    """The row at each series' latest date with title and units."""
    return A.latest_observation(_obs(spark, tables_dir), _cat(spark, tables_dir), tier)


def indicator_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value, change, year-over-year change and 12-month mean per catalog series."""
    return A.indicator_snapshot(_obs(spark, tables_dir), _cat(spark, tables_dir))


def ingest_window(spark: SparkSession, tables_dir: str, mode: str = "incremental", as_of=A.DEFAULT_AS_OF,
                  end=None) -> DataFrame:
    """Observations inside the ingestion window of a mode."""
    return A.ingest_window(_obs(spark, tables_dir), mode, as_of, end)


def series_history(spark: SparkSession, tables_dir: str, series_ids=None, years: int = 5,
                   as_of=A.DEFAULT_AS_OF) -> DataFrame:
    """History of chosen series over the last N years, oldest first."""
    return A.series_history(_obs(spark, tables_dir), series_ids, years, as_of)


def pivot_series(spark: SparkSession, tables_dir: str, series_ids=None) -> DataFrame:
    """Chosen series on one date grid (long form)."""
    return A.pivot_series(_obs(spark, tables_dir), series_ids)


def pct_change(spark: SparkSession, tables_dir: str, series_ids=None, periods: int = 12) -> DataFrame:
    """Percent change over grid positions, gaps forward-filled."""
    return A.pct_change(_obs(spark, tables_dir), series_ids, periods)


def explorer_view(spark: SparkSession, tables_dir: str, series_ids=None, years: int = 5,
                  as_of=A.DEFAULT_AS_OF) -> DataFrame:
    """Explorer chart data: last five years, filled values and 12-step percent change."""
    return A.explorer_view(_obs(spark, tables_dir), series_ids, years, as_of)


def find_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of missing periods inside each catalog series."""
    return G.find_series_gaps(_obs(spark, tables_dir), _cat(spark, tables_dir))


def indicator_correlation(spark: SparkSession, tables_dir: str, indicator: str = G.INDICATOR) -> DataFrame:
    """Correlation of every catalog series with one indicator, month by month."""
    return G.indicator_correlation(_obs(spark, tables_dir), _cat(spark, tables_dir), indicator)


def recession_signal(spark: SparkSession, tables_dir: str, series_ids: list[str] | None = None) -> DataFrame:
    """Months in which a monthly rate has risen half a point above its low of the past year."""
    return G.recession_signal(_obs(spark, tables_dir), _cat(spark, tables_dir), series_ids)


def find_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sudden spikes anywhere in the history of a series."""
    return G.find_outliers(_obs(spark, tables_dir))


def forecast_series(spark: SparkSession, tables_dir: str, horizon: int = 12) -> DataFrame:
    """The next periods of every catalog series, with bounds."""
    return O.forecast_series(_obs(spark, tables_dir), _cat(spark, tables_dir), horizon)


def activity_index(spark: SparkSession, tables_dir: str, last_month: date = date(2026, 11, 1)) -> DataFrame:
    """Five years of one monthly index that follows what all catalog series have in common."""
    return O.activity_index(_obs(spark, tables_dir), _cat(spark, tables_dir), last_month)


def real_time_panel(spark: SparkSession, tables_dir: str, moments: list[datetime] | None = None) -> DataFrame:
    """The newest known value of every catalog series at each moment, by default at the start of each month of a year."""
    moments = moments or [datetime(2026 + m // 12, m % 12 + 1, 1, tzinfo=timezone.utc) for m in range(1, 13)]
    return X.real_time_panel(_obs(spark, tables_dir), read_table(spark, tables_dir, "revisions"), _cat(spark, tables_dir), moments)
