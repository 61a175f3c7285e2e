"""Column expressions shared by the operators."""

from keyseries.functions.scalars import (
    clean_census_number,
    default_category,
    freshness_threshold,
    is_quota_error,
    month_key,
    period_to_date,
    plain_number,
    source_name,
    stable_id,
    strip_text,
)

__all__ = [
    "clean_census_number",
    "default_category",
    "freshness_threshold",
    "is_quota_error",
    "month_key",
    "period_to_date",
    "plain_number",
    "source_name",
    "stable_id",
    "strip_text",
]
