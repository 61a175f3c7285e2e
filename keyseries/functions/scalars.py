"""Scalar column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Rejects thousands separators, NaN, Infinity and the
# Java type suffixes ('1d', '1f') that a bare cast would accept.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Census placeholders that mean "no value".
CENSUS_MISSING_TOKENS = ["-", "(X)", "(NA)", "(S)", ""]

# Days a series may go without a new observation, by the first letter of its frequency.
FRESHNESS_DAYS = {"d": 10, "w": 28, "m": 90, "q": 200, "a": 550}
FRESHNESS_DEFAULT_DAYS = 180

# Phrases that mark a provider's daily quota error; both must appear.
QUOTA_PHRASES = ("request could not be serviced", "daily threshold")

KNOWN_SOURCES = ["FRED", "BLS", "CENSUS", "TREASURY"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Trim all leading and trailing whitespace (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def plain_number(c) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast("double"))


def clean_census_number(c) -> Column:
    """Census value text: trimmed, placeholders and non-numbers become NULL."""
    t = strip_text(c)
    return F.when(~t.isin(CENSUS_MISSING_TOKENS), plain_number(t))


def period_to_date(year, period) -> Column:
    """Provider period codes to a date: M01-M12 month start, Q01-Q04 quarter start, A01 1 January.

    Anything else (M13, X99, a bad year) gives NULL.
    """
    y = F.when(_col(year).rlike(r"^[0-9]{4}$"), _col(year).cast("int"))
    p = _col(period)
    kind = F.substring(p, 1, 1)
    num = F.when(p.rlike(r"^[MQA][0-9]{2}$"), F.substring(p, 2, 2).cast("int"))
    month = (
        F.when((kind == "M") & num.between(1, 12), num)
        .when((kind == "Q") & num.between(1, 4), (num - 1) * 3 + 1)
        .when((kind == "A") & (num == 1), F.lit(1))
    )
    return F.when(y.isNotNull() & month.isNotNull(), F.make_date(y, month, F.lit(1)))


def freshness_threshold(frequency) -> Column:
    """Allowed age in days by the first letter of the trimmed, lower-cased frequency."""
    first = F.substring(F.lower(strip_text(frequency)), 1, 1)
    expr = None
    for letter, days in FRESHNESS_DAYS.items():
        expr = (F.when(first == letter, F.lit(days)) if expr is None else expr.when(first == letter, F.lit(days)))
    return expr.otherwise(F.lit(FRESHNESS_DEFAULT_DAYS)).cast("int")


def is_quota_error(message) -> Column:
    """True when the lower-cased message holds both quota phrases."""
    low = F.lower(_col(message))
    return F.coalesce(low.contains(QUOTA_PHRASES[0]) & low.contains(QUOTA_PHRASES[1]), F.lit(False))


def default_category(tier) -> Column:
    """Category of a series by tier: 1 core, 2 extended, otherwise tier_N."""
    t = _col(tier)
    return F.when(t == 1, F.lit("core")).when(t == 2, F.lit("extended")).otherwise(F.concat(F.lit("tier_"), t.cast("string")))


def source_name(source) -> Column:
    """Provider name: trimmed and upper-cased; NULL or empty means FRED."""
    s = F.upper(strip_text(source))
    return F.when(s.isNull() | (s == ""), F.lit("FRED")).otherwise(s)


def month_key(date_text) -> Column:
    """Date text (yyyy-MM or yyyy-MM-dd) to the first day of its month, NULL when invalid."""
    t = strip_text(date_text)
    full = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    month = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
    return F.trunc(F.coalesce(full, month), "month")


def stable_id(*cols) -> Column:
    """A deterministic id from the given columns, safe to recompute on retries."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("␀")) for c in cols]
    return F.substring(F.sha2(F.concat_ws("␟", *parts), 256), 1, 32)
