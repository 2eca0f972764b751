"""Strict text-to-number parsing and small string helpers.

All helpers return Column expressions built from Spark built-ins, so they stay
inside whole-stage code generation and never round-trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer is an optional minus sign followed by ASCII digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"

# Largest epoch second that still fits a microsecond timestamp.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_integer(c, sql_type: str = "bigint") -> Column:
    """Parse strict integer text; anything else (spaces, signs, decimals) is null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(sql_type))


def lenient_integer(c, sql_type: str = "bigint") -> Column:
    """Like :func:`strict_integer` but surrounding spaces are ignored."""
    return strict_integer(F.trim(_col(c)), sql_type)


def empty_to_null(c) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def epoch_to_timestamp(seconds) -> Column:
    """Whole UTC epoch seconds to a timestamp; out-of-range values give null."""
    s = _col(seconds)
    return F.when(s.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def drop_trailing_cr(c) -> Column:
    """Remove one carriage return at the very end of a line."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def contains_any(c, chars: str) -> Column:
    """True when text ``c`` holds any of ``chars`` (null text gives false)."""
    pattern = "[" + "".join("\\" + ch if ch in "\\^]-[" else ch for ch in chars) + "]"
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))
