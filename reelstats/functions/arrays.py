"""Array helpers for genre lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _empty() -> Column:
    return F.array().cast("array<string>")


def union_sorted(left, right) -> Column:
    """Sorted distinct union of two string arrays, a null array counting as empty.

    Strings sort by code point (Spark compares UTF-8 bytes), nulls last.
    """
    l_ = F.col(left) if isinstance(left, str) else left
    r_ = F.col(right) if isinstance(right, str) else right
    return F.array_sort(F.array_union(F.coalesce(l_, _empty()), F.coalesce(r_, _empty())))


def union_genres(df: DataFrame, left: str, right: str, out: str = "genres") -> DataFrame:
    """Replace ``out`` with the sorted distinct union of columns ``left`` and ``right``."""
    return df.withColumn(out, union_sorted(left, right))
