"""The change log: an append-only table of captured inserts ordered by ``id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_changes_since(changes: DataFrame, cursor: int = 0, max_rows: int = 1000) -> DataFrame:
    """One page: rows with ``id > cursor``, the ``max_rows`` smallest ids, in id order.

    ``changes`` may come from any source (Parquet, a JDBC table, ...); the id
    filter is pushed to the scan and sort plus limit plans as a bounded top-k.
    The next cursor is the largest id returned.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    return changes.where(F.col("id") > F.lit(cursor)).orderBy("id").limit(max_rows)


def append_changes(events: DataFrame, log_dir: str) -> None:
    """Append events to a Parquet change-log folder."""
    events.write.mode("append").parquet(log_dir)


# Equivalent SQL (DuckDB): the first page from cursor 0.
READ_CHANGES_SINCE_SQL = "SELECT * FROM changes WHERE id > 0 ORDER BY id LIMIT 1000"
