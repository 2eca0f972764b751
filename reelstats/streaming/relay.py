"""Relay the change log to the stream input as encoded messages.

Rows after a persisted cursor are taken in id order and cut into pages of at
most ``page_size`` rows; page ``p`` holds the rows ranked ``page_size*(p-1)+1``
to ``page_size*p`` since the log began. Ranks come from a distributed range
sort, so a round can publish many pages in one job. Each round writes its pages
into a staging folder beside the relay state, renames the finished folder into
the outbox under a name taken from its starting cursor, then stores the cursor
after each of its pages as a small table, and last appends a cursor record. The stream input therefore never sees a half-written round; a
round interrupted after writing or publishing is recognised on restart and
only its remaining steps run, so no row is sent twice or skipped.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.ranking import with_global_rank
from reelstats.sources.files import SharedFolder
from reelstats.sources.messages import encode_changes

PAGE_SIZE = 1000


class RelayState:
    """Cursor records, one small JSON file per round, in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.files = SharedFolder(spark, folder)

    def _names(self) -> list[str]:
        """Records by starting cursor, which their names spell with leading zeros."""
        return sorted(n for n in self.files.names() if n.startswith("round-") and n.endswith(".json"))

    def position(self) -> tuple[int, int]:
        """(cursor, rows sent so far), from the last record alone."""
        names = self._names()
        if not names:
            return 0, 0
        last = self.files.read_json(names[-1])
        return last["cursor"], last["rows"]

    def record(self, start_cursor: int, cursor: int, rows: int, folder: str, pages: str) -> None:
        self.files.write_json(
            f"round-{start_cursor:020d}.json",
            {"start_cursor": start_cursor, "cursor": cursor, "rows": rows, "folder": folder,
             "pages": pages},
        )

    def folders(self, kind: str = "folder") -> list[str]:
        """Every round's folder of messages, or of page cursors (``kind='pages'``)."""
        return [self.files.read_json(n)[kind] for n in self._names()]


def _paged_messages(pending: DataFrame, rows_sent: int, page_size: int,
                    max_pages: int | None) -> DataFrame:
    """Encoded messages of the pending rows with their page numbers.

    A row's page follows from its rank in the whole log (rows already sent plus
    its rank among the pending rows), so rows appended after a partly filled
    page continue that page.
    """
    ranked = with_global_rank(encode_changes(pending), [F.col("id")], "_rank")
    paged = ranked.withColumn(
        "page",
        (F.floor((F.lit(rows_sent) + F.col("_rank") - 1) / page_size) + 1).cast("int"),
    )
    if max_pages is not None:
        first_page = rows_sent // page_size + 1
        paged = paged.where(F.col("page") < first_page + max_pages)
    return paged.select("value", F.current_timestamp().alias("arrived_at"), "id", "page")


def _complete_staged(staging: SharedFolder, name: str) -> str | None:
    for entry in staging.names():
        if entry.startswith(f"{name}-") and staging.exists(f"{entry}/_SUCCESS"):
            return f"{staging.folder}/{entry}"
    return None


def relay_round(changes: DataFrame, outbox: str, state: RelayState,
                page_size: int = PAGE_SIZE, max_pages: int | None = None) -> int:
    """Publish the next pages after the cursor; returns the number of rows sent."""
    spark = changes.sparkSession
    cursor, rows_sent = state.position()
    name = f"from-{cursor:020d}"
    published = SharedFolder(spark, outbox)
    staging = SharedFolder(spark, f"{state.files.folder}/staging")
    target = f"{published.folder}/{name}"
    if not published.exists(f"{name}/_SUCCESS"):
        ready = _complete_staged(staging, name)
        if ready is None:
            pending = changes.where(F.col("id") > F.lit(cursor))
            messages = _paged_messages(pending, rows_sent, page_size, max_pages)
            if messages.isEmpty():
                return 0
            ready = f"{staging.folder}/{name}-{uuid.uuid4().hex[:12]}"
            messages.write.mode("errorifexists").parquet(ready)
        if not published.move_into(ready, name):
            raise RuntimeError(f"could not publish relay round {name}")
    pages = f"{state.files.folder}/pages/{name}-{uuid.uuid4().hex[:12]}"
    spark.read.parquet(target).groupBy("page").agg(
        F.max("id").alias("cursor"), F.count(F.lit(1)).alias("rows")
    ).write.mode("errorifexists").parquet(pages)
    sent = spark.read.parquet(pages).agg(
        F.max("cursor").alias("cursor"), F.sum("rows").alias("rows")
    ).first()
    if not sent["rows"]:
        return 0
    state.record(cursor, int(sent["cursor"]), rows_sent + int(sent["rows"]), target, pages)
    return int(sent["rows"])


def relay_changes(changes: DataFrame, outbox: str, state_dir: str, page_size: int = PAGE_SIZE,
                  max_pages: int | None = None, poll_seconds: float | None = None,
                  max_rounds: int | None = None) -> int:
    """Relay until the log is drained (or ``max_rounds``); returns rows sent.

    With ``poll_seconds`` the relay keeps polling for rows appended later,
    sleeping between empty rounds, until ``max_rounds`` rounds have run.
    """
    state = RelayState(changes.sparkSession, state_dir)
    sent = 0
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        n = relay_round(changes, outbox, state, page_size, max_pages)
        sent += n
        if n == 0:
            if poll_seconds is None:
                break
            time.sleep(poll_seconds)
    return sent


def read_relayed(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every message of a recorded round: ``id``, ``page``, ``value``, ``arrived_at``."""
    folders = RelayState(spark, state_dir).folders()
    if not folders:
        return spark.createDataFrame([], "id bigint, page int, value string, arrived_at timestamp")
    return spark.read.parquet(*folders).select("id", "page", "value", "arrived_at")


def read_page_cursors(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cursor after each page sent: ``page``, ``cursor`` (largest id) and ``rows``.

    A page that a later round went on filling has the cursor after its last row.
    """
    folders = RelayState(spark, state_dir).folders("pages")
    if not folders:
        return spark.createDataFrame([], "page int, cursor long, rows long")
    return spark.read.parquet(*folders).groupBy("page").agg(
        F.max("cursor").alias("cursor"), F.sum("rows").alias("rows")
    )


# Equivalent SQL (DuckDB): a fresh relay of the whole log in pages of 1000.

def _relay_sql() -> str:
    from reelstats.sources.messages import ENCODE_CHANGES_SQL

    return f"""
SELECT e.id, CAST((row_number() OVER (ORDER BY e.id) - 1) // 1000 + 1 AS INTEGER) AS page, e.value
FROM ({ENCODE_CHANGES_SQL}) e WHERE e.id > 0
"""


RELAY_CHANGES_SQL = _relay_sql()
