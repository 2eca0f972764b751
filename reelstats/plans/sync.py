"""Bring a store in line with its source database, corrections and deletions included.

The change log reports inserts only. Here the source is exported anew and compared with
the stored tables by key; rows that differ are added, replaced or removed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators.extract import settle_movies, settle_ratings
from reelstats.operators.facts import year_totals_change
from reelstats.operators.merge import VERSION, with_versions
from reelstats.plans.bulk import export_snapshot
from reelstats.plans.refresh import update_insights
from reelstats.sources.export_file import parse_export_lines
from reelstats.sources.store import Folders, SnapshotStore
from reelstats.sources.tables import DECLARED

_TABLES = {"movies": ("movie_id", schemas.MOVIE_COLUMNS), "ratings": ("rating_id", schemas.RATING_COLUMNS)}


def row_changes(stored: DataFrame, wanted: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows that must change for ``stored`` to equal ``wanted``.

    Columns: the key, ``change`` (``added``, ``replaced`` or ``removed``), the row as it is
    (``old``) and as it should be (``new``), and the stored row's ``change_id``.
    """
    old = with_versions(stored).select(key, F.struct(*columns).alias("old"), VERSION)
    both = old.join(wanted.select(key, F.struct(*columns).alias("new")), key, "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("replaced")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).withColumn("change", change)


def sync_source(store: SnapshotStore, src: dict[str, DataFrame], work: str) -> DataFrame:
    """Make the stored tables what a first load of the source would store.

    Tables and insights are published in one commit; rows that the export format
    refuses are set aside below ``work``. Returns one row for every stored row that
    had to change: table_name, row_key, change. A second run changes nothing.
    """
    spark = store.spark
    lines_dir, _ = export_snapshot(src, f"{work.rstrip('/')}/sync-{uuid.uuid4().hex}", "gzip")
    rows, _ = parse_export_lines(spark.read.schema(schemas.LINES).text(lines_dir))
    wanted = {"movies": settle_movies(rows), "ratings": settle_ratings(rows)}
    found: dict[str, DataFrame] = {}

    def bring_in_line(base: dict) -> tuple[dict[str, Folders], dict] | None:
        written: dict[str, Folders] = {}
        for name, (key, columns) in _TABLES.items():
            stored = store.read(name, base)
            stored = spark.createDataFrame([], DECLARED[name]) if stored is None else stored
            # Kept as a table: the store looks different once this job is done.
            folder = store.write_table(f"{name}_edits", row_changes(stored, wanted[name], key, columns))
            found[name] = edits = store.open(folder)
            if edits.isEmpty():
                continue
            ranges = store.touched_ranges(name, edits, key, base)
            old = store.read(name, base, ranges)
            new = edits.where("new is not null").select("new.*", VERSION)
            if old is not None:
                new = with_versions(old).join(edits.select(key), key, "left_anti").unionByName(new)
            written[name] = store.write_ranges(name, new, key, base, ranges)
        if not written:
            return None
        edits = found["ratings"]
        change = year_totals_change(
            edits.where("old is not null").select("old.*"), edits.where("new is not null").select("new.*")
        )
        insights, marks = update_insights(store, base, written, found["movies"], change)
        return written | insights, marks

    store.update(bring_in_line)
    return reduce(DataFrame.unionByName, [
        found[name].select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), "change")
        for name, (key, _) in _TABLES.items()
    ])
