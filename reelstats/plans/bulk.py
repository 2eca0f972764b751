"""Batch jobs: export the source, bulk-load an export, refresh the insights.

Every job that changes stored state publishes base tables and insights in one
commit of a :class:`reelstats.sources.store.SnapshotStore`, so readers see
either the state before the job or the complete state after it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators.denormalize import denormalize
from reelstats.operators.extract import settle_movies, settle_ratings
from reelstats.operators.facts import year_totals_change
from reelstats.operators.insights import INSIGHT_NAMES
from reelstats.operators.merge import keep_versions, upsert, with_versions
from reelstats.plans.refresh import update_insights, write_insights
from reelstats.sources.export_file import parse_export_lines, write_export
from reelstats.sources.store import Folders, SnapshotStore


def export_snapshot(src: dict[str, DataFrame], out_dir: str,
                    compression: str = "none") -> tuple[str, str]:
    """Write the export of the source tables as a headerless text folder.

    Rows the format cannot carry are set aside. An export that only the same job reads
    is better compressed (``gzip``): its lines repeat their film's fields. Returns
    ``(lines_folder, refused_folder)`` below ``out_dir``.
    """
    return write_export(denormalize(src), f"{out_dir.rstrip('/')}/export", compression)


def read_written_lines(spark, lines_dir: str) -> DataFrame:
    """Lines of a written export folder with the ``rating_id`` they carry."""
    lines = spark.read.schema(schemas.LINES).text(lines_dir)
    return lines.select(
        F.split(F.col("value"), r"\|", -1).getItem(4).cast("bigint").alias("rating_id"), "value"
    )


def refresh_insights(store: SnapshotStore, more_than: int = 5) -> int:
    """Recompute all six insights from the current stored tables and publish them.

    Each insight is replaced whole, so vanished groups disappear.
    """
    return store.update(lambda base: write_insights(store, base["tables"], more_than))


def insight_row_counts(store: SnapshotStore) -> DataFrame:
    """One row per stored insight with its row count, read from the store."""
    from functools import reduce

    parts = [
        store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("insight"), "rows"
        )
        for name in INSIGHT_NAMES
    ]
    return reduce(DataFrame.unionByName, parts)


def bulk_ingest(store: SnapshotStore, lines: DataFrame, more_than: int = 5) -> int:
    """Load export lines into the stored tables and refresh the insights.

    Lines are parsed against the declared format; rejects are quarantined
    verbatim. One row per rating id (and per film) is kept, the greatest when
    lines disagree, and upserted into the stored tables. Tables, insights and
    quarantine are published in one commit. Loading the same lines again
    changes nothing. Should another writer commit meanwhile, the load is redone
    on what it left. Returns the commit sequence.
    """
    return store.update(lambda base: _load(store, base, lines, more_than))


def _load(store: SnapshotStore, base: dict, lines: DataFrame,
          more_than: int) -> tuple[dict[str, Folders], dict]:
    """Write everything a bulk load changes in the store as ``base`` has it."""
    rows, rejects = parse_export_lines(lines)
    # Only the settled rows are kept for reuse; rejected lines are found in a pass of their own.
    settled = {
        "movies": with_versions(settle_movies(rows)).persist(StorageLevel.MEMORY_AND_DISK),
        "ratings": with_versions(settle_ratings(rows)).persist(StorageLevel.MEMORY_AND_DISK),
    }
    keys = {"movies": "movie_id", "ratings": "rating_id"}

    def merge(name: str) -> tuple[Folders, DataFrame]:
        """Write one merged table; also returns the stored rows that the load replaced."""
        updates, key = settled[name], keys[name]
        ranges = store.touched_ranges(name, updates, key, base)
        stored = store.read(name, manifest=base, ranges=ranges)
        stored = updates.limit(0) if stored is None else with_versions(stored)
        merged = upsert(stored, keep_versions(updates, stored, key), key)
        return store.write_ranges(name, merged, key, base, ranges), stored.join(
            updates.select(key), key, "left_semi"
        )

    change = None
    try:
        # Three independent passes over the lines: submit them together.
        with ThreadPoolExecutor(max_workers=3) as pool:
            rejected = pool.submit(store.write_table, "export_rejects", rejects)
            movies, ratings = pool.map(merge, settled)
        written: dict[str, Folders] = {"movies": movies[0], "ratings": ratings[0]}
        change = year_totals_change(ratings[1], settled["ratings"]).persist(StorageLevel.MEMORY_AND_DISK)
        insights, marks = update_insights(store, base, written, settled["movies"], change, more_than)
        return written | insights | {"export_rejects": rejected.result()}, marks
    finally:
        for df in [*settled.values(), change]:
            if df is not None:
                df.unpersist()


def new_store(spark, root: str, movies_path: str | None = None,
              ratings_path: str | None = None) -> SnapshotStore:
    """Open a store at ``root``; optionally publish existing table folders as its start."""
    store = SnapshotStore(spark, root)
    start = {}
    if movies_path:
        start["movies"] = movies_path
    if ratings_path:
        start["ratings"] = ratings_path
    if start and store.latest() is None:
        store.commit(start, {"origin": uuid.uuid4().hex})
    return store


# Equivalent SQL (DuckDB) for the batch jobs' results.

def _bulk_ratings_sql() -> str:
    from reelstats.sources.export_file import PARSED_EXPORT_CTE

    return f"""
WITH {PARSED_EXPORT_CTE},
settled AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY rating_id
            ORDER BY movie_id DESC NULLS LAST, rating_value DESC NULLS LAST,
                     feeling DESC NULLS LAST, rated_at DESC NULLS LAST) AS _rn
        FROM parsed_export)
    WHERE _rn = 1
)
SELECT rating_id, movie_id, rating_value, feeling, rated_at FROM ratings
WHERE rating_id NOT IN (SELECT rating_id FROM settled)
UNION ALL
SELECT rating_id, movie_id, rating_value, feeling, rated_at FROM settled
"""


BULK_INGEST_SQL = _bulk_ratings_sql()


def _load_from_source_sql() -> str:
    from reelstats.sources.export_file import _refused_sql

    return _refused_sql() + """
SELECT DISTINCT movie_id, nullif(title, '') AS title, year, genres FROM flagged WHERE NOT refused
"""


LOAD_FROM_SOURCE_SQL = _load_from_source_sql()


def _refresh_insights_sql() -> str:
    from reelstats.operators import insights as i

    parts = [
        f"SELECT '{name}' AS insight, (SELECT count(*) FROM ({sql}))::BIGINT AS rows"
        for name, sql in [
            ("best_movies", i.BEST_MOVIES_SQL), ("best_genres", i.BEST_GENRES_SQL),
            ("movies_by_year", i.MOVIES_BY_YEAR_SQL), ("movies_by_decade", i.MOVIES_BY_DECADE_SQL),
            ("average_by_year", i.AVERAGE_BY_YEAR_SQL), ("movies_by_genre", i.MOVIES_BY_GENRE_SQL),
        ]
    ]
    return "\nUNION ALL\n".join(parts)


REFRESH_INSIGHTS_SQL = _refresh_insights_sql()
