"""Keep the stored insights in step with the stored films and ratings.

Beside the insights, the store holds what they are made of: rows and score sums per film
and rating year, and the sums of each genre, release year and rating year. All of
these add up. So a change takes what the films it touches gave to their groups before,
puts what they give now in its place, and leaves all other films unread. What ratings
change in the year totals is kept beside these until it is much. A mark tells which
versions of the tables the sums belong to; after a change by a job that
doesn't keep them, they are computed anew from the whole tables.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.facts import (
    changed_year_totals,
    movie_year_totals,
    rated_movie_totals_from,
    sum_year_totals,
)
from reelstats.operators.insights import film_averages, group_totals, grouped_insights, sum_groups
from reelstats.sources.store import EDITS_SHARE, Folders, SnapshotStore
from reelstats.sources.tables import DECLARED

TOTALS = "movie_year_totals"
#: What was added to the year totals since they were written.
CHANGES = "movie_year_changes"
GROUPS = "insight_groups"
BELONG_TO = "insights_belong_to"


def tables_version(tables: dict[str, Folders], parameter: int) -> str:
    """A short text that tells one state of films and ratings, and a report's parameter, from another."""
    state = [tables.get("movies"), tables.get("ratings"), parameter]
    return hashlib.sha256(json.dumps(state, sort_keys=True).encode("utf-8")).hexdigest()


def _stored(store: SnapshotStore, name: str, tables: dict[str, Folders],
            near: DataFrame | None = None) -> DataFrame:
    """A stored table, empty if there is none; with ``near``, only the films listed there."""
    manifest = {"tables": tables}
    ranges = None if near is None else store.touched_ranges(name, near, "movie_id", manifest)
    found = store.read(name, manifest, ranges)
    if found is None:
        found = store.spark.createDataFrame([], DECLARED[name])
    return found if near is None else found.join(near, "movie_id", "left_semi")


def _year_parts(store: SnapshotStore, tables: dict[str, Folders], near: DataFrame | None = None) -> DataFrame:
    """Stored year totals and the changes since, which together add up to the present ones."""
    totals, changes = _stored(store, TOTALS, tables, near), store.open(tables.get(CHANGES, {}), near=near)
    return totals if changes is None else totals.unionByName(changes)


def _add_to_totals(store: SnapshotStore, tables: dict[str, Folders], change: str) -> dict[str, Folders]:
    """Keep a change's folder beside the year totals or, once the changes are many, write the totals anew."""
    changes = tables.get(CHANGES, {})
    if store.size(changes) <= EDITS_SHARE * store.size(tables[TOTALS]):
        return {CHANGES: changes | {str(len(changes)): change}}
    merged = sum_year_totals(_year_parts(store, tables).unionByName(store.open(change)))
    return {TOTALS: store.write_all_ranges(TOTALS, merged, "movie_id"), CHANGES: {}}


def _write_groups(store: SnapshotStore, groups: DataFrame) -> dict[str, Folders]:
    """Store the groups' sums and the five insights that they give."""
    # As many rows as there are genres and years.
    path = store.write_table(GROUPS, groups.coalesce(1))
    insights = grouped_insights(store.open(path).coalesce(1))
    with ThreadPoolExecutor(max_workers=len(insights)) as pool:
        written = pool.map(store.write_table, insights, insights.values())
        return {GROUPS: path} | dict(zip(insights, written))


def write_insights(store: SnapshotStore, tables: dict[str, Folders],
                   more_than: int = 5) -> tuple[dict[str, Folders], dict[str, str]]:
    """Write all insights, and what they are made of, from whole stored tables.

    Returns (name -> unpublished folders, marks).
    """
    totals = store.write_all_ranges(TOTALS, movie_year_totals(_stored(store, "ratings", tables)), "movie_id")
    films = rated_movie_totals_from(_stored(store, "movies", tables), store.open(totals))
    films = films.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        best = store.write_all_ranges("best_movies", film_averages(films, more_than), "movie_id")
        written = {TOTALS: totals, CHANGES: {}, "best_movies": best} | _write_groups(store, group_totals(films))
    finally:
        films.unpersist()
    return written, {BELONG_TO: tables_version(tables, more_than)}


def update_insights(store: SnapshotStore, base: dict, written: dict[str, Folders], films: DataFrame,
                    change: DataFrame | None, more_than: int = 5) -> tuple[dict[str, Folders], dict[str, str]]:
    """Bring the insights from ``base`` up to the tables ``written`` since.

    ``films`` holds the ``movie_id`` of the films written anew, ``change`` what the new
    ratings add to the year totals and the replaced ones take away
    (:func:`reelstats.operators.facts.year_totals_change`). Returns as :func:`write_insights`.
    """
    before, now = base["tables"], base["tables"] | written
    if store.mark(BELONG_TO, base) != tables_version(before, more_than):
        return write_insights(store, now, more_than)
    if change is not None:
        # Read back from its folder, it no longer drags along the plans that it came from.
        folder = store.write_table(CHANGES, change)
        change = store.open(folder)
        films = films.select("movie_id").unionByName(change.select("movie_id"))
    films = films.select("movie_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    years = moved = None
    try:
        films.count()  # its size is then known to the joins below
        years = changed_year_totals(_year_parts(store, before, films), change).persist(StorageLevel.MEMORY_AND_DISK)

        def given(tables: dict[str, Folders], side: str, sign: int) -> DataFrame:
            totals = years.select("movie_id", "rating_year", f"{side}.*").where("num_rows > 0")
            rated = rated_movie_totals_from(_stored(store, "movies", tables, films), totals)
            return rated.withColumn("sign", F.lit(sign))

        moved = given(before, "before", -1).unionByName(given(now, "now", 1)).persist(StorageLevel.MEMORY_AND_DISK)
        groups = sum_groups(store.read(GROUPS, base).unionByName(group_totals(moved, F.col("sign"))))
        ranges = store.touched_ranges("best_movies", films, "movie_id", base)
        best, stored = film_averages(moved.where("sign > 0"), more_than), store.read("best_movies", base, ranges)
        if stored is not None:
            best = stored.join(films, "movie_id", "left_anti").unionByName(best)
        with ThreadPoolExecutor(max_workers=2) as pool:
            totals = pool.submit(_add_to_totals, store, before, folder) if change is not None else None
            ranked = pool.submit(store.write_ranges, "best_movies", best, "movie_id", base, ranges)
            result = _write_groups(store, groups)
            result["best_movies"] = ranked.result()
            if totals:
                result |= totals.result()
    finally:
        for df in (films, years, moved):
            if df is not None:
                df.unpersist()
    return result, {BELONG_TO: tables_version(now, more_than)}
