"""Upserts of change events into the stored keyed tables.

Each merge reduces the batch to one event per key (the highest event id wins),
then rewrites only the touched keys: stored rows are split by an anti join and
a semi join against the batch's keys; adaptive execution broadcasts them when their
real size is small.

Stored tables may carry ``change_id``, the id of the last film or rating event
applied to the row (null for bulk-loaded rows). An event replaces a row only
when its id is higher, which makes a merge independent of batch boundaries,
repeated deliveries and arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions.arrays import union_genres
from reelstats.operators.changes import genre_additions, movie_changes, rating_changes

VERSION = "change_id"


def with_versions(table: DataFrame) -> DataFrame:
    """Add a null ``change_id`` to a table that has none."""
    if VERSION in table.columns:
        return table
    return table.withColumn(VERSION, F.lit(None).cast("bigint"))


def upsert(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Replace whole rows by ``key`` and add new keys (``updates`` one row per key)."""
    return stored.join(updates.select(key), key, "left_anti").unionByName(
        updates.select(*stored.columns)
    )


def keep_versions(updates: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Give bulk-loaded rows the ``change_id`` of the stored rows they replace.

    An event that was applied before the load is then still known, and a copy of
    it delivered later doesn't undo the load.
    """
    known = stored.where(F.col(VERSION).isNotNull()).select(key, VERSION)
    return updates.drop(VERSION).join(known, key, "left")


def _latest(events: DataFrame, key: str, cols: list[str]) -> DataFrame:
    return events.groupBy(key).agg(
        F.max(F.struct(F.col("id"), *[F.col(c) for c in cols])).alias("_e")
    ).select(key, F.col("_e.id").alias("_event_id"), *[F.col(f"_e.{c}").alias(c) for c in cols])


def _touched(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return stored.join(keys, key, "left_semi")


def batch_keys(keys: DataFrame, broadcast: bool | None) -> DataFrame:
    """The batch's keys, broadcast when known small; else Spark decides as it runs."""
    return F.broadcast(keys) if broadcast else keys


def merge_movies(movies: DataFrame, changes: DataFrame,
                 broadcast: bool | None = None) -> DataFrame:
    """Film events set title and year (null year included); genres stay as stored.

    A film not yet stored is added with null genres.
    """
    stored = with_versions(movies)
    events = _latest(movie_changes(changes), "movie_id", ["title", "year"])
    keys = batch_keys(events.select("movie_id"), broadcast)
    old = _touched(stored, keys, "movie_id").select(
        "movie_id", "genres", F.col("title").alias("_t"), F.col("year").alias("_y"),
        F.col(VERSION).alias("_v"),
    )
    wins = F.col("_v").isNull() | (F.col("_event_id") > F.col("_v"))
    updated = events.join(old, "movie_id", "left").select(
        "movie_id",
        F.when(wins, F.col("title")).otherwise(F.col("_t")).alias("title"),
        F.when(wins, F.col("year")).otherwise(F.col("_y")).alias("year"),
        "genres",
        F.when(wins, F.col("_event_id")).otherwise(F.col("_v")).alias(VERSION),
    )
    return stored.join(keys, "movie_id", "left_anti").unionByName(updated.select(*stored.columns))


def merge_genres(movies: DataFrame, changes: DataFrame,
                 broadcast: bool | None = None) -> DataFrame:
    """Genre events are unioned into each film's list, sorted by code point.

    A stored null list counts as empty; a film not yet stored is added with
    null title and year.
    """
    stored = with_versions(movies)
    additions = genre_additions(changes).withColumnRenamed("genres", "_new")
    keys = batch_keys(additions.select("movie_id"), broadcast)
    old = _touched(stored, keys, "movie_id")
    updated = union_genres(additions.join(old, "movie_id", "left"), "genres", "_new")
    return stored.join(keys, "movie_id", "left_anti").unionByName(updated.select(*stored.columns))


def rating_edits(ratings: DataFrame, changes: DataFrame,
                 broadcast: bool | None = None) -> DataFrame:
    """What rating events do to stored ratings, whole rows; ``feeling`` becomes null.

    One row per rating that they name: ``rating_id``, the stored row (``old``, null if
    there is none) and the row to store (``new``).
    """
    stored = with_versions(ratings)
    events = _latest(rating_changes(changes), "rating_id", ["movie_id", "rating_value", "rated_at"])
    keys = batch_keys(events.select("rating_id"), broadcast)
    old = _touched(stored, keys, "rating_id").select("rating_id", F.struct(*stored.columns).alias("old"))
    event = F.struct(*[
        {"feeling": F.lit(None).cast("string"), VERSION: F.col("_event_id")}.get(c, F.col(c)).alias(c)
        for c in stored.columns
    ])
    stays = F.col("_event_id") <= F.col(f"old.{VERSION}")
    return events.join(old, "rating_id", "left").select(
        "rating_id", "old", F.when(stays, F.col("old")).otherwise(event).alias("new")
    )


def merge_ratings(ratings: DataFrame, changes: DataFrame,
                  broadcast: bool | None = None) -> DataFrame:
    """Rating events insert or replace whole rows, as :func:`rating_edits` tells."""
    keys = rating_changes(changes).select("rating_id").distinct()
    return with_edits(ratings, keys, rating_edits(ratings, changes, broadcast), broadcast)


def with_edits(ratings: DataFrame, keys: DataFrame, edits: DataFrame,
               broadcast: bool | None = None) -> DataFrame:
    """Stored ratings after ``edits``, whose ratings ``keys`` lists."""
    stored = with_versions(ratings)
    kept = stored.join(batch_keys(keys, broadcast), "rating_id", "left_anti")
    return kept.unionByName(edits.select("new.*"))


def apply_changes(movies: DataFrame, ratings: DataFrame, changes: DataFrame,
                  broadcast: dict[str, bool] | None = None):
    """Apply one batch in the fixed order films, genres, ratings.

    ``broadcast`` maps a target to whether its keys are known to be small
    enough to broadcast; for others Spark decides as it runs. Returns
    ``(movies, ratings)``, both with ``change_id``.
    """
    known = broadcast or {}
    after_films = merge_movies(movies, changes, known.get(schemas.TARGET_MOVIES))
    after_genres = merge_genres(after_films, changes, known.get(schemas.TARGET_GENRE))
    return after_genres, merge_ratings(ratings, changes, known.get(schemas.TARGET_RATINGS))


# Equivalent SQL (DuckDB). Each builder takes the names of the stored-table and
# change relations so the steps can be chained the way a batch applies them.

def _latest_sql(events: str, key: str) -> str:
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY id DESC) AS _rn "
            f"FROM {events}) WHERE _rn = 1)")


def merge_movies_sql(movies: str, changes: str) -> str:
    from reelstats.operators.changes import MOVIE_CHANGES_SQL

    film_events = "(" + MOVIE_CHANGES_SQL.replace("FROM changes", f"FROM {changes}") + ")"
    latest = _latest_sql(film_events, "movie_id")
    return f"""
SELECT m.movie_id, m.title, m.year, m.genres FROM {movies} m
WHERE m.movie_id NOT IN (SELECT movie_id FROM {latest})
UNION ALL
SELECT l.movie_id, l.title, l.year, m.genres
FROM {latest} l LEFT JOIN {movies} m ON m.movie_id = l.movie_id
"""


def merge_genres_sql(movies: str, changes: str) -> str:
    additions = f"""(SELECT key_value AS movie_id, list(DISTINCT payload) AS new_genres FROM {changes}
        WHERE target = 'MOVIE_GENRE' AND key_value IS NOT NULL AND payload IS NOT NULL
        GROUP BY key_value)"""
    return f"""
SELECT m.movie_id, m.title, m.year, m.genres FROM {movies} m
WHERE m.movie_id NOT IN (SELECT movie_id FROM {additions})
UNION ALL
SELECT a.movie_id, m.title, m.year,
       list_sort(list_distinct(list_concat(coalesce(m.genres, []::VARCHAR[]), a.new_genres)),
                 'ASC', 'NULLS LAST') AS genres
FROM {additions} a LEFT JOIN {movies} m ON m.movie_id = a.movie_id
"""


def merge_ratings_sql(ratings: str, changes: str) -> str:
    from reelstats.operators.changes import RATING_CHANGES_SQL

    rating_events = "(" + RATING_CHANGES_SQL.replace("FROM changes", f"FROM {changes}") + ")"
    latest = _latest_sql(rating_events, "rating_id")
    return f"""
SELECT r.rating_id, r.movie_id, r.rating_value, r.feeling, r.rated_at FROM {ratings} r
WHERE r.rating_id NOT IN (SELECT rating_id FROM {latest})
UNION ALL
SELECT rating_id, movie_id, rating_value, NULL::VARCHAR AS feeling, rated_at FROM {latest}
"""


def apply_changes_sql(movies: str, ratings: str, changes: str, result: str = "movies") -> str:
    """Chained merges; ``result`` picks the returned table ('movies' or 'ratings')."""
    final = "after_genres" if result == "movies" else "after_ratings"
    return f"""
WITH after_films AS ({merge_movies_sql(movies, changes)}),
after_genres AS ({merge_genres_sql('after_films', changes)}),
after_ratings AS ({merge_ratings_sql(ratings, changes)})
SELECT * FROM {final}
"""


MERGE_MOVIES_SQL = merge_movies_sql("movies", "changes")
MERGE_GENRES_SQL = merge_genres_sql("movies", "changes")
MERGE_RATINGS_SQL = merge_ratings_sql("ratings", "changes")
APPLY_CHANGES_SQL = apply_changes_sql("movies", "ratings", "changes")
