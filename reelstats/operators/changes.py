"""Typed views of the change log, and capture of new events from two snapshots.

Log payloads are comma-joined: ``title,year`` for films, a genre title for genre
links, ``movie_id,score,epoch_seconds`` for ratings. Only the three targets
below, matched exactly, have an effect; rows with a null key or payload have
none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions.joins import bounded_broadcast
from reelstats.functions.ranking import with_global_rank
from reelstats.functions.text import epoch_to_timestamp, lenient_integer


def _events(changes: DataFrame, target: str) -> DataFrame:
    return changes.where(
        (F.col("target") == target) & F.col("key_value").isNotNull() & F.col("payload").isNotNull()
    )


def movie_changes(changes: DataFrame) -> DataFrame:
    """Film events typed into (id, movie_id, title, year).

    The title is the payload up to its last comma (kept exactly); the year is
    the rest read as an integer with surrounding spaces ignored, else null.
    """
    payload = F.col("payload")
    tail = F.substring_index(payload, ",", -1)
    has_comma = F.instr(payload, ",") > 0
    title = F.when(
        has_comma, F.expr("substring(payload, 1, length(payload) - length(substring_index(payload, ',', -1)) - 1)")
    ).otherwise(payload)
    return _events(changes, schemas.TARGET_MOVIES).select(
        "id",
        F.col("key_value").alias("movie_id"),
        title.alias("title"),
        F.when(has_comma, lenient_integer(tail, "int")).alias("year"),
    )


def rating_changes(changes: DataFrame, *kept: str) -> DataFrame:
    """Rating events typed into (id, rating_id, movie_id, rating_value, rated_at).

    ``kept`` names further columns of the log to carry along.
    """
    parts = F.split(F.col("payload"), ",", -1)
    return _events(changes, schemas.TARGET_RATINGS).select(
        "id",
        F.col("key_value").alias("rating_id"),
        lenient_integer(F.get(parts, 0), "bigint").alias("movie_id"),
        lenient_integer(F.get(parts, 1), "int").alias("rating_value"),
        epoch_to_timestamp(lenient_integer(F.get(parts, 2), "bigint")).alias("rated_at"),
        *kept,
    )


def genre_changes(changes: DataFrame) -> DataFrame:
    """Per film, all genre payloads of the log sorted by code point, repeats kept.

    Payloads are first counted per (film, genre) so the shuffle carries one row
    per distinct pair; the list is rebuilt from those counts.
    """
    counted = (
        _events(changes, schemas.TARGET_GENRE)
        .groupBy(F.col("key_value").alias("movie_id"), F.col("payload").alias("genre"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.groupBy("movie_id").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("genre", "n"))),
                lambda s: F.array_repeat(s["genre"], s["n"].cast("int")),
            )
        ).alias("genres")
    )


def genre_additions(changes: DataFrame) -> DataFrame:
    """Per film, the distinct genre payloads of the log (sorted)."""
    pairs = _events(changes, schemas.TARGET_GENRE).select(
        F.col("key_value").alias("movie_id"), F.col("payload").alias("genre")
    ).distinct()
    return pairs.groupBy("movie_id").agg(F.array_sort(F.collect_list("genre")).alias("genres"))


# Event numbering order of targets in a captured diff.
_TARGET_ORDER = {schemas.TARGET_MOVIES: 0, schemas.TARGET_GENRE: 1, schemas.TARGET_RATINGS: 2}


def _piece(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def capture_changes(before: dict[str, DataFrame], after: dict[str, DataFrame],
                    last_id: int) -> DataFrame:
    """Events for every film, genre link and rating present only in ``after``.

    Films and ratings are compared by id, links as sets of distinct pairs. Ids
    run from ``last_id + 1`` without gaps, ordered by target (films, genre
    links, ratings), key and payload.
    """
    films = after["src_movies"].join(before["src_movies"].select("id"), "id", "left_anti").select(
        F.lit(schemas.TARGET_MOVIES).alias("target"),
        F.col("id").alias("key_value"),
        F.concat(_piece(F.col("title")), F.lit(","), _piece(F.col("year"))).alias("payload"),
    )
    genre_titles = bounded_broadcast(
        after["src_genres"].select(F.col("id").alias("genre_id"), F.col("title").alias("_g")),
        100_000,
    )
    new_links = after["src_movie_genre"].select("movie_id", "genre_id").subtract(
        before["src_movie_genre"].select("movie_id", "genre_id")
    )
    links = new_links.join(genre_titles, "genre_id", "left").select(
        F.lit(schemas.TARGET_GENRE).alias("target"),
        F.col("movie_id").alias("key_value"),
        _piece(F.col("_g")).alias("payload"),
    )
    ratings = after["src_movie_ratings"].join(
        before["src_movie_ratings"].select("id"), "id", "left_anti"
    ).select(
        F.lit(schemas.TARGET_RATINGS).alias("target"),
        F.col("id").alias("key_value"),
        F.concat_ws(",", _piece(F.col("movie_id")), _piece(F.col("rating_id")),
                    _piece(F.col("timestamp"))).alias("payload"),
    )
    events = reduce(DataFrame.unionByName, [films, links, ratings])
    order_key = F.create_map(*[x for k, v in _TARGET_ORDER.items() for x in (F.lit(k), F.lit(v))])
    events = events.withColumn("_t", order_key[F.col("target")])
    ranked = with_global_rank(events, [F.col("_t"), F.col("key_value"), F.col("payload")], "_rank")
    return ranked.select(
        (F.lit(last_id) + F.col("_rank")).cast("bigint").alias("id"),
        "target",
        F.lit("I").alias("operation"),
        "key_value",
        "payload",
    )


# Equivalent SQL (DuckDB) for the typed views of the change log.

def _lenient_int(expr: str, sql_type: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '-?[0-9]+') "
            f"THEN TRY_CAST(trim({expr}) AS {sql_type}) END")


MOVIE_CHANGES_SQL = f"""
SELECT id, key_value AS movie_id,
       CASE WHEN strpos(payload, ',') > 0
            THEN substr(payload, 1, length(payload) - length(string_split(payload, ',')[-1]) - 1)
            ELSE payload END AS title,
       CASE WHEN strpos(payload, ',') > 0
            THEN {_lenient_int("string_split(payload, ',')[-1]", 'INTEGER')} END AS year
FROM changes
WHERE target = 'MOVIES' AND key_value IS NOT NULL AND payload IS NOT NULL
"""

RATING_CHANGES_SQL = f"""
SELECT id, key_value AS rating_id,
       {_lenient_int("string_split(payload, ',')[1]", 'BIGINT')} AS movie_id,
       {_lenient_int("string_split(payload, ',')[2]", 'INTEGER')} AS rating_value,
       to_timestamp({_lenient_int("string_split(payload, ',')[3]", 'BIGINT')}) AS rated_at
FROM changes
WHERE target = 'MOVIE_RATINGS' AND key_value IS NOT NULL AND payload IS NOT NULL
"""

GENRE_CHANGES_SQL = """
SELECT key_value AS movie_id, list_sort(list(payload), 'ASC', 'NULLS LAST') AS genres
FROM changes
WHERE target = 'MOVIE_GENRE' AND key_value IS NOT NULL AND payload IS NOT NULL
GROUP BY key_value
"""
