"""Flatten the relational source into one row per rating, and profile the source.

The genre list is built per film *before* any join with the rating rows, so the
rating side never fans out by genre and the film side stays one row per key.
The two fixed lookups (genres and the score scale) are broadcast only after a
row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.joins import bounded_broadcast
from reelstats.functions.text import epoch_to_timestamp

# Lookups at most this many rows are shipped to every task.
LOOKUP_ROWS = 100_000


def film_genres(src_movie_genre: DataFrame, src_genres: DataFrame) -> DataFrame:
    """Per film: its distinct non-null genre titles, sorted by code point.

    Links to unknown genre ids or to genres with a null title add nothing;
    repeated links count once. Films with no usable link are absent.
    """
    genres = bounded_broadcast(
        src_genres.where(F.col("title").isNotNull()).select(
            F.col("id").alias("genre_id"), F.col("title").alias("genre")
        ),
        LOOKUP_ROWS,
    )
    pairs = src_movie_genre.join(genres, "genre_id", "inner").select("movie_id", "genre").distinct()
    return pairs.groupBy("movie_id").agg(F.array_sort(F.collect_list("genre")).alias("genres"))


def denormalize(src: dict[str, DataFrame]) -> DataFrame:
    """One flat row per source rating of a known film with a known score.

    Films without genres carry ``['']``. ``rating_id`` is the rating row id and
    ``rating_value`` the score.
    """
    films = src["src_movies"].select(F.col("id").alias("movie_id"), "title", "year").join(
        film_genres(src["src_movie_genre"], src["src_genres"]), "movie_id", "left"
    ).withColumn("genres", F.coalesce("genres", F.array(F.lit(""))))
    scale = bounded_broadcast(
        src["src_scale"].select(F.col("id").alias("rating_value"), "feeling"), LOOKUP_ROWS
    )
    ratings = src["src_movie_ratings"].select(
        "movie_id",
        F.col("id").alias("rating_id"),
        F.col("rating_id").alias("rating_value"),
        epoch_to_timestamp(F.col("timestamp")).alias("rated_at"),
    )
    return (
        ratings.join(scale, "rating_value", "inner")
        .join(films, "movie_id", "inner")
        .select("movie_id", "title", "year", "genres", "rating_id", "rating_value",
                "feeling", "rated_at")
    )


def denormalize_dropped(src: dict[str, DataFrame]) -> DataFrame:
    """Source ratings the flat rows leave out, with ``reason``.

    'unknown film' when the film id is not a source film, otherwise
    'unknown score' when the score is null or not on the scale.
    """
    films = src["src_movies"].select(F.col("id").alias("movie_id"), F.lit(True).alias("_film"))
    scale = bounded_broadcast(
        src["src_scale"].select(F.col("id").alias("rating_id"), F.lit(True).alias("_score")),
        LOOKUP_ROWS,
    )
    flagged = (
        src["src_movie_ratings"]
        .join(scale, "rating_id", "left")
        .join(films, "movie_id", "left")
    )
    reason = (
        F.when(F.col("_film").isNull(), F.lit("unknown film"))
        .when(F.col("_score").isNull(), F.lit("unknown score"))
    )
    return flagged.select("id", "movie_id", "rating_id", "timestamp", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _measures(row: DataFrame, names: list[str]) -> DataFrame:
    return row.select(*[F.col(c).cast("bigint").alias(c) for c in names]).unpivot(
        [], names, "measure", "value"
    )


def source_profile(src: dict[str, DataFrame]) -> DataFrame:
    """Counts that explain what the export keeps and drops, one row per measure.

    Three single-row aggregates (films, ratings, links), each reshaped to
    (measure, value) rows; ratings are pre-aggregated per film first.
    """
    movies = src["src_movies"].select(F.col("id").alias("movie_id"), F.lit(True).alias("_known"))
    links = src["src_movie_genre"]
    per_film = src["src_movie_ratings"].groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    with_genre = film_genres(links, src["src_genres"]).select(
        "movie_id", F.lit(True).alias("_genre")
    )
    films = (
        movies.join(per_film, "movie_id", "left")
        .join(with_genre, "movie_id", "left")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.count_if(F.col("n").isNull()).alias("unrated_films"),
            F.count_if((F.col("n") > 0) & F.col("_genre").isNull()).alias(
                "rated_films_without_genre"
            ),
            F.count_if(F.col("n") == 5).alias("films_with_5_ratings"),
            F.count_if(F.col("n") == 6).alias("films_with_6_ratings"),
        )
    )
    ratings = per_film.join(movies, "movie_id", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0)).alias(
            "orphan_ratings"
        ),
    )
    link_counts = (
        links.groupBy("movie_id", "genre_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("genre_links"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_genre_links"),
        )
    )
    return (
        _measures(films, ["films", "unrated_films", "rated_films_without_genre",
                          "films_with_5_ratings", "films_with_6_ratings"])
        .unionByName(_measures(ratings, ["ratings", "orphan_ratings"]))
        .unionByName(_measures(link_counts, ["genre_links", "duplicate_genre_links"]))
    )


# Equivalent SQL (DuckDB, tables as views under their names) for the flattening
# and profiling above; the tests compare the DataFrame results with it.

FILM_GENRES_CTE = """
film_genres AS (
    SELECT l.movie_id, list_sort(list(DISTINCT g.title), 'ASC', 'NULLS LAST') AS genres
    FROM src_movie_genre l JOIN src_genres g ON g.id = l.genre_id
    WHERE g.title IS NOT NULL
    GROUP BY l.movie_id
)"""

DENORMALIZE_SQL = f"""
WITH {FILM_GENRES_CTE}
SELECT m.id AS movie_id, m.title, m.year, coalesce(fg.genres, ['']) AS genres,
       r.id AS rating_id, r.rating_id AS rating_value, s.feeling,
       to_timestamp(r.timestamp) AS rated_at
FROM src_movie_ratings r
JOIN src_movies m ON m.id = r.movie_id
JOIN src_scale s ON s.id = r.rating_id
LEFT JOIN film_genres fg ON fg.movie_id = m.id
"""

DENORMALIZE_DROPPED_SQL = """
SELECT r.id, r.movie_id, r.rating_id, r.timestamp,
       CASE WHEN m.id IS NULL THEN 'unknown film' ELSE 'unknown score' END AS reason
FROM src_movie_ratings r
LEFT JOIN src_movies m ON m.id = r.movie_id
LEFT JOIN src_scale s ON s.id = r.rating_id
WHERE m.id IS NULL OR s.id IS NULL
"""

SOURCE_PROFILE_SQL = f"""
WITH {FILM_GENRES_CTE},
per_film AS (SELECT movie_id, count(*) AS n FROM src_movie_ratings GROUP BY movie_id),
films AS (
    SELECT m.id, p.n, fg.movie_id IS NOT NULL AS has_genre
    FROM src_movies m LEFT JOIN per_film p ON p.movie_id = m.id
    LEFT JOIN film_genres fg ON fg.movie_id = m.id
)
SELECT 'films' AS measure, (SELECT count(*) FROM src_movies)::BIGINT AS value
UNION ALL SELECT 'genre_links', (SELECT count(*) FROM src_movie_genre)::BIGINT
UNION ALL SELECT 'ratings', (SELECT count(*) FROM src_movie_ratings)::BIGINT
UNION ALL SELECT 'unrated_films', (SELECT count(*) FROM films WHERE n IS NULL)::BIGINT
UNION ALL SELECT 'orphan_ratings', (
    SELECT count(*) FROM src_movie_ratings r
    WHERE r.movie_id IS NULL OR r.movie_id NOT IN (SELECT id FROM src_movies))::BIGINT
UNION ALL SELECT 'rated_films_without_genre',
    (SELECT count(*) FROM films WHERE n > 0 AND NOT has_genre)::BIGINT
UNION ALL SELECT 'duplicate_genre_links', (
    (SELECT count(*) FROM src_movie_genre)
    - (SELECT count(*) FROM (SELECT DISTINCT movie_id, genre_id FROM src_movie_genre)))::BIGINT
UNION ALL SELECT 'films_with_5_ratings', (SELECT count(*) FROM films WHERE n = 5)::BIGINT
UNION ALL SELECT 'films_with_6_ratings', (SELECT count(*) FROM films WHERE n = 6)::BIGINT
"""
