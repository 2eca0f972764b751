"""Fact rows and per-film rating statistics over the stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats import schemas


def rating_facts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each stored rating paired with its stored film.

    Orphan ratings drop out and unrated films add nothing. The join is on a
    key that one film may dominate; adaptive execution splits that partition.
    """
    return ratings.select("rating_id", "movie_id", "rating_value", "rated_at").join(
        movies.select("movie_id", "title", "year", "genres"), "movie_id", "inner"
    ).select("rating_id", "movie_id", "title", "year", "genres", "rating_value", "rated_at")


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per film: rows (null scores included), sum of scores (0 if none), mean score.

    Partial aggregation runs before the shuffle, so a film holding a large share
    of all ratings costs one pre-aggregated row per input partition.
    """
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.coalesce(F.sum("rating_value"), F.lit(0)).cast("bigint").alias("rating_sum"),
        F.avg("rating_value").alias("average"),
    )


def rating_stats_from(year_totals: DataFrame) -> DataFrame:
    """:func:`movie_rating_stats` from per-(film, rating year) totals."""
    scores = F.sum("num_scores")
    return year_totals.groupBy("movie_id").agg(
        F.sum("num_rows").alias("num_ratings"),
        F.sum("score_sum").alias("rating_sum"),
        F.when(scores > 0, F.sum("score_sum") / scores).alias("average"),
    )


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Stored ratings whose film is null or not stored."""
    return ratings.join(movies.select("movie_id"), "movie_id", "left_anti").select(
        *schemas.RATING_COLUMNS
    )


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Stored films without any stored rating.

    Rating film ids are reduced to distinct keys (map-side) before the anti join.
    """
    rated = ratings.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    return movies.join(rated, "movie_id", "left_anti").select(*schemas.MOVIE_COLUMNS)


def movie_year_totals(ratings: DataFrame) -> DataFrame:
    """Per (film, UTC rating year): rows, non-null scores and score sum.

    Orphan ratings are kept (they become facts once their film is stored).
    Partial aggregation runs map-side, so a hot film costs one row per input
    partition and year before the shuffle.
    """
    return ratings.groupBy("movie_id", F.year("rated_at").alias("rating_year")).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count("rating_value").alias("num_scores"),
        F.coalesce(F.sum("rating_value"), F.lit(0)).cast("bigint").alias("score_sum"),
    )


_YEAR_SUMS = ("num_rows", "num_scores", "score_sum")


def year_totals_change(removed: DataFrame, added: DataFrame) -> DataFrame:
    """What replacing the rating rows ``removed`` by ``added`` adds to the year totals.

    One row per film and year that they touch; what falls away counts as negative.
    """
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return movie_year_totals(rows).select(
            "movie_id", "rating_year", *[(F.col(c) * sign).alias(c) for c in _YEAR_SUMS]
        )

    both = signed(removed, -1).unionByName(signed(added, 1))
    return both.groupBy("movie_id", "rating_year").agg(*[F.sum(c).alias(c) for c in _YEAR_SUMS])


def sum_year_totals(parts: DataFrame) -> DataFrame:
    """Year totals put together from totals and changes; those left without rows disappear."""
    return (
        parts.groupBy("movie_id", "rating_year")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in _YEAR_SUMS])
        .where(F.col("num_rows") > 0)
    )


def changed_year_totals(parts: DataFrame, change: DataFrame | None) -> DataFrame:
    """Year totals without and with a change, from one pass over the parts they are the sum of.

    Columns: ``movie_id``, ``rating_year`` and the sums of each side, ``before`` and ``now``.
    """
    both = parts.withColumn("is_new", F.lit(False))
    if change is not None:
        both = both.unionByName(change.withColumn("is_new", F.lit(True)))

    def sums(of: Callable[[Column], Column]) -> Column:
        return F.struct(*[F.coalesce(F.sum(of(F.col(c))), F.lit(0)).cast("bigint").alias(c) for c in _YEAR_SUMS])

    return both.groupBy("movie_id", "rating_year").agg(
        sums(lambda c: F.when(~F.col("is_new"), c)).alias("before"), sums(lambda c: c).alias("now")
    )


def rated_movie_totals_from(movies: DataFrame, year_totals: DataFrame) -> DataFrame:
    """One row per stored film with at least one stored rating, from year totals.

    Columns: the film's ``movie_id, title, year, genres``; ``num_rows`` (null
    scores included), ``num_scores``, ``score_sum``; and ``by_year``, an array of
    ``(rating_year, num_rows, num_scores, score_sum)``. The join sees one row
    per film, so no key is skewed. Every stored insight is derived from this.
    """
    per_movie = year_totals.groupBy("movie_id").agg(
        F.sum("num_rows").alias("num_rows"),
        F.sum("num_scores").alias("num_scores"),
        F.sum("score_sum").alias("score_sum"),
        F.collect_list(
            F.struct("rating_year", "num_rows", "num_scores", "score_sum")
        ).alias("by_year"),
    )
    return movies.select("movie_id", "title", "year", "genres").join(
        per_movie, "movie_id", "inner"
    )


def rated_movie_totals(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """:func:`rated_movie_totals_from` over year totals of the given ratings."""
    return rated_movie_totals_from(movies, movie_year_totals(ratings))


# Equivalent SQL (DuckDB) over the stored tables.

RATING_FACTS_SQL = """
SELECT r.rating_id, r.movie_id, m.title, m.year, m.genres, r.rating_value, r.rated_at
FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
"""

MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*)::BIGINT AS num_ratings,
       coalesce(sum(rating_value), 0)::BIGINT AS rating_sum, avg(rating_value) AS average
FROM ratings GROUP BY movie_id
"""

ORPHAN_RATINGS_SQL = """
SELECT * FROM ratings r
WHERE r.movie_id IS NULL OR NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
"""

UNRATED_MOVIES_SQL = """
SELECT * FROM movies m WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
"""

MOVIE_YEAR_TOTALS_SQL = """
SELECT movie_id, year(make_timestamp(epoch_us(rated_at))) AS rating_year,
       count(*)::BIGINT AS num_rows, count(rating_value)::BIGINT AS num_scores,
       coalesce(sum(rating_value), 0)::BIGINT AS score_sum
FROM ratings GROUP BY 1, 2
"""
