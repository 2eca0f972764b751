"""Distinct film and rating rows found in parsed export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_movies(export: DataFrame) -> DataFrame:
    """Distinct (movie_id, title, year, genres); arrays equal only element by element."""
    return export.select("movie_id", "title", "year", "genres").distinct()


def extract_ratings(export: DataFrame) -> DataFrame:
    """Distinct (rating_id, movie_id, rating_value, feeling, rated_at)."""
    return export.select("rating_id", "movie_id", "rating_value", "feeling", "rated_at").distinct()


def settle_movies(export: DataFrame) -> DataFrame:
    """One row per film: the greatest (title, year, genres), nulls lowest.

    ``max`` over a struct is an algebraic aggregate, so a film spread over many
    lines is reduced map-side before the shuffle.
    """
    return export.groupBy("movie_id").agg(
        F.max(F.struct("title", "year", "genres")).alias("_m")
    ).select("movie_id", "_m.title", "_m.year", "_m.genres")


def settle_ratings(export: DataFrame) -> DataFrame:
    """One row per rating id: the greatest (movie_id, rating_value, feeling, rated_at)."""
    return export.groupBy("rating_id").agg(
        F.max(F.struct("movie_id", "rating_value", "feeling", "rated_at")).alias("_r")
    ).select("rating_id", "_r.movie_id", "_r.rating_value", "_r.feeling", "_r.rated_at")


# Equivalent SQL (DuckDB) over the parsed export rows.

def _with_parsed(select: str) -> str:
    from reelstats.sources.export_file import PARSED_EXPORT_CTE

    return f"WITH {PARSED_EXPORT_CTE} {select}"


EXTRACT_MOVIES_SQL = _with_parsed(
    "SELECT DISTINCT movie_id, title, year, genres FROM parsed_export"
)
EXTRACT_RATINGS_SQL = _with_parsed(
    "SELECT DISTINCT rating_id, movie_id, rating_value, feeling, rated_at FROM parsed_export"
)
