"""On-demand answers straight from the base tables, and the stored/live audit.

Live answers differ from the stored insights on purpose: catalogue counts
include unrated films, the rating-year mean includes orphan ratings, and the
genre mean weights every rating row and pools unplaced ratings under a null
genre while dropping the '' genre.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.facts import movie_rating_stats, rating_stats_from
from reelstats.operators.insights import decade, top_n


def live_best_movies(movies: DataFrame, ratings: DataFrame, more_than: int = 5) -> DataFrame:
    """Films with more than ``more_than`` ratings, aggregated before the lookup.

    Ordered by average, title and year, all descending with nulls last.
    """
    return _best_movies(movies, movie_rating_stats(ratings), more_than)


def _best_movies(movies: DataFrame, stats: DataFrame, more_than: int) -> DataFrame:
    return (
        stats.where(F.col("num_ratings") > more_than).join(movies.select("movie_id", "title", "year", "genres"), "movie_id", "inner")
        .select("movie_id", "title", "year", "genres", "average")
        .orderBy(F.desc_nulls_last("average"), F.desc_nulls_last("title"), F.desc_nulls_last("year"))
    )


def live_best_genres(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Weighted mean per genre: total score sum over total rating rows.

    Films absent from ``movies`` or without genres fall under a null genre;
    the '' genre is dropped.
    """
    return _best_genres(movies, movie_rating_stats(ratings))


def _best_genres(movies: DataFrame, stats: DataFrame) -> DataFrame:
    placed = stats.join(movies.select("movie_id", "genres"), "movie_id", "left")
    return (
        placed.select(F.explode_outer("genres").alias("genre"), "num_ratings", "rating_sum")
        .where(~F.col("genre").eqNullSafe(""))
        .groupBy("genre")
        .agg((F.sum("rating_sum").cast("double") / F.sum("num_ratings")).alias("average"))
        .orderBy(F.desc_nulls_last("average"))
    )


def live_movies_by_year(movies: DataFrame) -> DataFrame:
    """Catalogue films per release year, largest first."""
    return movies.groupBy("year").agg(F.count(F.lit(1)).alias("movies")).orderBy(F.desc("movies"))


def live_movies_by_decade(movies: DataFrame) -> DataFrame:
    """Catalogue films per release decade, largest first."""
    return (
        movies.groupBy(decade(F.col("year")).alias("decade"))
        .agg(F.count(F.lit(1)).alias("movies"))
        .orderBy(F.desc("movies"))
    )


def live_average_by_year(ratings: DataFrame) -> DataFrame:
    """Mean score per UTC rating year over every rating, orphans included."""
    return ratings.groupBy(F.year("rated_at").alias("year")).agg(
        F.avg("rating_value").alias("average")
    )


def live_movies_by_genre(movies: DataFrame) -> DataFrame:
    """Catalogue films per genre element (counted once per element), largest first."""
    return (
        movies.select(F.explode("genres").alias("genre"))
        .groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))
        .orderBy(F.desc("movies"))
    )


def live_top_movies(movies: DataFrame, ratings: DataFrame, n: int | None = 10) -> DataFrame:
    """First ``n`` live best films; final tie-break ``movie_id`` ascending."""
    order = [
        F.desc_nulls_last("average"), F.desc_nulls_last("title"),
        F.desc_nulls_last("year"), F.asc("movie_id"),
    ]
    return top_n(live_best_movies(movies, ratings), order, n)


def live_top_genres(movies: DataFrame, ratings: DataFrame, n: int | None = 10) -> DataFrame:
    """First ``n`` live genres by average, then genre with the null genre last."""
    order = [F.desc_nulls_last("average"), F.asc_nulls_last("genre")]
    return top_n(live_best_genres(movies, ratings), order, n)


# (question, group column, value column) for every stored insight and its live twin.
AUDIT_PAIRS = (
    ("best_movies", "movie_id", "average"),
    ("best_genres", "genre", "average"),
    ("movies_by_year", "year", "movies"),
    ("movies_by_decade", "decade", "movies"),
    ("average_by_year", "year", "average"),
    ("movies_by_genre", "genre", "movies"),
)


def _differs(s: Column, l_: Column, rel_tol: float) -> Column:
    both = s.isNotNull() & l_.isNotNull()
    scale = F.greatest(F.abs(s), F.abs(l_))
    far = F.abs(s - l_) > F.lit(rel_tol) * scale
    return F.when(both, far).otherwise(s.isNull() != l_.isNull())


def _diff_one(question, key, value, stored: DataFrame, live: DataFrame, rel_tol) -> DataFrame:
    s = stored.select(F.col(key).alias("_k"), F.col(value).cast("double").alias("stored"),
                      F.lit(True).alias("_s"))
    l_ = live.select(F.col(key).alias("_lk"), F.col(value).cast("double").alias("live"),
                     F.lit(True).alias("_l"))
    joined = s.join(l_, s["_k"].eqNullSafe(l_["_lk"]), "full_outer")
    present_differs = (
        F.col("_s").isNull() | F.col("_l").isNull()
        | _differs(F.col("stored"), F.col("live"), rel_tol)
    )
    return joined.where(present_differs).select(
        F.lit(question).alias("question"),
        F.coalesce(F.col("_k"), F.col("_lk")).cast("string").alias("group_key"),
        "stored",
        "live",
    )


def stored_live_diff(stored: dict[str, DataFrame], live: dict[str, DataFrame],
                     rel_tol: float = 1e-9) -> DataFrame:
    """One row per question and group where a stored insight and its live twin differ.

    A group differs when it is absent on one side, null on one side only, or
    the values' relative difference exceeds ``rel_tol``.
    """
    parts = [
        _diff_one(q, k, v, stored[q], live[q], rel_tol) for q, k, v in AUDIT_PAIRS
    ]
    return reduce(DataFrame.unionByName, parts)


def live_insights(movies: DataFrame, year_totals: DataFrame, more_than: int = 5) -> dict[str, DataFrame]:
    """The live twins of the six stored insights, keyed by the stored name.

    All come from the per-(film, rating year) totals that the stored ones are made
    of, so both sides of an audit read the ratings once.
    """
    stats, scores = rating_stats_from(year_totals), F.sum("num_scores")
    by_year = year_totals.groupBy(F.col("rating_year").alias("year")).agg(
        F.when(scores > 0, F.sum("score_sum") / scores).alias("average")
    )
    return {
        "best_movies": _best_movies(movies, stats, more_than),
        "best_genres": _best_genres(movies, stats),
        "movies_by_year": live_movies_by_year(movies),
        "movies_by_decade": live_movies_by_decade(movies),
        "average_by_year": by_year,
        "movies_by_genre": live_movies_by_genre(movies),
    }


# Equivalent SQL (DuckDB) for the live answers.

_STATS = """stats AS (
    SELECT movie_id, count(*) AS num_ratings, coalesce(sum(rating_value), 0) AS rating_sum,
           avg(rating_value) AS average
    FROM ratings GROUP BY movie_id
)"""

LIVE_BEST_MOVIES_SQL = f"""
WITH {_STATS}
SELECT m.movie_id, m.title, m.year, m.genres, s.average
FROM stats s JOIN movies m ON m.movie_id = s.movie_id WHERE s.num_ratings > 5
"""

LIVE_BEST_GENRES_SQL = f"""
WITH {_STATS},
placed AS (
    SELECT CASE WHEN len(m.genres) > 0 THEN m.genres ELSE [NULL::VARCHAR] END AS genres,
           s.num_ratings, s.rating_sum
    FROM stats s LEFT JOIN movies m ON m.movie_id = s.movie_id
)
SELECT genre, sum(rating_sum)::DOUBLE / sum(num_ratings) AS average
FROM (SELECT unnest(genres) AS genre, num_ratings, rating_sum FROM placed)
WHERE genre IS DISTINCT FROM ''
GROUP BY genre
"""

LIVE_MOVIES_BY_YEAR_SQL = "SELECT year, count(*)::BIGINT AS movies FROM movies GROUP BY year"

LIVE_MOVIES_BY_DECADE_SQL = """
SELECT CAST(floor(year / 10) AS BIGINT) AS decade, count(*)::BIGINT AS movies FROM movies GROUP BY 1
"""

LIVE_AVERAGE_BY_YEAR_SQL = """
SELECT year(make_timestamp(epoch_us(rated_at))) AS year, avg(rating_value) AS average
FROM ratings GROUP BY 1
"""

LIVE_MOVIES_BY_GENRE_SQL = """
SELECT genre, count(*)::BIGINT AS movies FROM (SELECT unnest(genres) AS genre FROM movies) GROUP BY genre
"""

LIVE_TOP_MOVIES_SQL = f"""
WITH best AS ({LIVE_BEST_MOVIES_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY average DESC NULLS LAST, title DESC NULLS LAST,
                                  year DESC NULLS LAST, movie_id) AS INTEGER) AS position
FROM best ORDER BY position LIMIT 10
"""

LIVE_TOP_GENRES_SQL = f"""
WITH best AS ({LIVE_BEST_GENRES_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY average DESC NULLS LAST, genre ASC NULLS LAST) AS INTEGER)
       AS position
FROM best ORDER BY position LIMIT 10
"""


def _stored_live_diff_sql() -> str:
    from reelstats.operators import insights as i

    stored = {
        "best_movies": (i.BEST_MOVIES_SQL, "movie_id", "average"),
        "best_genres": (i.BEST_GENRES_SQL, "genre", "average"),
        "movies_by_year": (i.MOVIES_BY_YEAR_SQL, "year", "movies"),
        "movies_by_decade": (i.MOVIES_BY_DECADE_SQL, "decade", "movies"),
        "average_by_year": (i.AVERAGE_BY_YEAR_SQL, "year", "average"),
        "movies_by_genre": (i.MOVIES_BY_GENRE_SQL, "genre", "movies"),
    }
    live = {
        "best_movies": LIVE_BEST_MOVIES_SQL,
        "best_genres": LIVE_BEST_GENRES_SQL,
        "movies_by_year": LIVE_MOVIES_BY_YEAR_SQL,
        "movies_by_decade": LIVE_MOVIES_BY_DECADE_SQL,
        "average_by_year": LIVE_AVERAGE_BY_YEAR_SQL,
        "movies_by_genre": LIVE_MOVIES_BY_GENRE_SQL,
    }
    parts = []
    for q, (s_sql, key, val) in stored.items():
        parts.append(f"""
SELECT '{q}' AS question, CAST(coalesce(s.k, l.k) AS VARCHAR) AS group_key,
       s.v AS stored, l.v AS live
FROM (SELECT {key} AS k, CAST({val} AS DOUBLE) AS v, true AS p FROM ({s_sql})) s
FULL OUTER JOIN (SELECT {key} AS k, CAST({val} AS DOUBLE) AS v, true AS p FROM ({live[q]})) l
  ON s.k IS NOT DISTINCT FROM l.k
WHERE s.p IS NULL OR l.p IS NULL OR (s.v IS NULL) <> (l.v IS NULL)
   OR abs(s.v - l.v) > 1e-9 * greatest(abs(s.v), abs(l.v))""")
    return "\nUNION ALL\n".join(parts)


STORED_LIVE_DIFF_SQL = _stored_live_diff_sql()
