"""The six stored insights, their top-n reports and approximate variants.

All six are derived from one row per rated film
(:func:`reelstats.operators.facts.rated_movie_totals_from`), built from
per-(film, rating year) totals, so the rating rows are aggregated once and the
hot film never reaches a join; a stream batch or a bulk load only adjusts the
totals. Averages are exact: integer score sums over
non-null score counts, which equals the mean over the individual fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.ranking import with_global_rank
from reelstats.operators.facts import rated_movie_totals

INSIGHT_NAMES = (
    "best_movies",
    "best_genres",
    "movies_by_year",
    "movies_by_decade",
    "average_by_year",
    "movies_by_genre",
)


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total.cast("double") / count)


def decade(year_col: Column) -> Column:
    """Release decade as ``floor(year / 10)``: 1994 gives 199."""
    return F.floor(year_col / F.lit(10)).cast("bigint")


def film_averages(totals: DataFrame, more_than: int = 5) -> DataFrame:
    """Films with more than ``more_than`` fact rows and their mean score."""
    return totals.where(F.col("num_rows") > more_than).select(
        "movie_id", "title", "year", "genres",
        _mean(F.col("score_sum"), F.col("num_scores")).alias("average"),
    )


def best_movies(totals: DataFrame, more_than: int = 5) -> DataFrame:
    """:func:`film_averages`, best first."""
    return film_averages(totals, more_than).orderBy(F.desc_nulls_last("average"))


def best_genres(totals: DataFrame) -> DataFrame:
    """Mean score per genre element over all fact rows, best first."""
    return (
        totals.select(F.explode("genres").alias("genre"), "num_scores", "score_sum")
        .groupBy("genre")
        .agg(_mean(F.sum("score_sum"), F.sum("num_scores")).alias("average"))
        .orderBy(F.desc_nulls_last("average"))
    )


def movies_by_year(totals: DataFrame) -> DataFrame:
    """Distinct rated films per release year, largest first."""
    return (
        totals.groupBy("year").agg(F.count(F.lit(1)).alias("movies"))
        .orderBy(F.desc("movies"))
    )


def movies_by_decade(totals: DataFrame) -> DataFrame:
    """Distinct rated films per release decade, newest decade first."""
    return (
        totals.groupBy(decade(F.col("year")).alias("decade"))
        .agg(F.count(F.lit(1)).alias("movies"))
        .orderBy(F.desc_nulls_last("decade"))
    )


def average_by_year(totals: DataFrame) -> DataFrame:
    """Mean score per UTC calendar year in which ratings were given."""
    return (
        totals.select(F.explode("by_year").alias("y"))
        .groupBy(F.col("y.rating_year").alias("year"))
        .agg(_mean(F.sum("y.score_sum"), F.sum("y.num_scores")).alias("average"))
    )


def movies_by_genre(totals: DataFrame) -> DataFrame:
    """Distinct rated films per genre element, largest first."""
    return (
        totals.select(F.explode(F.array_distinct("genres")).alias("genre"))
        .groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))
        .orderBy(F.desc("movies"))
    )


def all_insights(totals: DataFrame, more_than: int = 5) -> dict[str, DataFrame]:
    """The six insights from one (ideally persisted) totals table, by name."""
    return {
        "best_movies": best_movies(totals, more_than),
        "best_genres": best_genres(totals),
        "movies_by_year": movies_by_year(totals),
        "movies_by_decade": movies_by_decade(totals),
        "average_by_year": average_by_year(totals),
        "movies_by_genre": movies_by_genre(totals),
    }


def group_totals(films: DataFrame, sign: Column | int = 1) -> DataFrame:
    """What films add to each genre, release year and rating year.

    Columns: ``kind`` (``genre``, ``year`` or ``rating_year``), ``genre`` or ``year``,
    ``members`` (films), ``num_scores`` and ``score_sum``. With a ``sign`` of -1, a
    film's share is taken away. A genre that a film lists twice holds it once,
    but its scores twice, as in :func:`best_genres`.
    """
    sign = F.lit(sign) if isinstance(sign, int) else sign
    none, zero = F.lit(None), F.lit(0).cast("bigint")

    def entry(kind: str, genre: Column, year: Column, members: Column, scores: Column, total: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), genre.cast("string").alias("genre"), year.cast("int").alias("year"),
            (members * sign).cast("bigint").alias("members"),
            (scores * sign).alias("num_scores"), (total * sign).alias("score_sum"),
        )

    genres = F.coalesce("genres", F.array().cast("array<string>"))
    one, scores, total = F.lit(1), F.col("num_scores"), F.col("score_sum")
    entries = F.concat(
        F.transform(F.array_distinct(genres), lambda g: entry("genre", g, none, one, zero, zero)),
        F.transform(genres, lambda g: entry("genre", g, none, zero, scores, total)),
        F.array(entry("year", none, F.col("year"), one, zero, zero)),
        F.transform("by_year", lambda y: entry("rating_year", none, y.rating_year, one, y.num_scores, y.score_sum)),
    )
    return _summed(films.select(F.explode(entries).alias("e")).select("e.*"))


def _summed(groups: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("members", "num_scores", "score_sum")]
    return groups.groupBy("kind", "genre", "year").agg(*sums)


def sum_groups(groups: DataFrame) -> DataFrame:
    """Groups put together from totals and changes; those left without films disappear."""
    return _summed(groups).where(F.col("members") > 0)


def grouped_insights(groups: DataFrame) -> dict[str, DataFrame]:
    """The five insights over groups, from the sums of :func:`group_totals`."""
    average = _mean(F.col("score_sum"), F.col("num_scores")).alias("average")
    movies = F.col("members").alias("movies")
    genres, years = groups.where("kind = 'genre'"), groups.where("kind = 'year'")
    decades = years.groupBy(decade(F.col("year")).alias("decade")).agg(F.sum("members").alias("movies"))
    return {
        "best_genres": genres.select("genre", average).orderBy(F.desc_nulls_last("average")),
        "movies_by_year": years.select("year", movies).orderBy(F.desc("movies")),
        "movies_by_decade": decades.orderBy(F.desc_nulls_last("decade")),
        "average_by_year": groups.where("kind = 'rating_year'").select("year", average),
        "movies_by_genre": genres.select("genre", movies).orderBy(F.desc("movies")),
    }


def compute_insights(movies: DataFrame, ratings: DataFrame, more_than: int = 5):
    """Convenience: totals from the stored tables, then the six insights."""
    return all_insights(rated_movie_totals(movies, ratings), more_than)


# What an insight's rows stand for, and the column that holds their value.
INSIGHT_GROUPS = {
    "best_movies": ("movie_id", "average"),
    "best_genres": ("genre", "average"),
    "movies_by_year": ("year", "movies"),
    "movies_by_decade": ("decade", "movies"),
    "average_by_year": ("year", "average"),
    "movies_by_genre": ("genre", "movies"),
}


def insight_rows(insights: dict[str, DataFrame]) -> DataFrame:
    """All insights in one table: insight, group_key, value and, for films, their attributes."""
    parts = []
    for name, df in insights.items():
        group, value = INSIGHT_GROUPS[name]
        film = {"title": "string", "year": "int", "genres": "array<string>"}
        parts.append(df.select(
            F.lit(name).alias("insight"),
            F.col(group).cast("string").alias("group_key"),
            F.col(value).cast("double").alias("value"),
            *[(F.col(c) if name == "best_movies" else F.lit(None)).cast(t).alias(c)
              for c, t in film.items()],
        ))
    return reduce(DataFrame.unionByName, parts)


def _check_n(n: int | None) -> None:
    if n is not None and n < 1:
        raise ValueError(f"n must be at least 1, got {n}")


def top_n(df: DataFrame, order: list[Column], n: int | None) -> DataFrame:
    """First ``n`` rows of ``df`` in ``order`` with a 1-based ``position``.

    With a number the sort is a bounded top-k; ``None`` ranks every row with a
    distributed sort instead of one single-partition window.
    """
    _check_n(n)
    if n is None:
        ranked = with_global_rank(df, order, "position")
        return ranked.withColumn("position", F.col("position").cast("int"))
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("int")
    )


def top_movies(best: DataFrame, n: int | None = 10) -> DataFrame:
    """Best stored films by average (nulls last), ties by ``movie_id``."""
    return top_n(best, [F.desc_nulls_last("average"), F.asc("movie_id")], n)


def top_genres(best: DataFrame, n: int | None = 10) -> DataFrame:
    """Best stored genres by average (nulls last), ties by genre code points."""
    return top_n(best, [F.desc_nulls_last("average"), F.asc_nulls_last("genre")], n)


def _rated_films(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Stored films with a rating; ratings are reduced to their film ids before the shuffle."""
    return movies.join(ratings.select("movie_id").distinct(), "movie_id", "left_semi")


def approx_movies_by_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated films per genre without any rating totals, for very large histories.

    Counts film rows, not distinct ids: a film that is stored twice counts twice.
    """
    return movies_by_genre(_rated_films(movies, ratings))


def approx_movies_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated films per release year, null year included; counts like :func:`approx_movies_by_genre`."""
    return movies_by_year(_rated_films(movies, ratings))


# Equivalent SQL (DuckDB): each insight stated directly over the fact rows.

_FACTS = """facts AS (
    SELECT r.rating_id, r.movie_id, m.title, m.year, m.genres, r.rating_value, r.rated_at
    FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
)"""
_UTC_YEAR = "year(make_timestamp(epoch_us(rated_at)))"

BEST_MOVIES_SQL = f"""
WITH {_FACTS},
agg AS (SELECT movie_id, count(*) AS n, avg(rating_value) AS average FROM facts GROUP BY movie_id)
SELECT m.movie_id, m.title, m.year, m.genres, a.average
FROM agg a JOIN movies m ON m.movie_id = a.movie_id WHERE a.n > 5
"""

BEST_GENRES_SQL = f"""
WITH {_FACTS}
SELECT genre, avg(rating_value) AS average
FROM (SELECT unnest(genres) AS genre, rating_value FROM facts) GROUP BY genre
"""

MOVIES_BY_YEAR_SQL = f"""
WITH {_FACTS}
SELECT year, count(DISTINCT movie_id)::BIGINT AS movies FROM facts GROUP BY year
"""

MOVIES_BY_DECADE_SQL = f"""
WITH {_FACTS}
SELECT CAST(floor(year / 10) AS BIGINT) AS decade, count(DISTINCT movie_id)::BIGINT AS movies
FROM facts GROUP BY 1
"""

AVERAGE_BY_YEAR_SQL = f"""
WITH {_FACTS}
SELECT {_UTC_YEAR} AS year, avg(rating_value) AS average FROM facts GROUP BY 1
"""

MOVIES_BY_GENRE_SQL = f"""
WITH {_FACTS}
SELECT genre, count(DISTINCT movie_id)::BIGINT AS movies
FROM (SELECT movie_id, unnest(genres) AS genre FROM facts) GROUP BY genre
"""

TOP_MOVIES_SQL = f"""
WITH best AS ({BEST_MOVIES_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY average DESC NULLS LAST, movie_id) AS INTEGER) AS position
FROM best ORDER BY position LIMIT 10
"""

TOP_GENRES_SQL = f"""
WITH best AS ({BEST_GENRES_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY average DESC NULLS LAST, genre ASC NULLS LAST) AS INTEGER)
       AS position
FROM best ORDER BY position LIMIT 10
"""
