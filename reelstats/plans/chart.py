"""The most rated films of every week, kept current batch by batch.

Beside the chart the store holds the number of ratings per week and film. A batch
moves the numbers of the ratings it adds or replaces, and only the weeks that
this touches, or in which a film written anew has ratings, are ranked again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.plans.refresh import tables_version
from reelstats.sources.store import Folders, SnapshotStore

CHART = "weekly_chart"
COUNTS = "weekly_counts"
BELONG_TO = "weekly_chart_belongs_to"


def weekly_counts(ratings: DataFrame) -> DataFrame:
    """Ratings per week and film: ``day`` (the week's Monday, in days since 1970), movie_id, num_ratings.

    Ratings without a time or a film are left out; null scores count.
    """
    monday = F.unix_date(F.date_trunc("week", "rated_at").cast("date")).cast("bigint")
    return (
        ratings.where("rated_at is not null and movie_id is not null")
        .groupBy(monday.alias("day"), "movie_id").agg(F.count(F.lit(1)).alias("num_ratings"))
    )


def rank_weeks(counts: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stored films with most ratings of each week, ties to the smaller movie_id.

    Columns: day, position, movie_id, title, num_ratings.
    """
    best = Window.partitionBy("day").orderBy(F.desc("num_ratings"), "movie_id")
    return (
        counts.join(movies.select("movie_id", "title"), "movie_id")
        .withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
        .select("day", "position", "movie_id", "title", "num_ratings")
    )


def update_chart(store: SnapshotStore, base: dict, written: dict[str, Folders], films: DataFrame,
                 replaced: DataFrame | None, added: DataFrame | None,
                 n: int = 10) -> tuple[dict[str, Folders], dict[str, str]]:
    """Bring the chart from ``base`` up to the tables ``written`` since.

    ``films`` holds the ``movie_id`` of films written anew; ``replaced`` and ``added`` are
    the ratings' old and new rows. A chart that doesn't belong to ``base`` is made
    from all ratings. Returns (name -> unpublished folders, marks).
    """
    now = {"tables": base["tables"] | written}
    marks = {BELONG_TO: tables_version(now["tables"], n)}
    movies = store.read("movies", now)
    ratings = store.read("ratings", now)
    if movies is None or ratings is None:
        return {}, {}
    if store.mark(BELONG_TO, base) != tables_version(base["tables"], n):
        counts = store.write_all_ranges(COUNTS, weekly_counts(ratings), "day")
        return {COUNTS: counts, CHART: store.write_table(CHART, rank_weeks(store.open(counts), movies, n))}, marks
    result: dict[str, Folders] = {}
    counts = store.read(COUNTS, base)
    touched = counts.join(films.select("movie_id").distinct(), "movie_id", "left_semi").select("day")
    change = None
    try:
        if added is not None:
            change = weekly_counts(added).unionByName(
                weekly_counts(replaced).withColumn("num_ratings", -F.col("num_ratings"))
            ).persist(StorageLevel.MEMORY_AND_DISK)
            touched = touched.unionByName(change.select("day"))
            ranges = store.touched_ranges(COUNTS, change, "day", base)
            parts = store.read(COUNTS, base, ranges)
            merged = (
                (change if parts is None else parts.unionByName(change))
                .groupBy("day", "movie_id").agg(F.sum("num_ratings").alias("num_ratings")).where("num_ratings > 0")
            )
            result[COUNTS] = store.write_ranges(COUNTS, merged, "day", base, ranges)
            counts = store.open(result[COUNTS])
        days = touched.distinct()
        ranked = rank_weeks(counts.join(days, "day", "left_semi"), movies, n)
        result[CHART] = store.write_table(
            CHART, store.read(CHART, base).join(days, "day", "left_anti").unionByName(ranked)
        )
    finally:
        if change is not None:
            change.unpersist()
    return result, marks


def read_chart(store: SnapshotStore) -> DataFrame:
    """The stored chart: week (its Monday), position, movie_id, title, num_ratings."""
    return store.read(CHART).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("week"), "position", "movie_id", "title", "num_ratings"
    )


# Equivalent SQL (DuckDB): the chart over the tables that the stream leaves.

def _weekly_chart_sql() -> str:
    from reelstats.streaming.change_stream import STREAM_CHANGES_RATINGS_SQL, STREAM_CHANGES_SQL

    return f"""
WITH final_movies AS ({STREAM_CHANGES_SQL}), final_ratings AS ({STREAM_CHANGES_RATINGS_SQL}),
counted AS (
    SELECT CAST(date_trunc('week', make_timestamp(epoch_us(r.rated_at))) AS DATE) AS week, m.movie_id, m.title,
           count(*)::BIGINT AS num_ratings
    FROM final_ratings r JOIN final_movies m ON m.movie_id = r.movie_id
    WHERE r.rated_at IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week ORDER BY num_ratings DESC, movie_id)::INTEGER AS position FROM counted
)
SELECT week, position, movie_id, title, num_ratings FROM ranked WHERE position <= 10
"""


WEEKLY_CHART_SQL = _weekly_chart_sql()
