"""Replay the change log page by page and record the rating-year averages.

Applying every page in turn and recomputing the insight after each would take
one job per page. The answer after page ``p`` depends only on which version of
each rating is current and whether its film exists by then, so it is computed
in closed form instead:

* every rating version (the stored row, then each rating event) is current
  from its page until the page of the next version of the same rating;
* a film exists from page 0 if stored, else from the first page with a film
  or genre event for it;
* a version counts toward its rating year for pages from
  ``max(version start, film start)`` until it is replaced.

Each version adds (rows, scores, sum) at its first page and removes them at
its last; running sums per year over the pages give the state after every
page, and pages without change repeat the state before them. The only windows
are per rating id (its events alone) and per rating year over change points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions.ranking import with_global_rank
from reelstats.operators.changes import rating_changes

PAGE_SIZE = 1000


def paged_changes(changes: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The log with ``page``: consecutive runs of ``page_size`` rows in id order."""
    ranked = with_global_rank(changes, [F.col("id")], "_rank")
    return ranked.withColumn(
        "page", (F.floor((F.col("_rank") - 1) / page_size) + 1).cast("int")
    ).drop("_rank")


def average_by_year_by_page(movies: DataFrame, ratings: DataFrame, changes: DataFrame,
                            page_size: int = PAGE_SIZE) -> DataFrame:
    """Rows (page, year, average): the stored rating-year insight after each page."""
    # Ranks come from a checkpointed sort, so reusing ``paged`` is cheap.
    paged = paged_changes(changes, page_size)
    last_page = paged.agg(F.max("page")).first()[0]
    if last_page is None:
        return movies.sparkSession.createDataFrame([], "page int, year int, average double")

    film_pages = paged.where(
        F.col("target").isin(schemas.TARGET_MOVIES, schemas.TARGET_GENRE)
        & F.col("key_value").isNotNull() & F.col("payload").isNotNull()
    ).select(F.col("key_value").alias("movie_id"), F.col("page").alias("film_from"))
    film_from = (
        movies.select("movie_id", F.lit(0).alias("film_from"))
        .unionByName(film_pages)
        .groupBy("movie_id").agg(F.min("film_from").alias("film_from"))
    )

    # Only the last event of a rating within a page is ever current.
    updated = rating_changes(paged, "page").groupBy("rating_id", F.col("page").alias("start")).agg(
        F.max(F.struct("id", "movie_id", "rating_value", "rated_at")).alias("_e")
    ).select("rating_id", "start", "_e.movie_id", "_e.rating_value", "_e.rated_at")
    by_rating = Window.partitionBy("rating_id").orderBy("start")
    updated = updated.withColumn("end", F.lead("start").over(by_rating))
    # A stored rating is current until its first event; most never have one.
    replaced = updated.groupBy("rating_id").agg(F.min("start").alias("end"))
    stored = ratings.join(replaced, "rating_id", "left").withColumn("start", F.lit(0))

    score = F.coalesce(F.col("rating_value"), F.lit(0)).cast("long")
    spans = (
        stored.select(*updated.columns).unionByName(updated)
        # Versions alike in film, year and pages are summed before they meet the films.
        .groupBy("movie_id", F.year("rated_at").alias("year"), "start", "end")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("rating_value").alias("scores"),
             F.sum(score).alias("total"))
        .join(film_from, "movie_id")
        .withColumn("lo", F.greatest("start", "film_from", F.lit(1)))
        .where(F.col("end").isNull() | (F.col("lo") < F.col("end")))
    )
    sums = ("rows", "scores", "total")
    # Each span adds its sums at its first page and takes them back at its end, in one pass.
    first = F.struct(F.col("lo").alias("page"), *sums)
    last = F.struct(F.col("end").alias("page"), *[(-F.col(c)).alias(c) for c in sums])
    deltas = (
        spans.select("year", F.inline(F.array(first, last)))
        .where(F.col("page").isNotNull())
        .groupBy("year", "page")
        .agg(*[F.sum(c).alias(f"d_{c}") for c in sums])
    )
    by_year = Window.partitionBy("year").orderBy("page")
    running = Window.partitionBy("year").orderBy("page").rowsBetween(Window.unboundedPreceding, 0)
    states = (
        deltas.select(
            "year", "page",
            F.sum("d_rows").over(running).alias("rows"),
            F.sum("d_scores").over(running).alias("scores"),
            F.sum("d_total").over(running).alias("total"),
            F.lead("page").over(by_year).alias("next_page"),
        )
    )
    result = (
        states.where(F.col("rows") > 0)
        .select(
            F.explode(F.sequence(F.col("page"),
                                 F.coalesce(F.col("next_page") - 1, F.lit(last_page)))).alias("page"),
            "year",
            F.when(F.col("scores") > 0, F.col("total") / F.col("scores")).alias("average"),
        )
        .select(F.col("page").cast("int").alias("page"), "year", "average")
    )
    return result
