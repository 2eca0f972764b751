"""What loading an export would change in the stored insights, without loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.extract import settle_movies, settle_ratings
from reelstats.operators.facts import (
    movie_year_totals,
    rated_movie_totals_from,
    sum_year_totals,
    year_totals_change,
)
from reelstats.operators.insights import all_insights, insight_rows
from reelstats.operators.merge import upsert
from reelstats.sources.export_file import parse_export_lines

_SAME = 1e-9


def insight_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Groups whose value differs between two states of the insights.

    Columns: insight, group_key, before, after. A group that only one of them has
    counts as different, and so does a value that is null in one only.
    """
    def side(insights: dict[str, DataFrame], name: str) -> DataFrame:
        return insight_rows(insights).select("insight", "group_key", "value", F.lit(name).alias("side"))

    def value(name: str):
        return F.max(F.when(F.col("side") == name, F.col("value"))).alias(name)

    old, new = F.col("before"), F.col("after")
    apart = F.abs(old - new) > _SAME * F.greatest(F.abs(old), F.abs(new))
    return (
        side(before, "before").unionByName(side(after, "after"))
        .groupBy("insight", "group_key")
        .agg(value("before"), value("after"), F.count_distinct("side").alias("sides"))
        .where((F.col("sides") == 1) | (old.isNull() != new.isNull()) | apart)
        .select("insight", "group_key", "before", "after")
    )


def preview_load(movies: DataFrame, ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """:func:`insight_changes` that a bulk load of the export lines would bring about.

    Nothing is written. The stored ratings are aggregated once; the state after the load
    follows from that and from the ratings that the file adds or replaces.
    """
    rows, _ = parse_export_lines(lines)
    new_ratings = settle_ratings(rows)
    totals = movie_year_totals(ratings)
    replaced = ratings.join(new_ratings.select("rating_id"), "rating_id", "left_semi")
    totals_after = sum_year_totals(totals.unionByName(year_totals_change(replaced, new_ratings)))
    movies_after = upsert(movies, settle_movies(rows), "movie_id")
    return insight_changes(
        all_insights(rated_movie_totals_from(movies, totals)),
        all_insights(rated_movie_totals_from(movies_after, totals_after)),
    )
