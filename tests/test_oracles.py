"""Every query against its equivalent SQL (DuckDB) at the smallest scale and on
the table copy with nulls, repeated rows and repeated keys."""

import pytest

from reelstats import jobs
from reelstats.operators import changes, denormalize, extract, facts, insights, live, merge
from reelstats.plans import bulk, chart
from reelstats.sources import change_log, export_file, messages
from reelstats.streaming import change_stream, relay
from tests.compare import diff, duck, duck_rows, same_rows, spark_rows

CASES = {
    "source_profile": (jobs.source_profile, denormalize.SOURCE_PROFILE_SQL),
    "denormalize": (jobs.denormalize, denormalize.DENORMALIZE_SQL),
    "denormalize_dropped": (jobs.denormalize_dropped, denormalize.DENORMALIZE_DROPPED_SQL),
    "export_refusals": (jobs.export_refusals, export_file.EXPORT_REFUSALS_SQL),
    "export_snapshot": (jobs.export_snapshot, export_file.EXPORT_SNAPSHOT_SQL),
    "read_export": (jobs.read_export, export_file.READ_EXPORT_SQL),
    "export_rejects": (jobs.export_rejects, export_file.EXPORT_REJECTS_SQL),
    "extract_movies": (jobs.extract_movies, extract.EXTRACT_MOVIES_SQL),
    "extract_ratings": (jobs.extract_ratings, extract.EXTRACT_RATINGS_SQL),
    "best_movies": (jobs.best_movies, insights.BEST_MOVIES_SQL),
    "best_genres": (jobs.best_genres, insights.BEST_GENRES_SQL),
    "movies_by_year": (jobs.movies_by_year, insights.MOVIES_BY_YEAR_SQL),
    "movies_by_decade": (jobs.movies_by_decade, insights.MOVIES_BY_DECADE_SQL),
    "average_by_year": (jobs.average_by_year, insights.AVERAGE_BY_YEAR_SQL),
    "movies_by_genre": (jobs.movies_by_genre, insights.MOVIES_BY_GENRE_SQL),
    "top_movies": (jobs.top_movies, insights.TOP_MOVIES_SQL),
    "top_genres": (jobs.top_genres, insights.TOP_GENRES_SQL),
    "rating_facts": (jobs.rating_facts, facts.RATING_FACTS_SQL),
    "movie_rating_stats": (jobs.movie_rating_stats, facts.MOVIE_RATING_STATS_SQL),
    "orphan_ratings": (jobs.orphan_ratings, facts.ORPHAN_RATINGS_SQL),
    "weekly_chart": (jobs.weekly_chart, chart.WEEKLY_CHART_SQL),
    "movie_year_totals": (jobs.movie_year_totals, facts.MOVIE_YEAR_TOTALS_SQL),
    "unrated_movies": (jobs.unrated_movies, facts.UNRATED_MOVIES_SQL),
    "live_best_movies": (jobs.live_best_movies, live.LIVE_BEST_MOVIES_SQL),
    "live_best_genres": (jobs.live_best_genres, live.LIVE_BEST_GENRES_SQL),
    "live_movies_by_year": (jobs.live_movies_by_year, live.LIVE_MOVIES_BY_YEAR_SQL),
    "live_movies_by_decade": (jobs.live_movies_by_decade, live.LIVE_MOVIES_BY_DECADE_SQL),
    "live_average_by_year": (jobs.live_average_by_year, live.LIVE_AVERAGE_BY_YEAR_SQL),
    "live_movies_by_genre": (jobs.live_movies_by_genre, live.LIVE_MOVIES_BY_GENRE_SQL),
    "live_top_movies": (jobs.live_top_movies, live.LIVE_TOP_MOVIES_SQL),
    "live_top_genres": (jobs.live_top_genres, live.LIVE_TOP_GENRES_SQL),
    "stored_live_diff": (jobs.stored_live_diff, live.STORED_LIVE_DIFF_SQL),
    "movie_changes": (jobs.movie_changes, changes.MOVIE_CHANGES_SQL),
    "rating_changes": (jobs.rating_changes, changes.RATING_CHANGES_SQL),
    "genre_changes": (jobs.genre_changes, changes.GENRE_CHANGES_SQL),
    "read_changes_since": (jobs.read_changes_since, change_log.READ_CHANGES_SINCE_SQL),
    "encode_changes": (jobs.encode_changes, messages.ENCODE_CHANGES_SQL),
    "parse_changes": (jobs.parse_changes, messages.PARSE_CHANGES_SQL),
    "change_message_rejects": (jobs.change_message_rejects, messages.CHANGE_MESSAGE_REJECTS_SQL),
    "merge_movies": (jobs.merge_movies, merge.MERGE_MOVIES_SQL),
    "merge_genres": (jobs.merge_genres, merge.MERGE_GENRES_SQL),
    "merge_ratings": (jobs.merge_ratings, merge.MERGE_RATINGS_SQL),
    "apply_changes": (jobs.apply_changes, merge.APPLY_CHANGES_SQL),
    "bulk_ingest": (jobs.bulk_ingest, bulk.BULK_INGEST_SQL),
    "refresh_insights": (jobs.refresh_insights, bulk.REFRESH_INSIGHTS_SQL),
    "load_from_source": (jobs.load_from_source, bulk.LOAD_FROM_SOURCE_SQL),
    "stream_changes": (jobs.stream_changes, change_stream.STREAM_CHANGES_SQL),
    "stream_changes_ratings": (jobs.stream_changes_ratings, change_stream.STREAM_CHANGES_RATINGS_SQL),
    "read_change_stream": (jobs.read_change_stream, change_stream.READ_CHANGE_STREAM_SQL),
    "relay_changes": (jobs.relay_changes, relay.RELAY_CHANGES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    job, sql = CASES[name]
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert same_rows(got, want), diff(got, want)
