"""Runnable jobs: each takes a SparkSession and a folder of input tables.

The folder holds one Parquet table per name (``src_movies.parquet``,
``movies.parquet``, ...). Jobs that publish state write into a new store
below the shared ``spark.checkpoint.dir`` and return what they read back.
Every job returns a DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import changes as ch
from reelstats.operators import denormalize as dn
from reelstats.operators import extract as ex
from reelstats.operators import facts as fa
from reelstats.operators import insights as ins
from reelstats.operators import live as lv
from reelstats.operators import merge as mg
from reelstats.plans import bulk, chart, preview
from reelstats.session import checkpoint_root, fresh_folder, prepare
from reelstats.sources import change_log, json_sink
from reelstats.sources.export_file import encode_export, parse_export_lines
from reelstats.sources.messages import encode_changes as encode_messages
from reelstats.sources.messages import parse_changes as parse_messages
from reelstats.sources.store import read_insight as read_stored_insight
from reelstats.sources.tables import read_source, read_table, table_path


def _tables(spark: SparkSession, folder: str, *names: str):
    prepare(spark)
    return [read_table(spark, folder, n) for n in names]


# -- source database and export ------------------------------------------------

def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that explain what the export keeps and drops, one row per measure."""
    prepare(spark)
    return dn.source_profile(read_source(spark, folder))


def denormalize(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per source rating of a known film with a known score."""
    prepare(spark)
    return dn.denormalize(read_source(spark, folder))


def denormalize_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Source ratings the flat rows leave out, with the reason."""
    prepare(spark)
    return dn.denormalize_dropped(read_source(spark, folder))


def export_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened rows the export format cannot carry."""
    prepare(spark)
    return encode_export(dn.denormalize(read_source(spark, folder)))[1]


def export_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export text folder (and refused rows) and return the written lines."""
    prepare(spark)
    out = fresh_folder(spark, "export")
    lines_dir, _ = bulk.export_snapshot(read_source(spark, folder), out)
    return bulk.read_written_lines(spark, lines_dir)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the export lines that follow the format; rejects are quarantined."""
    (lines,) = _tables(spark, folder, "export_lines")
    rows, rejects = parse_export_lines(lines)
    rejects.write.parquet(fresh_folder(spark, "quarantine-export"))
    return rows


def export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that break the format, verbatim."""
    (lines,) = _tables(spark, folder, "export_lines")
    return parse_export_lines(lines)[1]


def extract_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct film rows found in the parsed export."""
    (lines,) = _tables(spark, folder, "export_lines")
    return ex.extract_movies(parse_export_lines(lines)[0])


def extract_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rating rows found in the parsed export."""
    (lines,) = _tables(spark, folder, "export_lines")
    return ex.extract_ratings(parse_export_lines(lines)[0])


# -- stored-table questions ------------------------------------------------------

def rating_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratings paired with their stored films."""
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return fa.rating_facts(movies, ratings)


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per film: rating rows, score sum and mean score."""
    (ratings,) = _tables(spark, folder, "ratings")
    return fa.movie_rating_stats(ratings)


def movie_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per film and UTC rating year: rating rows, non-null scores, score sum."""
    (ratings,) = _tables(spark, folder, "ratings")
    return fa.movie_year_totals(ratings)


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratings whose film is not stored."""
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return fa.orphan_ratings(movies, ratings)


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Stored films without a stored rating."""
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return fa.unrated_movies(movies, ratings)


def _stored_insight(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        movies, ratings = _tables(spark, folder, "movies", "ratings")
        return ins.compute_insights(movies, ratings)[name]

    job.__name__ = name
    job.__doc__ = f"Stored insight ``{name}`` computed from the stored tables."
    return job


best_movies = _stored_insight("best_movies")
best_genres = _stored_insight("best_genres")
movies_by_year = _stored_insight("movies_by_year")
movies_by_decade = _stored_insight("movies_by_decade")
average_by_year = _stored_insight("average_by_year")
movies_by_genre = _stored_insight("movies_by_genre")


def top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best stored films, ties by film id."""
    return ins.top_movies(best_movies(spark, folder), 10)


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best stored genres, ties by genre."""
    return ins.top_genres(best_genres(spark, folder), 10)


def approx_movies_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Rated films per genre, counted by film rows without rating totals."""
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return ins.approx_movies_by_genre(movies, ratings)


def approx_movies_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rated films per release year, counted by film rows without rating totals."""
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return ins.approx_movies_by_year(movies, ratings)


def live_best_movies(spark: SparkSession, folder: str) -> DataFrame:
    """On-demand best films (more than five ratings) from the base tables."""
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return lv.live_best_movies(movies, ratings)


def live_best_genres(spark: SparkSession, folder: str) -> DataFrame:
    """On-demand genre means weighting every rating row."""
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return lv.live_best_genres(movies, ratings)


def live_movies_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue films per release year."""
    (movies,) = _tables(spark, folder, "movies")
    return lv.live_movies_by_year(movies)


def live_movies_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue films per release decade."""
    (movies,) = _tables(spark, folder, "movies")
    return lv.live_movies_by_decade(movies)


def live_average_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per rating year over every stored rating."""
    (ratings,) = _tables(spark, folder, "ratings")
    return lv.live_average_by_year(ratings)


def live_movies_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue films per genre element."""
    (movies,) = _tables(spark, folder, "movies")
    return lv.live_movies_by_genre(movies)


def live_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best films on demand, ties by title and year descending."""
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return lv.live_top_movies(movies, ratings, 10)


def live_top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best genres on demand."""
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return lv.live_top_genres(movies, ratings, 10)


def stored_live_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Groups where a stored insight and its live twin disagree."""
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    checkpoint_root(spark)
    totals = fa.movie_year_totals(ratings).checkpoint()
    stored = ins.all_insights(fa.rated_movie_totals_from(movies, totals))
    return lv.stored_live_diff(stored, lv.live_insights(movies, totals))


# -- change log -------------------------------------------------------------------

def movie_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Film events of the change log with typed title and year."""
    (changes,) = _tables(spark, folder, "changes")
    return ch.movie_changes(changes)


def rating_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rating events of the change log with typed payloads."""
    (changes,) = _tables(spark, folder, "changes")
    return ch.rating_changes(changes)


def genre_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Genre payloads of the change log per film."""
    (changes,) = _tables(spark, folder, "changes")
    return ch.genre_changes(changes)


def read_changes_since(spark: SparkSession, folder: str) -> DataFrame:
    """The first page of the change log (1000 rows after cursor 0)."""
    (changes,) = _tables(spark, folder, "changes")
    return change_log.read_changes_since(changes, cursor=0, max_rows=1000)


def encode_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change log as fully quoted pipe-delimited messages."""
    (changes,) = _tables(spark, folder, "changes")
    return encode_messages(changes)


def parse_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Relayed messages parsed into typed events; unreadable ones are quarantined."""
    (messages,) = _tables(spark, folder, "change_messages")
    events, rejects = parse_messages(messages)
    rejects.write.parquet(fresh_folder(spark, "quarantine-messages"))
    return events


def change_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Relayed messages that cannot be read, verbatim."""
    (messages,) = _tables(spark, folder, "change_messages")
    return parse_messages(messages)[1]


def _movie_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.MOVIE_COLUMNS)


def _rating_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.RATING_COLUMNS)


def _merge_job(spark, folder, step, table_name):
    """Run one merge step on the stored tables and publish the result."""
    movies, ratings, changes = _tables(spark, folder, "movies", "ratings", "changes")
    store = bulk.new_store(spark, fresh_folder(spark, "store"),
                           table_path(folder, "movies"), table_path(folder, "ratings"))
    base = movies if table_name == "movies" else ratings
    merged = step(base, changes)
    store.commit({table_name: store.write_table(table_name, merged)})
    return store.read(table_name)


def merge_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Film events merged into the stored films and published."""
    return _movie_columns(_merge_job(spark, folder, mg.merge_movies, "movies"))


def merge_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genre events merged into the stored films and published."""
    return _movie_columns(_merge_job(spark, folder, mg.merge_genres, "movies"))


def merge_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating events merged into the stored ratings and published."""
    return _rating_columns(_merge_job(spark, folder, mg.merge_ratings, "ratings"))


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole change log as one batch; both tables in one commit."""
    movies, ratings, changes = _tables(spark, folder, "movies", "ratings", "changes")
    store = bulk.new_store(spark, fresh_folder(spark, "store"),
                           table_path(folder, "movies"), table_path(folder, "ratings"))
    new_movies, new_ratings = mg.apply_changes(movies, ratings, changes)
    store.commit({
        "movies": store.write_table("movies", new_movies),
        "ratings": store.write_table("ratings", new_ratings),
    })
    return _movie_columns(store.read("movies"))


# -- batch loads ----------------------------------------------------------------------

def bulk_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the export lines into the stored tables; returns stored ratings."""
    (lines,) = _tables(spark, folder, "export_lines")
    store = bulk.new_store(spark, fresh_folder(spark, "store"),
                           table_path(folder, "movies"), table_path(folder, "ratings"))
    bulk.bulk_ingest(store, lines)
    return _rating_columns(store.read("ratings"))


def preview_load(spark: SparkSession, folder: str) -> DataFrame:
    """How loading the export lines would change the stored insights; nothing is written."""
    return preview.preview_load(*_tables(spark, folder, "movies", "ratings", "export_lines"))


def refresh_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and publish the six insights; one row per insight with its size."""
    prepare(spark)
    store = bulk.new_store(spark, fresh_folder(spark, "store"),
                           table_path(folder, "movies"), table_path(folder, "ratings"))
    bulk.refresh_insights(store)
    return bulk.insight_row_counts(store)


def read_insight(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the export lines, then read all six stored insights back whole."""
    (lines,) = _tables(spark, folder, "export_lines")
    store = bulk.new_store(spark, fresh_folder(spark, "store"),
                           table_path(folder, "movies"), table_path(folder, "ratings"))
    bulk.bulk_ingest(store, lines)
    return ins.insight_rows({name: read_stored_insight(store, name) for name in ins.INSIGHT_NAMES})


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six stored insights as JSON lines and read the records back."""
    prepare(spark)
    work = fresh_folder(spark, "publish")
    store = bulk.new_store(spark, f"{work}/store",
                           table_path(folder, "movies"), table_path(folder, "ratings"))
    bulk.refresh_insights(store)
    for name in ins.INSIGHT_NAMES:
        json_sink.export_json(read_stored_insight(store, name), f"{work}/json/{name}")
    return json_sink.read_published(spark, f"{work}/json", ins.INSIGHT_GROUPS)


def load_from_source(spark: SparkSession, folder: str) -> DataFrame:
    """Export the source and bulk-load it into an empty store; returns stored movies."""
    prepare(spark)
    work = fresh_folder(spark, "load")
    lines_dir, _ = bulk.export_snapshot(read_source(spark, folder), work)
    store = bulk.new_store(spark, f"{work}/store")
    bulk.bulk_ingest(store, spark.read.schema(schemas.LINES).text(lines_dir))
    return _movie_columns(store.read("movies"))


# -- change stream, relay and replay ----------------------------------------------------

def _run_stream(spark: SparkSession, folder: str, reports=()):
    from reelstats.streaming.change_stream import read_change_stream, run_change_stream

    prepare(spark)
    work = fresh_folder(spark, "stream")
    store = bulk.new_store(spark, f"{work}/store",
                           table_path(folder, "movies"), table_path(folder, "ratings"))
    messages = read_change_stream(spark, table_path(folder, "change_messages"))
    query = run_change_stream(messages, store, f"{work}/checkpoint", available_now=True, reports=reports)
    query.awaitTermination()
    return store


def stream_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the relayed messages through the change stream; returns stored movies."""
    return _movie_columns(_run_stream(spark, folder).read("movies"))


def stream_changes_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the relayed messages through the change stream; returns stored ratings."""
    return _rating_columns(_run_stream(spark, folder).read("ratings"))


def weekly_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the relayed messages with the weekly chart kept current; returns the ten most rated films of every week."""
    return chart.read_chart(_run_stream(spark, folder, [chart.update_chart]))


def reload_during_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the export on 1 July 2023, between the messages before and after; returns stored movies."""
    from reelstats.streaming.change_stream import read_change_stream, run_change_stream

    (lines,) = _tables(spark, folder, "export_lines")
    work = fresh_folder(spark, "reload")
    store = bulk.new_store(spark, f"{work}/store",
                           table_path(folder, "movies"), table_path(folder, "ratings"))
    messages = read_change_stream(spark, table_path(folder, "change_messages"))
    loaded_at = F.lit("2023-07-01 00:00:00").cast("timestamp")
    before = F.col("arrived_at") < loaded_at
    run_change_stream(messages.where(before), store, f"{work}/before").awaitTermination()
    bulk.bulk_ingest(store, lines)
    run_change_stream(messages.where(~before), store, f"{work}/after").awaitTermination()
    return _movie_columns(store.read("movies"))


def read_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the relayed messages as a stream into an exactly-once Parquet sink."""
    from reelstats.streaming import change_stream as cs

    prepare(spark)
    work = fresh_folder(spark, "parsed")
    messages = cs.read_change_stream(spark, table_path(folder, "change_messages"))
    query = cs.start_parsing_stream(messages, f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return cs.read_parsed_output(spark, f"{work}/out")[0]


def relay_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Relay the whole change log in pages of 1000; returns (id, page, value)."""
    from reelstats.streaming.relay import read_relayed, relay_changes as relay

    (changes,) = _tables(spark, folder, "changes")
    work = fresh_folder(spark, "relay")
    relay(changes, f"{work}/outbox", f"{work}/state")
    return read_relayed(spark, f"{work}/state").select("id", "page", "value")


def average_by_year_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Rating-year averages after each 1000-row page of the change log."""
    from reelstats.plans.replay import average_by_year_by_page as replay

    movies, ratings, changes = _tables(spark, folder, "movies", "ratings", "changes")
    return replay(movies, ratings, changes)
