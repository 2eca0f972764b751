"""Read relayed change messages as a stream and merge each micro-batch.

The source is a replayable file stream (a folder the relay publishes into, or
a glob) with a declared schema and a bound on files per trigger. Progress is
checkpointed by Spark; the merge sink is ``foreachBatch``, which may replay a
batch after a failure, so every commit records the stream's batch id in the
snapshot store and an already committed batch is skipped. Merges compare event
ids with the ids stored on each row, so the final tables do not depend on batch
boundaries, repeated deliveries or arrival order.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats import schemas
from reelstats.functions.joins import DEFAULT_BROADCAST_ROWS
from reelstats.operators.changes import rating_changes
from reelstats.operators.facts import year_totals_change
from reelstats.operators.merge import (
    batch_keys,
    merge_genres,
    merge_movies,
    rating_edits,
    with_edits,
    with_versions,
)
from reelstats.plans.refresh import update_insights
from reelstats.sources.messages import classify_messages, split_messages
from reelstats.sources.files import SharedFolder, is_file
from reelstats.sources.store import Folders, SnapshotStore
from reelstats.sources.tables import DECLARED

DEFAULT_TRIGGER_SECONDS = 20
#: Stored ids of the genre events merged so far.
GENRE_EVENTS = "genre_events"


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source needs a folder or a glob; a single file is turned into a
    one-element glob so one Parquet file can be streamed as it is.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    if is_file(spark, path):
        head, tail = path.rstrip("/").rsplit("/", 1)
        return f"{head}/{{{tail}}}"
    return path


def read_change_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 100,
                       fmt: str = "parquet") -> DataFrame:
    """Unbounded DataFrame of relayed messages (``value``, ``arrived_at``).

    ``fmt='text'`` reads plain message lines instead (``arrived_at`` is then
    the time the batch is read).
    """
    # The relay publishes each round as a folder of its own.
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option(
        "recursiveFileLookup", True
    )
    if fmt == "text":
        return reader.schema(schemas.LINES).text(stream_source(spark, source)).withColumn(
            "arrived_at", F.current_timestamp()
        )
    return reader.schema(schemas.MESSAGES).format(fmt).load(stream_source(spark, source))


def parsed_stream_rows(messages: DataFrame) -> DataFrame:
    """Messages with a ``status`` ('event' or 'rejected') and their parsed fields."""
    classified = classify_messages(messages)
    return classified.select(
        F.when(F.col("_valid"), F.lit("event")).otherwise(F.lit("rejected")).alias("status"),
        F.col("_id").alias("id"),
        F.col("_target").alias("target"),
        F.col("_operation").alias("operation"),
        F.col("_key_value").alias("key_value"),
        F.col("_payload").alias("payload"),
        "value",
        "arrived_at",
    )


def start_parsing_stream(messages: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Write parsed events and quarantined messages to a Parquet folder.

    The file sink is exactly-once: its metadata log lists only committed
    files, so a restart neither loses nor repeats a message.
    """
    writer = (
        parsed_stream_rows(messages).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("status")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{DEFAULT_TRIGGER_SECONDS} seconds")
    return writer.start(out_dir)


def read_parsed_output(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(events, rejects) from a parsing stream's output folder."""
    rows = spark.read.parquet(out_dir)
    events = rows.where(F.col("status") == "event").select(*schemas.CHANGE_COLUMNS)
    rejects = rows.where(F.col("status") == "rejected").select("value", "arrived_at")
    return events, rejects


def distinct_events(events: DataFrame) -> DataFrame:
    """One event per event id (repeated deliveries collapse; the greatest copy wins)."""
    return events.groupBy("id").agg(
        F.max(F.struct("target", "operation", "key_value", "payload")).alias("_e")
    ).select("id", "_e.target", "_e.operation", "_e.key_value", "_e.payload")


_TARGETS = [schemas.TARGET_MOVIES, schemas.TARGET_GENRE, schemas.TARGET_RATINGS]


def target_counts(events: DataFrame) -> dict[str, int]:
    """Events per effective target in a batch (one small aggregate)."""
    counts = {
        r["target"]: r["n"]
        for r in events.where(F.col("target").isin(_TARGETS))
        .groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    return {t: int(counts.get(t, 0)) for t in _TARGETS}


class BatchMerger:
    """``foreachBatch`` handler: merge films, genres, ratings; refresh; commit.

    Stored tables and the six insights are published in one
    snapshot commit tagged with the batch id; unreadable messages go to an
    append-only quarantine folder per batch first. Of the insights, only
    the films and groups that the batch touched are worked out again
    (:func:`reelstats.plans.refresh.update_insights`). Films
    and ratings are stored by ranges of their ids; a batch reads and writes only
    the ranges that its events fall into.

    Films and ratings carry the id of their last event. Genre events have no such
    place, so their ids are stored beside the tables: one delivered again after a
    bulk load replaced a film's genres then has no effect.
    """

    def __init__(self, store: SnapshotStore, stream_key: str, more_than: int = 5,
                 reports: Sequence[Callable] = ()):
        """``reports`` keep further tables current in the same commit, as
        :func:`reelstats.plans.chart.update_chart` does."""
        self.store = store
        self.reports = reports
        self.stream_key = stream_key
        self.more_than = more_than

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.update(lambda base: self._merge(base, batch, batch_id))

    def _merge(self, base: dict, batch: DataFrame,
               batch_id: int) -> tuple[dict[str, Folders], dict] | None:
        """Write what the batch changes in the store as ``base`` has it."""
        store = self.store
        done = store.mark(self.stream_key, base)
        if done is not None and batch_id <= done:
            return None
        if batch.isEmpty():
            return None
        # A relayed file may be a single partition, and reading messages is much work: share it out, do it once.
        shared = batch.repartition(store.spark.sparkContext.defaultParallelism, "value")
        staged = classify_messages(shared).persist(StorageLevel.MEMORY_AND_DISK)
        events = change = edits = None
        written: dict[str, Folders] = {}
        marks = {self.stream_key: batch_id}
        try:
            parsed, rejects = split_messages(staged, batch.columns)
            # Every merge step reads the cached events. One count
            # per target bounds the keys each merge broadcasts and tells which
            # tables the batch changes at all.
            events = distinct_events(parsed).persist(StorageLevel.MEMORY_AND_DISK)
            counts = target_counts(events)
            small = {t: n <= DEFAULT_BROADCAST_ROWS for t, n in counts.items()}
            # Three independent steps over the cached messages and events: submit them together.
            with ThreadPoolExecutor(max_workers=3) as pool:
                aside = pool.submit(quarantine_batch, store, self.stream_key, batch_id, rejects)
                films = pool.submit(self._merge_films, base, events, counts, small)
                ratings = pool.submit(self._merge_ratings, base, events, counts, small)
                written |= films.result()
                merged, edits = ratings.result()
                aside.result()
            replaced = added = None
            if merged:
                written["ratings"] = merged
                replaced, added = edits.where("old is not null").select("old.*"), edits.select("new.*")
                change = year_totals_change(replaced, added)
            if written:
                touched = events.where(
                    F.col("target").isin(schemas.TARGET_MOVIES, schemas.TARGET_GENRE)
                ).select(F.col("key_value").alias("movie_id"))
                insights, belong = update_insights(
                    store, base, written, touched, change, self.more_than
                )
                marks |= belong
                for report in self.reports:
                    tables, belong = report(store, base, written, touched, replaced, added)
                    insights |= tables
                    marks |= belong
                return written | insights, marks
            return written, marks
        finally:
            for df in (staged, events, edits):
                if df is not None:
                    df.unpersist()

    def _merge_films(self, base: dict, events: DataFrame, counts: dict[str, int],
                     small: dict[str, bool]) -> dict[str, Folders]:
        """Write the films that the batch changes, and the genre events merged by now."""
        store, written = self.store, {}
        if not counts[schemas.TARGET_MOVIES] + counts[schemas.TARGET_GENRE]:
            return written
        fresh = events
        if counts[schemas.TARGET_GENRE]:
            fresh, written[GENRE_EVENTS] = self._new_genre_events(base, events)
        keys = events.where(
            F.col("target").isin(schemas.TARGET_MOVIES, schemas.TARGET_GENRE)
        ).select(F.col("key_value").alias("movie_id"))
        ranges = store.touched_ranges("movies", keys, "movie_id", base)
        movies = merge_movies(self._stored("movies", base, ranges), events, small[schemas.TARGET_MOVIES])
        movies = merge_genres(movies, fresh, small[schemas.TARGET_GENRE])
        written["movies"] = store.write_ranges("movies", movies, "movie_id", base, ranges)
        return written

    def _merge_ratings(self, base: dict, events: DataFrame, counts: dict[str, int],
                       small: dict[str, bool]) -> tuple[Folders | None, DataFrame | None]:
        """Write the ratings that the batch changes; also returns their old and their new rows.

        These are few beside the stored ones. They are found once and kept, and stored beside
        the others until they are many; only then are the stored ratings written anew.
        """
        store, few = self.store, small[schemas.TARGET_RATINGS]
        if not counts[schemas.TARGET_RATINGS]:
            return None, None
        keys = rating_changes(events).select("rating_id").distinct()
        ranges = store.touched_ranges("ratings", keys, "rating_id", base)
        named = self._stored("ratings", base, ranges, batch_keys(keys, few))
        edits = rating_edits(named, events, few).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            edits.count()  # its size is then known to the joins below
            if store.has_room_for_edits("ratings", base, ranges):
                return store.write_edits("ratings", edits.select("new.*"), "rating_id", base, ranges), edits
            merged = with_edits(self._stored("ratings", base, ranges), edits.select("rating_id"), edits, few)
            return store.write_ranges("ratings", merged, "rating_id", base, ranges), edits
        except BaseException:
            edits.unpersist()
            raise

    def _stored(self, name: str, manifest: dict, ranges: set[str] | None = None,
                near: DataFrame | None = None) -> DataFrame:
        """A stored table with its event ids; an empty one where nothing is stored yet."""
        stored = self.store.read(name, manifest, ranges, near)
        if stored is None:
            stored = self.store.spark.createDataFrame([], DECLARED[name])
        return with_versions(stored)

    def _new_genre_events(self, base: dict, events: DataFrame) -> tuple[DataFrame, Folders]:
        """Events without the genre events merged before, and the ids of all merged by now."""
        ids = events.where(F.col("target") == schemas.TARGET_GENRE).select("id")
        ranges = self.store.touched_ranges(GENRE_EVENTS, ids, "id", base)
        seen = self.store.read(GENRE_EVENTS, manifest=base, ranges=ranges)
        if seen is not None:
            events = events.join(seen, "id", "left_anti")
            ids = seen.unionByName(ids).distinct()
        return events, self.store.write_ranges(GENRE_EVENTS, ids, "id", base, ranges)


def stream_key(spark: SparkSession, checkpoint: str) -> str:
    """Name of a stream's progress mark: its query id, which Spark keeps in the checkpoint.

    The id outlives restarts, and a new checkpoint at an old path gets a new one,
    so its first batches are not taken for batches already done.
    """
    folder = SharedFolder(spark, checkpoint)
    known = folder.read_json("metadata")["id"] if folder.exists("metadata") else checkpoint
    return f"stream:{known}"


def _quarantine_dir(store: SnapshotStore, stream_key: str) -> str:
    digest = hashlib.sha1(stream_key.encode("utf-8")).hexdigest()[:16]
    return f"{store.root}/quarantine/messages-{digest}"


def _first_complete(store: SnapshotStore, folder: str, batch_dir: str) -> str | None:
    attempts = SharedFolder(store.spark, f"{folder}/{batch_dir}")
    for name in attempts.names():
        if name.startswith("attempt=") and attempts.exists(f"{name}/_SUCCESS"):
            return f"{folder}/{batch_dir}/{name}"
    return None


def quarantine_batch(store: SnapshotStore, stream_key: str, batch_id: int,
                     rejects: DataFrame) -> None:
    """Keep a batch's unreadable messages in an append-only folder per batch id.

    Each attempt writes its own folder; a batch replayed after a failure finds
    a complete attempt and writes nothing again.
    """
    folder = _quarantine_dir(store, stream_key)
    batch_dir = f"batch_id={batch_id}"
    if _first_complete(store, folder, batch_dir) is None:
        rejects.write.mode("errorifexists").parquet(
            f"{folder}/{batch_dir}/attempt={uuid.uuid4().hex[:12]}"
        )


def read_quarantine(store: SnapshotStore, checkpoint: str) -> DataFrame:
    """All messages the stream with this checkpoint set aside, for committed batches."""
    spark = store.spark
    key = stream_key(spark, checkpoint)
    last = store.mark(key)
    folder = _quarantine_dir(store, key)
    paths = []
    if last is not None:
        for name in SharedFolder(spark, folder).names():
            if name.startswith("batch_id=") and int(name.split("=", 1)[1]) <= last:
                path = _first_complete(store, folder, name)
                if path is not None:
                    paths.append(path)
    if not paths:
        return spark.createDataFrame([], schemas.MESSAGES)
    return spark.read.schema(schemas.MESSAGES).parquet(*paths)


def run_change_stream(messages: DataFrame, store: SnapshotStore, checkpoint: str,
                        available_now: bool = True,
                        trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
                        reports: Sequence[Callable] = ()) -> StreamingQuery:
    """Start merging a message stream into ``store``.

    ``available_now`` drains all available input and stops; otherwise a batch
    runs every ``trigger_seconds``. ``reports`` are tables to keep current beside
    the insights (see :class:`BatchMerger`).
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        BatchMerger(store, stream_key(store.spark, checkpoint), reports=reports)(batch, batch_id)

    writer = messages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


# Equivalent SQL (DuckDB): the stream's outcome equals one batch of every
# distinct valid message applied to the stored tables.

def _stream_outcome_sql(result: str) -> str:
    from reelstats.operators.merge import apply_changes_sql
    from reelstats.sources.messages import PARSED_MESSAGES_CTE

    return f"""
WITH {PARSED_MESSAGES_CTE},
stream_events AS (
    SELECT id, target, operation, key_value, payload FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY target DESC, operation DESC,
                                     key_value DESC, payload DESC) AS _dup
        FROM parsed_messages)
    WHERE _dup = 1
)
SELECT * FROM ({apply_changes_sql('movies', 'ratings', 'stream_events', result)})
"""


STREAM_CHANGES_SQL = _stream_outcome_sql("movies")
STREAM_CHANGES_RATINGS_SQL = _stream_outcome_sql("ratings")


def _read_change_stream_sql() -> str:
    from reelstats.sources.messages import PARSE_CHANGES_SQL

    return PARSE_CHANGES_SQL


READ_CHANGE_STREAM_SQL = _read_change_stream_sql()
