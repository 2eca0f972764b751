"""The change stream over several micro-batches, out of order, with repeats
and restarts; the parsing stream; and the relay's resumable cursor."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators.insights import compute_insights
from reelstats.operators.merge import apply_changes
from reelstats.plans import bulk
from reelstats.session import local_os_path
from reelstats.sources.messages import parse_changes
from reelstats.sources.tables import read_table
from reelstats.streaming import change_stream as cs
from reelstats.streaming.relay import read_page_cursors, read_relayed, relay_changes, relay_round, RelayState
from tests.compare import same_rows, spark_rows


def _stage(spark, messages, folder, parts, reverse=False):
    """Write messages as ``parts`` files in arrival order, each newer than the last."""
    import os

    folder = local_os_path(folder)

    ranked = messages.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("arrived_at", "value")))
    order = list(range(1, parts + 1))
    if reverse:
        order.reverse()
    for i, p in enumerate(order):
        out = f"{folder}/part-{i:03d}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        files = [f for f in os.listdir(out) if f.endswith(".parquet")]
        for f in files:
            os.rename(f"{out}/{f}", f"{folder}/batch-{i:03d}.parquet")
            os.utime(f"{folder}/batch-{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def _expected(spark, folder):
    movies = read_table(spark, folder, "movies")
    ratings = read_table(spark, folder, "ratings")
    events, _ = parse_changes(read_table(spark, folder, "change_messages"))
    return apply_changes(movies, ratings, cs.distinct_events(events))


def _run(spark, folder, inbox, work, max_files=1):
    store = bulk.new_store(spark, f"{work}/store", f"{folder}/movies.parquet",
                           f"{folder}/ratings.parquet")
    stream = cs.read_change_stream(spark, f"{inbox}/*.parquet", max_files_per_trigger=max_files)
    cs.run_change_stream(stream, store, f"{work}/checkpoint").awaitTermination()
    return store


def test_stream_equals_one_batch_whatever_the_order(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    messages = read_table(spark, folder, "change_messages")
    want_m, want_r = _expected(spark, folder)
    want_m = spark_rows(want_m.select(*schemas.MOVIE_COLUMNS))
    want_r = spark_rows(want_r.select(*schemas.RATING_COLUMNS))
    for reverse in (False, True):
        inbox = f"{scratch}/inbox-{reverse}"
        _stage(spark, messages, inbox, 4, reverse=reverse)
        store = _run(spark, folder, inbox, f"{scratch}/run-{reverse}")
        commits = store.manifests()
        assert len(commits) == 5
        assert same_rows(want_m, spark_rows(store.read("movies").select(*schemas.MOVIE_COLUMNS)))
        assert same_rows(want_r, spark_rows(store.read("ratings").select(*schemas.RATING_COLUMNS)))
        # Every unreadable message of every batch is quarantined once.
        _, want_rejects = parse_changes(messages)
        got_rejects = cs.read_quarantine(store, f"{scratch}/run-{reverse}/checkpoint")
        assert same_rows(spark_rows(want_rejects), spark_rows(got_rejects))
        # Insights kept up to date batch by batch equal a full recompute.
        full = compute_insights(store.read("movies"), store.read("ratings"))
        for name, df in full.items():
            assert same_rows(spark_rows(df), spark_rows(store.read(name))), name


def test_stream_restart_and_replayed_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    messages = read_table(spark, folder, "change_messages")
    staged = f"{scratch}/staged"
    _stage(spark, messages, staged, 4)
    inbox = f"{scratch}/inbox"
    import os
    import shutil

    os.makedirs(local_os_path(inbox))
    for i in range(2):
        shutil.copy2(f"{local_os_path(staged)}/batch-{i:03d}.parquet", local_os_path(inbox))
    store = _run(spark, folder, inbox, f"{scratch}/run")
    assert len(store.manifests()) == 3
    for i in range(2, 4):
        shutil.copy2(f"{local_os_path(staged)}/batch-{i:03d}.parquet", local_os_path(inbox))
    store = _run(spark, folder, inbox, f"{scratch}/run")
    assert len(store.manifests()) == 5
    # A batch delivered again after its commit is skipped.
    merger = cs.BatchMerger(store, cs.stream_key(spark, f"{scratch}/run/checkpoint"))
    merger(spark.read.parquet(f"{staged}/batch-000.parquet"), 0)
    assert len(store.manifests()) == 5
    want_m, _ = _expected(spark, folder)
    assert same_rows(spark_rows(want_m.select(*schemas.MOVIE_COLUMNS)),
                     spark_rows(store.read("movies").select(*schemas.MOVIE_COLUMNS)))


def test_empty_batch_is_skipped(spark, scratch):
    store = bulk.new_store(spark, scratch)
    merger = cs.BatchMerger(store, "stream:test")
    merger(spark.createDataFrame([], schemas.MESSAGES), 0)
    assert store.latest() is None


def test_parsing_stream_exactly_once(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    messages = read_table(spark, folder, "change_messages")
    _stage(spark, messages, f"{scratch}/inbox", 3)
    for _ in range(2):
        stream = cs.read_change_stream(spark, f"{scratch}/inbox/*.parquet", max_files_per_trigger=1)
        cs.start_parsing_stream(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    events, rejects = cs.read_parsed_output(spark, f"{scratch}/out")
    want_e, want_r = parse_changes(messages)
    assert same_rows(spark_rows(events), spark_rows(want_e))
    assert same_rows(spark_rows(rejects), spark_rows(want_r))


def test_relay_pages_survive_stops(spark, data_root, scratch):
    changes = read_table(spark, f"{data_root}/sf0.001", "changes")
    relay_changes(changes, f"{scratch}/all/outbox", f"{scratch}/all/state", page_size=70)
    whole = spark_rows(read_relayed(spark, f"{scratch}/all/state").select("id", "page", "value"))
    # One page per round, with a stop after publishing but before the cursor is
    # saved, and another after writing but before publishing.
    state = RelayState(spark, f"{scratch}/step/state")
    original = state.record
    state.record = lambda *a, **k: None
    relay_round(changes, f"{scratch}/step/outbox", state, page_size=70, max_pages=1)
    state.record = original
    relay_round(changes, f"{scratch}/step/outbox", state, page_size=70, max_pages=1)
    import reelstats.sources.files as files

    moving = files.SharedFolder.move_into
    files.SharedFolder.move_into = lambda self, source, name: (_ for _ in ()).throw(
        RuntimeError("stopped before publishing"))
    with pytest.raises(RuntimeError):
        relay_round(changes, f"{scratch}/step/outbox", state, page_size=70, max_pages=1)
    files.SharedFolder.move_into = moving
    while relay_round(changes, f"{scratch}/step/outbox", state, page_size=70, max_pages=1):
        pass
    stepped = spark_rows(read_relayed(spark, f"{scratch}/step/state").select("id", "page", "value"))
    assert same_rows(whole, stepped)
    assert len(whole) == changes.count()
    assert max(r[1] for r in whole) == -(-changes.count() // 70)
    ends = {}
    for id_, page, _ in whole:
        ends[page] = max(id_, ends.get(page, id_))
    for run in ("all", "step"):
        cursors = read_page_cursors(spark, f"{scratch}/{run}/state").collect()
        assert {r.page: r.cursor for r in cursors} == ends


def test_bulk_load_between_stream_batches_keeps_insights_exact(spark, data_root, scratch):
    import os
    import shutil

    folder = f"{data_root}/sf0.001"
    messages = read_table(spark, folder, "change_messages")
    staged = f"{scratch}/staged"
    _stage(spark, messages, staged, 4)
    inbox = f"{scratch}/inbox"
    os.makedirs(local_os_path(inbox))
    for i in range(2):
        shutil.copy2(f"{local_os_path(staged)}/batch-{i:03d}.parquet", local_os_path(inbox))
    store = _run(spark, folder, inbox, f"{scratch}/run")
    bulk.bulk_ingest(store, read_table(spark, folder, "export_lines"))
    for i in range(2, 4):
        shutil.copy2(f"{local_os_path(staged)}/batch-{i:03d}.parquet", local_os_path(inbox))
    store = _run(spark, folder, inbox, f"{scratch}/run")
    full = compute_insights(store.read("movies"), store.read("ratings"))
    for name, df in full.items():
        assert same_rows(spark_rows(df), spark_rows(store.read(name))), name


def test_relay_then_stream_equals_one_batch(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    changes = read_table(spark, folder, "changes")
    relay_changes(changes, f"{scratch}/outbox", f"{scratch}/state", max_pages=2)
    store = bulk.new_store(spark, f"{scratch}/store", f"{folder}/movies.parquet",
                           f"{folder}/ratings.parquet")
    stream = cs.read_change_stream(spark, f"{scratch}/outbox/*", max_files_per_trigger=8)
    cs.run_change_stream(stream, store, f"{scratch}/checkpoint").awaitTermination()
    # Relayed messages carry every log row except those with no key or an
    # empty payload, which the parser sets aside.
    relayable = changes.where(F.col("key_value").isNotNull() & (F.col("payload") != ""))
    want_m, want_r = apply_changes(read_table(spark, folder, "movies"),
                                   read_table(spark, folder, "ratings"), relayable)
    assert same_rows(spark_rows(want_m.select(*schemas.MOVIE_COLUMNS)),
                     spark_rows(store.read("movies").select(*schemas.MOVIE_COLUMNS)))
    assert same_rows(spark_rows(want_r.select(*schemas.RATING_COLUMNS)),
                     spark_rows(store.read("ratings").select(*schemas.RATING_COLUMNS)))


def test_text_message_stream(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    messages = read_table(spark, folder, "change_messages")
    # Plain text files hold one message per line; keep lines without line breaks.
    lines = messages.where(~F.col("value").rlike("[\\r\\n]")).select("value")
    lines.coalesce(2).write.text(f"{scratch}/inbox")
    stream = cs.read_change_stream(spark, f"{scratch}/inbox", max_files_per_trigger=1, fmt="text")
    cs.start_parsing_stream(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    events, _ = cs.read_parsed_output(spark, f"{scratch}/out")
    want, _ = parse_changes(lines.withColumn("arrived_at", F.current_timestamp()))
    assert same_rows(spark_rows(events), spark_rows(want))


def test_processing_time_trigger(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    messages = read_table(spark, folder, "change_messages")
    _stage(spark, messages, f"{scratch}/inbox", 2)
    store = bulk.new_store(spark, f"{scratch}/store", f"{folder}/movies.parquet",
                           f"{folder}/ratings.parquet")
    stream = cs.read_change_stream(spark, f"{scratch}/inbox/*.parquet")
    query = cs.run_change_stream(stream, store, f"{scratch}/ck", available_now=False,
                                 trigger_seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    want_m, _ = _expected(spark, folder)
    assert same_rows(spark_rows(want_m.select(*schemas.MOVIE_COLUMNS)),
                     spark_rows(store.read("movies").select(*schemas.MOVIE_COLUMNS)))


def test_relay_picks_up_rows_appended_later(spark, data_root, scratch):
    changes = read_table(spark, f"{data_root}/sf0.001", "changes")
    ids = sorted(r.id for r in changes.select("id").collect())
    middle = ids[len(ids) // 2]
    log = f"{scratch}/log"
    changes.where(F.col("id") < middle).write.parquet(log)
    relay_changes(spark.read.parquet(log), f"{scratch}/outbox", f"{scratch}/state", page_size=60)
    changes.where(F.col("id") >= middle).write.mode("append").parquet(log)
    relay_changes(spark.read.parquet(log), f"{scratch}/outbox", f"{scratch}/state", page_size=60)
    got = spark_rows(read_relayed(spark, f"{scratch}/state").select("id", "page", "value"))
    relay_changes(changes, f"{scratch}/once/outbox", f"{scratch}/once/state", page_size=60)
    want = spark_rows(read_relayed(spark, f"{scratch}/once/state").select("id", "page", "value"))
    assert same_rows(got, want)


def test_batches_rewrite_only_the_tables_they_change(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    messages = read_table(spark, folder, "change_messages")
    events, _ = parse_changes(messages)
    ids = {
        t: [r.id for r in events.where(F.col("target") == t).select("id").collect()]
        for t in ("MOVIE_RATINGS", "MOVIES")
    }
    first_id = F.regexp_extract("value", r'^"?(-?[0-9]+)', 1).try_cast("bigint")
    only_ratings = messages.where(first_id.isin(ids["MOVIE_RATINGS"]))
    only_films = messages.where(first_id.isin(ids["MOVIES"]))
    # Made-up unreadable messages for the third batch.
    junk = spark.createDataFrame([("x|y", dt.datetime(2024, 1, 1)), ("", dt.datetime(2024, 1, 1))],
                                 schemas.MESSAGES)
    store = bulk.new_store(spark, f"{scratch}/store", f"{folder}/movies.parquet",
                           f"{folder}/ratings.parquet")
    merger = cs.BatchMerger(store, "stream:test")
    start = store.latest()["tables"]
    merger(only_ratings, 0)
    after_ratings = store.latest()["tables"]
    assert after_ratings["movies"] == start["movies"] and after_ratings["ratings"] != start["ratings"]
    merger(only_films, 1)
    after_films = store.latest()["tables"]
    assert after_films["ratings"] == after_ratings["ratings"]
    assert after_films["movies"] != after_ratings["movies"]
    merger(junk, 2)
    assert store.latest()["tables"] == after_films
    assert cs.read_quarantine(store, "test").count() >= 2
    full = compute_insights(store.read("movies"), store.read("ratings"))
    for name, df in full.items():
        assert same_rows(spark_rows(df), spark_rows(store.read(name))), name
