"""Several writers on one store, late deliveries, restarts and extreme times."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from reelstats import jobs, schemas
from reelstats.operators import insights as ins
from reelstats.operators.changes import movie_changes, rating_changes
from reelstats.operators.extract import settle_movies
from reelstats.operators.merge import apply_changes, merge_ratings
from reelstats.plans import bulk, refresh
from reelstats.session import local_os_path
from reelstats.sources import store as store_module
from reelstats.sources.export_file import parse_export_lines
from reelstats.sources.messages import encode_changes, parse_changes
from reelstats.sources.tables import read_table
from reelstats.streaming import change_stream as cs
from reelstats.streaming.relay import relay_changes

LINE = "{movie}|Film {movie}|2001|Drama|{rating}|{score}|fine|1400000000"


def lines(spark, *rows):
    return spark.createDataFrame([(LINE.format(movie=m, rating=r, score=s),) for m, r, s in rows], schemas.LINES)


def events(spark, *rows):
    return spark.createDataFrame(rows, "id long, target string, operation string, key_value long, payload string")


def messages(spark, *rows):
    return encode_changes(events(spark, *rows)).select("value", F.current_timestamp().alias("arrived_at"))


def scores(store):
    return {r.rating_id: r.rating_value for r in store.read("ratings").collect()}


def test_a_load_keeps_what_another_writer_commits_meanwhile(spark, scratch):
    store = bulk.new_store(spark, scratch)
    bulk.bulk_ingest(store, lines(spark, (1, 1, 5)))
    runs = []

    def slow_load(base):
        result = bulk._load(store, base, lines(spark, (1, 2, 6)), 5)
        runs.append(base["seq"])
        if len(runs) == 1:  # another load commits before this one does
            bulk.bulk_ingest(store, lines(spark, (1, 3, 7)))
        return result

    store.update(slow_load)
    assert scores(store) == {1: 5, 2: 6, 3: 7}
    assert len(runs) == 2 and runs[0] < runs[1]


def test_an_event_delivered_again_does_not_undo_a_load(spark, scratch):
    store = bulk.new_store(spark, scratch)
    bulk.bulk_ingest(store, lines(spark, (1, 1, 5)))
    merger = cs.BatchMerger(store, "stream:test")
    event = (500, "MOVIE_RATINGS", "I", 1, "1,2,1400000000")
    merger(messages(spark, event), 0)
    assert scores(store) == {1: 2}
    bulk.bulk_ingest(store, lines(spark, (1, 1, 9)))
    merger(messages(spark, event), 1)
    assert scores(store) == {1: 9}
    merger(messages(spark, (501, "MOVIE_RATINGS", "I", 1, "1,3,1400000000")), 2)
    assert scores(store) == {1: 3}


def test_a_new_checkpoint_at_an_old_path_loses_nothing(spark, scratch):
    store = bulk.new_store(spark, f"{scratch}/store")
    checkpoint = f"{scratch}/checkpoint"
    for n in (1, 2):
        inbox = f"{scratch}/inbox-{n}"
        messages(spark, (n, "MOVIES", "I", n, f"Film {n},2001")).write.parquet(inbox)
        cs.run_change_stream(cs.read_change_stream(spark, inbox), store, checkpoint).awaitTermination()
        os.rename(local_os_path(checkpoint), local_os_path(f"{checkpoint}-{n}"))
    assert {r.movie_id for r in store.read("movies").collect()} == {1, 2}


def rows_of(df):
    return sorted(map(str, df.collect()))


def assert_insights_are_current(store):
    """Every stored insight equals one worked out from the whole stored tables."""
    for name, df in ins.compute_insights(store.read("movies"), store.read("ratings")).items():
        assert rows_of(df) == rows_of(store.read(name).select(*df.columns)), name


def test_a_batch_rewrites_only_the_key_ranges_it_touches(spark, scratch, monkeypatch):
    monkeypatch.setattr(store_module, "RANGE_ROWS", 50)
    rng = random.Random(3)
    ids = [rng.randrange(-(2**63), 2**63) for _ in range(600)]  # spread over all 64 bits
    store = bulk.new_store(spark, scratch)
    bulk.bulk_ingest(store, lines(spark, *[(i % 90, r, i % 10) for i, r in enumerate(ids)]))
    before = store.latest()["tables"]["ratings"]
    assert 8 <= len(before) <= 12
    sizes = [spark.read.parquet(folder).count() for folder in before.values()]
    assert sum(sizes) == 600 and max(sizes) < 100
    merger = cs.BatchMerger(store, "stream:test")
    merger(messages(spark, (1, "MOVIE_RATINGS", "I", ids[0], "1,2,1400000000"),
                    (2, "MOVIE_RATINGS", "I", ids[0] + 1, "1,3,1400000000")), 0)
    after = store.latest()["tables"]["ratings"]
    assert set(after) == set(before) and sum(after[n] != before[n] for n in after) <= 2
    assert scores(store) == {r: i % 10 for i, r in enumerate(ids)} | {ids[0]: 2, ids[0] + 1: 3}
    assert_insights_are_current(store)


def test_a_range_that_has_outgrown_its_size_is_cut_and_an_empty_one_goes(spark, scratch, monkeypatch):
    store = bulk.new_store(spark, scratch)
    bulk.bulk_ingest(store, lines(spark, *[(1, r, 5) for r in range(300)]))
    assert len(store.latest()["tables"]["ratings"]) == 1
    monkeypatch.setattr(store_module, "RANGE_ROWS", 100)
    monkeypatch.setattr(store_module, "RANGE_BYTES", 1)
    bulk.bulk_ingest(store, lines(spark, (1, 300, 6)))
    held = store.latest()["tables"]["ratings"]
    assert len(held) == 3
    monkeypatch.undo()
    base = store.latest()
    keys = spark.range(100, 200).withColumnRenamed("id", "rating_id")
    ranges = store.touched_ranges("ratings", keys, "rating_id", base)
    left = store.read("ratings", base, ranges).join(keys, "rating_id", "left_anti")
    store.commit({"ratings": store.write_ranges("ratings", left, "rating_id", base, ranges)}, base=base)
    assert sorted(scores(store)) == [*range(100), *range(200, 301)]


def test_few_edits_are_kept_beside_the_stored_rows_and_many_written_into_them(spark, scratch, monkeypatch):
    store = bulk.new_store(spark, scratch)
    bulk.bulk_ingest(store, lines(spark, *[(r % 9, r, 5) for r in range(300)]))
    want, start = dict.fromkeys(range(300), 5), store.latest()["tables"]
    merger = cs.BatchMerger(store, "stream:test")
    for n, share in enumerate([1e9, 1e9, 0]):
        monkeypatch.setattr(store_module, "EDITS_SHARE", share)
        monkeypatch.setattr(refresh, "EDITS_SHARE", share)
        edited = {7: n, 8 + n: 9, 500 + n: 1}
        merger(messages(spark, *[(10 * n + i, "MOVIE_RATINGS", "I", r, f"{n},{s},1400000000")
                                 for i, (r, s) in enumerate(edited.items(), 1)]), n)
        want |= edited
        assert scores(store) == want and store.read("ratings").count() == len(want)
        assert_insights_are_current(store)
        held = store.latest()["tables"]
        (before,), (after,) = start["ratings"].values(), held["ratings"].values()
        assert (after["rows"] == before if share else isinstance(after, str)), n
        assert (held[refresh.TOTALS] == start[refresh.TOTALS]) == (len(held[refresh.CHANGES]) > 0) == bool(share)


def test_insights_follow_every_batch_and_load(spark, scratch):
    """Films move between groups, groups vanish, ratings change film, another job writes in between."""
    store = bulk.new_store(spark, scratch)
    bulk.bulk_ingest(store, lines(spark, *[(m, 10 * m + i, i) for m in range(1, 5) for i in range(7)]))
    assert_insights_are_current(store)
    merger = cs.BatchMerger(store, "stream:test")
    batches = [
        [(1, "MOVIES", "I", 1, "Renamed,1987"), (2, "MOVIE_GENRE", "I", 1, "Crime"), (3, "MOVIE_GENRE", "I", 77, "Crime")],
        [(4, "MOVIE_RATINGS", "I", 10, "2,9,1500000000"), (5, "MOVIE_RATINGS", "I", 999, "77,4,0")],
        [(6, "MOVIE_RATINGS", "I", r, "88,1,1400000000") for r in range(20, 27)],
        [(7, "MOVIES", "I", 88, "Late film,n/a"), (8, "MOVIE_RATINGS", "I", 999, "88,x,0")],
    ]
    untouched = store.latest()["tables"]
    for n, batch in enumerate(batches):
        merger(messages(spark, *batch), n)
        assert_insights_are_current(store)
    assert store.latest()["tables"] != untouched
    merged = merge_ratings(store.read("ratings"), events(spark, (9, "MOVIE_RATINGS", "I", 30, "1,1,1400000000")))
    store.commit({"ratings": store.write_table("ratings", merged)})  # a job that leaves the insights as they were
    merger(messages(spark, (10, "MOVIE_RATINGS", "I", 31, "1,1,1400000000")), len(batches))
    assert_insights_are_current(store)
    bulk.bulk_ingest(store, lines(spark, (1, 10, 3), (5, 11, 4)))
    assert_insights_are_current(store)


def _after_reload(spark, folder):
    """Films after messages, a load and more messages, one event at a time."""
    films = {r.movie_id: [r.title, r.year, r.genres] for r in read_table(spark, folder, "movies").collect()}
    last, merged = {}, set()
    received = read_table(spark, folder, "change_messages")
    early = F.col("arrived_at") < F.lit("2023-07-01").cast("timestamp")

    def merge(part):
        found = cs.distinct_events(parse_changes(part)[0])
        for r in movie_changes(found).collect():
            if r.id > last.get(r.movie_id, -(2**63)):
                last[r.movie_id] = r.id
                films.setdefault(r.movie_id, [None, None, None])[:2] = r.title, r.year
        for r in found.where("target = 'MOVIE_GENRE'").collect():
            if r.id not in merged:
                merged.add(r.id)
                film = films.setdefault(r.key_value, [None, None, None])
                film[2] = sorted({*(film[2] or []), r.payload})

    merge(received.where(early))
    loaded = settle_movies(parse_export_lines(read_table(spark, folder, "export_lines"))[0])
    films |= {r.movie_id: [r.title, r.year, r.genres] for r in loaded.collect()}
    merge(received.where(~early))
    return sorted(str((k, *v)) for k, v in films.items())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_a_load_while_the_stream_is_under_way(spark, data_root, name):
    got = jobs.reload_during_stream(spark, f"{data_root}/{name}").collect()
    assert sorted(str(tuple(r)) for r in got) == _after_reload(spark, f"{data_root}/{name}")


def test_the_stream_reads_every_relayed_message(spark, scratch):
    log = events(spark, *[(i, "MOVIES", "I", i, f"Film {i},2001") for i in range(1, 41)])
    assert relay_changes(log, f"{scratch}/outbox", f"{scratch}/state", page_size=10, max_pages=1) == 40
    query = cs.start_parsing_stream(
        cs.read_change_stream(spark, f"{scratch}/outbox"), f"{scratch}/parsed", f"{scratch}/checkpoint"
    )
    query.awaitTermination()
    assert cs.read_parsed_output(spark, f"{scratch}/parsed")[0].count() == 40


@pytest.mark.parametrize("seconds", [-(2**63), 2**63 - 1])
def test_times_beyond_any_timestamp_are_null(spark, seconds, scratch):
    line = LINE.format(movie=1, rating=1, score=5).replace("1400000000", str(seconds))
    rows = parse_export_lines(spark.createDataFrame([(line,)], schemas.LINES))[0]
    assert [r.rated_at for r in rows.collect()] == [None]
    event = (1, "MOVIE_RATINGS", "I", 1, f"1,2,{seconds}")
    assert [r.rated_at for r in rating_changes(events(spark, event)).collect()] == [None]
    store = bulk.new_store(spark, scratch)
    cs.BatchMerger(store, "stream:test")(messages(spark, event), 0)
    assert [r.rated_at for r in store.read("ratings").collect()] == [None]


def test_building_a_merge_starts_no_job_and_both_joins_agree(spark, data_root):
    folder = f"{data_root}/sf0.001"
    movies, ratings, changes = (read_table(spark, folder, n) for n in ("movies", "ratings", "changes"))
    spark.sparkContext.setJobGroup("merge-plan", "building only")
    apply_changes(movies, ratings, changes)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("merge-plan")
    found = [sorted(map(str, merge_ratings(ratings, changes, b).collect())) for b in (True, False)]
    assert found[0] == found[1]


def test_insights_read_back_and_published(spark, data_root):
    folder = f"{data_root}/odd"
    movies, ratings = read_table(spark, folder, "movies"), read_table(spark, folder, "ratings")
    want = {tuple(r)[:3] for r in ins.insight_rows(ins.compute_insights(movies, ratings)).collect()}
    published = jobs.export_json(spark, folder).collect()
    assert {tuple(r)[:3] for r in published} == want and len(published) == len(want)
    film = next(json.loads(r.record) for r in published if r.insight == "best_movies")
    assert set(film) == {"id", "title", "year", "genres", "average"}
    loaded = jobs.read_insight(spark, folder)
    after_load = ins.compute_insights(movies.limit(0).unionByName(movies), jobs.bulk_ingest(spark, folder))
    years = {(r.year, r.average) for r in after_load["average_by_year"].collect()}
    assert {r.group_key for r in loaded.where("insight = 'average_by_year'").collect()} >= {str(y) for y, _ in years if y}
