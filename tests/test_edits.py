"""Previews of a load, corrections and deletions in the source, and the weekly chart."""

import pytest
from pyspark.sql import functions as F

from reelstats import jobs, schemas
from reelstats.operators import insights as ins
from reelstats.plans import bulk, chart
from reelstats.plans.follow import follow_source
from reelstats.plans.preview import preview_load
from reelstats.plans.sync import sync_source
from reelstats.sources.files import SharedFolder
from reelstats.sources.tables import read_source, read_table
from reelstats.streaming import change_stream as cs
from tests.fixture import source_tables


def values(store):
    """(insight, group) -> value, as stored."""
    stored = {n: store.read(n).select(*df.columns) for n, df in ins.compute_insights(store.read("movies"), store.read("ratings")).items()}
    return {(r.insight, r.group_key): r.value for r in ins.insight_rows(stored).collect()}


def test_a_preview_tells_what_the_load_then_changes(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    lines = read_table(spark, folder, "export_lines")
    store = bulk.new_store(spark, scratch, f"{folder}/movies.parquet", f"{folder}/ratings.parquet")
    bulk.refresh_insights(store)
    before = values(store)
    preview = {(r.insight, r.group_key): (r.before, r.after) for r in jobs.preview_load(spark, folder).collect()}
    bulk.bulk_ingest(store, lines)
    after = values(store)
    missing = object()
    want = {}
    for group in before.keys() | after.keys():
        old, new = before.get(group, missing), after.get(group, missing)
        if missing in (old, new) or (old is None) != (new is None) or (old is not None and old != pytest.approx(new, rel=1e-9)):
            want[group] = tuple(None if v is missing else v for v in (old, new))
    assert preview == want and want
    movies, ratings = store.read("movies"), store.read("ratings")
    again = preview_load(movies.select(*schemas.MOVIE_COLUMNS), ratings.select(*schemas.RATING_COLUMNS), lines)
    assert again.collect() == []


def stored_rows(store):
    tables = [("movies", schemas.MOVIE_COLUMNS), ("ratings", schemas.RATING_COLUMNS)]
    return {(n, r[0]): str(r) for n, columns in tables for r in store.read(n).select(*columns).collect()}


def test_a_synced_store_equals_a_first_load_of_the_edited_source(spark, data_root, scratch):
    src = read_source(spark, f"{data_root}/odd")
    kept = F.col("id") % 3 != 0
    edited = src | {
        "src_movies": src["src_movies"].where(F.col("id") % 4 != 0).withColumn("title", F.when(kept, F.col("title")).otherwise("New title")),
        "src_movie_ratings": src["src_movie_ratings"].where(kept),
    }

    def loaded(source, name):
        store = bulk.new_store(spark, f"{scratch}/{name}")
        bulk.bulk_ingest(store, spark.read.schema(schemas.LINES).text(bulk.export_snapshot(source, f"{scratch}/{name}-lines")[0]))
        return store

    store, want = loaded(src, "synced"), loaded(edited, "fresh")
    before, after = stored_rows(store), stored_rows(want)
    changes = {(r.table_name, r.row_key): r.change for r in sync_source(store, edited, scratch).collect()}
    assert stored_rows(store) == after
    assert changes == {
        k: "added" if k not in before else "removed" if k not in after else "replaced"
        for k in before.keys() | after.keys() if before.get(k) != after.get(k)
    }
    assert {"removed", "replaced"} <= set(changes.values())
    assert values(store) == pytest.approx(values(want))
    commits = len(store.manifests())
    assert sync_source(store, edited, scratch).collect() == [] and len(store.manifests()) == commits
    assert sync_source(store, src, scratch).where("change = 'added'").count() > 0
    assert stored_rows(store) == before


def test_the_weekly_chart_follows_every_batch(spark, scratch):
    store = bulk.new_store(spark, scratch)
    merger = cs.BatchMerger(store, "stream:test", reports=[lambda *a: chart.update_chart(*a, n=2)])
    week, sunday = 7 * 86400, 3 * 86400 + 86399  # 1970 began on a Thursday
    batches = [
        [("MOVIES", 1, "One,2001"), ("MOVIES", 2, "Two,2002"), ("MOVIE_RATINGS", 10, f"1,5,{sunday}"), ("MOVIE_RATINGS", 11, f"2,x,{sunday + 1}")],
        [("MOVIE_RATINGS", 12, f"3,5,{sunday + week}"), ("MOVIE_RATINGS", 13, f"3,5,{sunday + week}")],  # the film comes later
        [("MOVIES", 3, "Three,2003"), ("MOVIES", 1, "One again,2001")],
        [("MOVIE_RATINGS", 10, f"2,5,{sunday + 1}"), ("MOVIE_RATINGS", 14, f"1,5,{sunday + 1}")],  # one changes film and week
    ]
    number = 0
    for batch_id, batch in enumerate(batches):
        events = []
        for target, key, payload in batch:
            number += 1
            events.append((f'"{number}"|"{target}"|"I"|"{key}"|"{payload}"',))
        messages = spark.createDataFrame(events, "value string").withColumn("arrived_at", F.current_timestamp())
        merger(messages, batch_id)
        whole = chart.rank_weeks(chart.weekly_counts(store.read("ratings")), store.read("movies"), 2)
        got = store.read(chart.CHART)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))
    found = [(str(r.week), r.position, r.title, r.num_ratings) for r in chart.read_chart(store).sort("week", "position").collect()]
    assert found == [("1970-01-05", 1, "Two", 2), ("1970-01-05", 2, "Three", 2)]


def test_exports_read_by_the_same_job_only_are_compressed(spark, scratch):
    src = source_tables(spark)
    follow_source(spark, src | {"src_movie_ratings": src["src_movie_ratings"].where("id % 5 <> 0")}, src, scratch)
    sync_source(bulk.new_store(spark, f"{scratch}/synced"), src, scratch)
    folders = [f"{scratch}/{n}/export/kind=lines" for n in SharedFolder(spark, scratch).names() if n.startswith("sync-")]
    for folder in [*folders, f"{scratch}/export/kind=lines"]:
        written = [n for n in SharedFolder(spark, folder).names() if n.startswith("part-")]
        assert written and all(n.endswith(".txt.gz") for n in written)
    assert len(folders) == 1


def test_a_batch_opens_the_stored_ratings_once(spark, scratch, monkeypatch):
    store = bulk.new_store(spark, scratch)
    merger, opened, read = cs.BatchMerger(store, "stream:test"), [], store.read
    monkeypatch.setattr(store, "read", lambda name, *a, **k: opened.append(name) or read(name, *a, **k))
    for batch_id, score in enumerate([5, 7]):
        opened.clear()
        events = [f'"{10 * batch_id + 1}"|"MOVIES"|"I"|"1"|"One,2001"', f'"{10 * batch_id + 2}"|"MOVIE_RATINGS"|"I"|"3"|"1,{score},0"']
        messages = spark.createDataFrame([(e,) for e in events], "value string").withColumn("arrived_at", F.current_timestamp())
        merger(messages, batch_id)
    assert opened.count("ratings") == 1
    assert [(r.rating_id, r.rating_value) for r in read("ratings").collect()] == [(3, 7)]
    assert values(store)["average_by_year", "1970"] == 7
