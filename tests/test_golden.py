"""The hand-made catalogue through bulk load, one batch of changes, and the
stored and live questions, with answers worked out by hand."""

import json

import pytest

from reelstats.operators import insights as ins
from reelstats.operators import live as lv
from reelstats.operators.facts import movie_year_totals
from reelstats.operators.merge import apply_changes
from reelstats.plans import bulk
from reelstats.sources.store import SnapshotStore
from tests.fixture import as_map, batch, source_tables

STORED_AFTER_LOAD = {
    "best_movies": {1: 9.0, 2: 9.0, 4: 3.5},
    "best_genres": {"Comedy": 10.0, "Drama": 9.2941, "Crime": 9.0, "": 3.5},
    "movies_by_year": {1994: 1, 1999: 1, 2000: 1, 2009: 1},
    "movies_by_decade": {200: 2, 199: 2},
    "average_by_year": {2013: 8.0, 2014: 7.5455},
    "movies_by_genre": {"Drama": 3, "Comedy": 1, "Crime": 1, "": 1},
}
STORED_AFTER_BATCH = {
    "best_movies": {3: 9.5, 1: 9.0, 2: 9.0, 4: 3.5},
    "best_genres": {"Comedy": 9.5, "Drama": 9.1667, "Crime": 9.0, "": 3.5},
    "movies_by_year": {1994: 1, 1999: 1, 2000: 1, 2009: 1},
    "movies_by_decade": {200: 2, 199: 2},
    "average_by_year": {2013: 8.0, 2014: 7.5455, 2015: 7.0},
    "movies_by_genre": {"Drama": 3, "Comedy": 1, "Crime": 1, "": 1},
}
LIVE_AFTER_BATCH = {
    "best_movies": {3: 9.5, 2: 9.0, 1: 9.0, 4: 3.5},
    "best_genres": {"Comedy": 9.5, "Drama": 9.1667, "Crime": 9.0, None: 4.0},
    "movies_by_year": {1994: 1, 1999: 1, 2000: 1, 2009: 1, 2015: 1, 2016: 1, None: 1},
    "movies_by_decade": {199: 2, 200: 2, 201: 2, None: 1},
    "average_by_year": {2013: 8.0, 2014: 7.5455, 2015: 5.5},
    "movies_by_genre": {"Drama": 3, "Comedy": 1, "Crime": 1, "": 1, "Action": 1, "Sci-Fi": 1,
                        "Horror": 1},
}
KEYS = {"best_movies": ("movie_id", "average"), "best_genres": ("genre", "average"),
        "movies_by_year": ("year", "movies"), "movies_by_decade": ("decade", "movies"),
        "average_by_year": ("year", "average"), "movies_by_genre": ("genre", "movies")}


@pytest.fixture(scope="module")
def loaded(spark):
    from reelstats.session import fresh_folder

    work = fresh_folder(spark, "golden")
    lines_dir, _ = bulk.export_snapshot(source_tables(spark), work)
    store = SnapshotStore(spark, f"{work}/store")
    bulk.bulk_ingest(store, spark.read.text(lines_dir))
    return store


def _check(tables, expected):
    for name, want in expected.items():
        key, value = KEYS[name]
        assert as_map(tables[name], key, value) == want, name


def test_bulk_load_stores_movies_and_ratings(loaded):
    movies = {r.movie_id: r for r in loaded.read("movies").collect()}
    assert sorted(movies) == [1, 2, 3, 4]
    assert movies[4].genres == [""]
    assert movies[4].title == "Delta, Part II"
    assert loaded.read("ratings").count() == 23


def test_stored_insights_after_load(loaded):
    _check({n: loaded.read(n) for n in ins.INSIGHT_NAMES}, STORED_AFTER_LOAD)


def test_batch_then_stored_and_live(spark, loaded):
    movies, ratings = apply_changes(loaded.read("movies"), loaded.read("ratings"), batch(spark))
    movies, ratings = movies.cache(), ratings.cache()
    assert movies.count() == 7 and ratings.count() == 25
    by_id = {r.movie_id: r for r in movies.collect()}
    assert by_id[6].genres == ["Action", "Sci-Fi"] and by_id[6].title == "Zeta"
    assert by_id[8].title == "Eta, Again" and by_id[8].year == 2016 and by_id[8].genres is None
    assert by_id[7].title is None and by_id[7].year is None and by_id[7].genres == ["Horror"]
    assert by_id[1].genres == ["Crime", "Drama"]
    new_rating = ratings.where("rating_id = 24").first()
    assert new_rating.feeling is None and new_rating.rating_value == 7
    _check(ins.compute_insights(movies, ratings), STORED_AFTER_BATCH)
    _check(lv.live_insights(movies, movie_year_totals(ratings)), LIVE_AFTER_BATCH)
    top = ins.top_movies(ins.compute_insights(movies, ratings)["best_movies"], 2).collect()
    assert [r.movie_id for r in top] == [3, 1] and [r.position for r in top] == [1, 2]
    live_top = lv.live_top_movies(movies, ratings, 2).collect()
    assert [r.movie_id for r in live_top] == [3, 2]


def test_insight_orders(loaded):
    best = [r.average for r in loaded.read("best_movies").collect()]
    assert best == sorted(best, reverse=True)
    decades = [r.decade for r in loaded.read("movies_by_decade").collect()]
    assert decades == sorted(decades, reverse=True)


def test_top_n_validates(spark, loaded):
    with pytest.raises(ValueError):
        ins.top_movies(loaded.read("best_movies"), 0)
    every = ins.top_movies(loaded.read("best_movies"), None).orderBy("position").collect()
    assert [r.position for r in every] == [1, 2, 3]
    assert [r.movie_id for r in every] == [1, 2, 4]


def test_json_publishing(spark, loaded, scratch):
    from reelstats.sources.json_sink import export_json

    export_json(ins.top_movies(loaded.read("best_movies"), 2), f"{scratch}/top")
    rows = spark.read.text(f"{scratch}/top").collect()
    assert len(rows) == 2
    first = json.loads(rows[0].value)
    assert isinstance(first["id"], str) and set(first) >= {"id", "title", "average", "position"}


def test_capture_appends_numbered_events(spark, scratch):
    from pyspark.sql import functions as F

    from reelstats.plans.capture import capture_into_log
    from tests.fixture import batch

    after = source_tables(spark)
    before = dict(after)
    before["src_movies"] = after["src_movies"].where("id <= 3")
    before["src_movie_ratings"] = after["src_movie_ratings"].where("id <= 20")
    before["src_movie_genre"] = after["src_movie_genre"].where("movie_id <> 3")
    batch(spark).write.parquet(f"{scratch}/log")
    events = capture_into_log(spark, f"{scratch}/log", before, after).orderBy("id").collect()
    assert [e.id for e in events] == list(range(10, 10 + len(events)))
    assert [(e.target, e.key_value, e.payload) for e in events] == [
        ("MOVIES", 4, "Delta, Part II,2009"),
        ("MOVIES", 5, "Epsilon,2010"),
        ("MOVIE_GENRE", 3, "Comedy"),
        ("MOVIE_GENRE", 3, "Drama"),
        ("MOVIE_RATINGS", 21, f"4,4,{1388534400 - 21}"),
        ("MOVIE_RATINGS", 22, f"4,5,{1388534398 + 22}"),
        ("MOVIE_RATINGS", 23, f"4,6,{1388534400 - 23}"),
    ]
    assert spark.read.parquet(f"{scratch}/log").where(F.col("id") < 10).count() == 9
