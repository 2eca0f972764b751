"""A film holding a third of all ratings: the row-level join is split by
adaptive execution and every answer still equals a brute-force count.

The ratings are generated for the test."""

import contextlib
import datetime as dt
import io

import pytest

from reelstats import schemas
from reelstats.operators import facts as fa
from reelstats.operators import insights as ins
from reelstats.operators import live as lv

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    previous = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    films = [(m, f"Film {m}", 1990 + m % 30, [f"G{m % 4}"]) for m in range(1, 201)]
    ratings = []
    base = dt.datetime(2015, 1, 1)
    for i in range(6000):
        film = 7 if i % 3 == 0 else 1 + i % 200
        ratings.append((i, film, i % 11, "x", base + dt.timedelta(days=i % 900)))
    yield (spark.createDataFrame(films, schemas.MOVIES),
           spark.createDataFrame(ratings, schemas.RATINGS), films, ratings)
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _final_plan(df) -> str:
    """The adaptive plan as executed (explain after an action on the same DataFrame)."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_hot_film_join_is_split(spark, skewed):
    movies, ratings, _, rows = skewed
    facts = fa.rating_facts(movies, ratings)
    plan = _final_plan(facts)
    assert "skew=true" in plan
    assert facts.count() == len(rows)


def test_answers_with_a_hot_film(spark, skewed):
    movies, ratings, films, rows = skewed
    per_film = {}
    for _, film, score, _, _ in rows:
        n, total = per_film.get(film, (0, 0))
        per_film[film] = (n + 1, total + score)
    best = {r.movie_id: r.average for r in ins.compute_insights(movies, ratings)["best_movies"].collect()}
    assert best == {f: t / n for f, (n, t) in per_film.items() if n > 5}
    genre_of = {m: g[0] for m, _, _, g in films}
    sums = {}
    for film, (n, t) in per_film.items():
        g = genre_of[film]
        a, b = sums.get(g, (0, 0))
        sums[g] = (a + n, b + t)
    live = {r.genre: r.average for r in lv.live_best_genres(movies, ratings).collect()}
    assert live == pytest.approx({g: t / n for g, (n, t) in sums.items()})
