"""A tiny hand-made catalogue: five films, 23 ratings and one batch of nine
change events, all invented for the tests."""

from __future__ import annotations

from reelstats import schemas

FILMS = [
    (1, "Alpha", 1994, ["Crime", "Drama"], [10, 9, 9, 8, 8, 10]),
    (2, "Beta", 1999, ["Drama"], [9, 9, 9, 9, 9, 9]),
    (3, "Gamma", 2000, ["Comedy", "Drama"], [10, 10, 10, 10, 10]),
    (4, "Delta, Part II", 2009, [], [1, 2, 3, 4, 5, 6]),
    (5, "Epsilon", 2010, ["Comedy"], []),
]

GENRES = {1: "Crime", 2: "Drama", 3: "Comedy"}
SCALE = [(s, "bad" if s <= 4 else "ok" if s <= 7 else "good") for s in range(1, 11)]

BATCH = [
    (1, "MOVIES", "I", 6, "Zeta,2015"),
    (2, "MOVIE_GENRE", "I", 6, "Sci-Fi"),
    (3, "MOVIE_GENRE", "I", 6, "Action"),
    (4, "MOVIE_GENRE", "I", 1, "Drama"),
    (5, "MOVIE_RATINGS", "I", 24, "3,7,1420070400"),
    (6, "MOVIE_RATINGS", "I", 25, "5,4,1420070401"),
    (7, "MOVIE_GENRE", "I", 7, "Horror"),
    (8, "MOVIES", "I", 8, "Eta, Again,2016"),
    (9, "USERS", "I", 1, "x"),
]


def rating_time(i: int) -> int:
    """Odd ids fall in 2013 and even ids in 2014 (UTC), on either side of midnight."""
    return 1388534400 - i if i % 2 else 1388534398 + i


def source_tables(spark):
    movies = [(f, t, y) for f, t, y, _, _ in FILMS]
    genre_id = {v: k for k, v in GENRES.items()}
    links = [(f, genre_id[g]) for f, _, _, gs, _ in FILMS for g in gs]
    ratings = []
    rid = 0
    for f, _, _, _, scores in FILMS:
        for s in scores:
            rid += 1
            ratings.append((rid, f, s, rating_time(rid)))
    return {
        "src_movies": spark.createDataFrame(movies, schemas.SRC_MOVIES),
        "src_genres": spark.createDataFrame(list(GENRES.items()), schemas.SRC_GENRES),
        "src_movie_genre": spark.createDataFrame(links, schemas.SRC_MOVIE_GENRE),
        "src_scale": spark.createDataFrame(SCALE, schemas.SRC_SCALE),
        "src_movie_ratings": spark.createDataFrame(ratings, schemas.SRC_MOVIE_RATINGS),
    }


def batch(spark, rows=BATCH):
    return spark.createDataFrame(rows, schemas.CHANGES)


def as_map(df, key, value, digits=4):
    out = {}
    for r in df.collect():
        v = r[value]
        out[r[key]] = round(v, digits) if isinstance(v, float) else v
    return out
