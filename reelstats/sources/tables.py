"""Read named Parquet tables with declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas

DECLARED = {
    "src_movies": schemas.SRC_MOVIES,
    "src_genres": schemas.SRC_GENRES,
    "src_movie_genre": schemas.SRC_MOVIE_GENRE,
    "src_scale": schemas.SRC_SCALE,
    "src_movie_ratings": schemas.SRC_MOVIE_RATINGS,
    "export_lines": schemas.LINES,
    "changes": schemas.CHANGES,
    "change_messages": schemas.MESSAGES,
    "movies": schemas.MOVIES,
    "ratings": schemas.RATINGS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(DECLARED[name]).parquet(table_path(folder, name))


def read_source(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five relational source tables, by name."""
    names = ["src_movies", "src_genres", "src_movie_genre", "src_scale", "src_movie_ratings"]
    return {n: read_table(spark, folder, n) for n in names}


_KEYS = {"movies": "movie_id", "ratings": "rating_id"}


def read_keyed_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read stored ``movies`` or ``ratings`` from any Spark source.

    Document dumps name the key ``_id``; it is exposed as ``movie_id`` or
    ``rating_id``. Columns are cast to the declared schema and extra fields
    are dropped, so the result does not depend on what a dump happened to hold.
    """
    key = _KEYS[name]
    df = spark.read.format(fmt).load(path)
    if "_id" in df.columns and key not in df.columns:
        df = df.withColumnRenamed("_id", key)
    declared = DECLARED[name]
    return df.select(*[
        (df[f.name].cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType))
        .alias(f.name)
        for f in declared.fields
    ])
