"""Publish a result as JSON records, one object per row.

A film key is written as a string ``id``, nulls are kept as explicit nulls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_json(result: DataFrame, path: str) -> None:
    out = result
    if "movie_id" in out.columns:
        out = out.withColumn("movie_id", F.col("movie_id").cast("string")).withColumnRenamed(
            "movie_id", "id"
        )
    out.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def read_published(spark: SparkSession, folder: str, groups: dict[str, tuple[str, str]]) -> DataFrame:
    """Published records with what they say: insight, group_key, value, record.

    ``groups`` names each insight's group and value columns; its records lie in a
    folder of its name.
    """
    parts = []
    for name, (group, value) in groups.items():
        field = "id" if group == "movie_id" else group
        fields = F.from_json("value", f"`{field}` string, `{value}` double")
        parts.append(spark.read.text(f"{folder}/{name}").select(
            F.lit(name).alias("insight"),
            fields[field].alias("group_key"),
            fields[value].alias("value"),
            F.col("value").alias("record"),
        ))
    return reduce(DataFrame.unionByName, parts)
