"""Capture source inserts into the change log.

The log is a Parquet folder; new events are numbered after its largest id and
appended, so readers of the folder see the old rows and the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.changes import capture_changes
from reelstats import schemas
from reelstats.sources.change_log import append_changes


def capture_into_log(spark: SparkSession, log_dir: str, before: dict[str, DataFrame],
                     after: dict[str, DataFrame]) -> DataFrame:
    """Append one event per film, genre link or rating only in ``after``.

    Returns the appended events, read back from the log.
    """
    last = spark.read.schema(schemas.CHANGES).parquet(log_dir).agg(F.max("id")).first()[0] or 0
    append_changes(capture_changes(before, after, int(last)), log_dir)
    return spark.read.schema(schemas.CHANGES).parquet(log_dir).where(F.col("id") > F.lit(last))
