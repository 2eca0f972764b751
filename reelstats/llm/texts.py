"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import prepare

_PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    ``lower`` is the fast built-in, but it also maps accented letters, so it
    only serves texts whose characters are all single bytes.
    """
    single_bytes = F.length(text) == F.octet_length(text)
    return F.when(single_bytes, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def prepare_text_session(spark: SparkSession) -> SparkSession:
    """Session settings for jobs that hand texts to Python.

    Batches are bounded in rows and bytes, so one worker never holds more than
    a few megabytes of text beside its longest document. Python workers look
    for this package where the driver found it; a cluster whose workers don't
    share that folder gets it by ``--py-files``.
    """
    prepare(spark)
    spark.sparkContext.environment.setdefault("PYTHONPATH", _PACKAGE_ROOT)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return spark


def packed_rows(table: DataFrame) -> DataFrame:
    """The table as one struct column ``row``, safe from clashing column names."""
    return table.select(F.struct(*[table[c] for c in table.columns]).alias("row"))
