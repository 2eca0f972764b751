"""The flat export file: eight pipe-delimited fields per line, no header.

``movie_id|title|year|genres|rating_id|rating_value|feeling|rated_at`` with
genres comma-joined and ``rated_at`` in whole UTC epoch seconds. The format has
no quoting, so a pipe, carriage return or line feed inside a text field, or a
comma inside a genre, cannot be carried: the writer refuses such rows.

Parsing decides each line inside one projection: lines are split once,
validated field by field and routed to the typed output or to the rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions.text import (
    contains_any,
    drop_trailing_cr,
    empty_to_null,
    epoch_to_timestamp,
)
from reelstats.sources.files import SharedFolder

FIELD_COUNT = 8


def _line_shape(int_digits: str, bigint_digits: str) -> str:
    """Pattern of a line with so many digits in its integers.

    ``movie_id`` and ``rating_id`` are required, ``year``, ``rating_value`` and
    ``rated_at`` may be empty.
    """
    text, number, key = r"[^|]*+", f"(?:-?[0-9]{int_digits})?", f"-?[0-9]{bigint_digits}"
    return r"^" + r"\|".join([key, text, number, text, key, number, text, f"(?:{key})?"]) + r"\z"


VALID_SHAPE = _line_shape("++", "++")
#: Integers this short are in range, so that the fields need no further look.
_IN_RANGE = _line_shape("{1,9}+", "{1,18}+")


def _fits(field: Column, sql_type: str) -> Column:
    return (field == "") | field.try_cast(sql_type).isNotNull()


def _classify(lines: DataFrame) -> DataFrame:
    line = drop_trailing_cr(F.col("value"))
    split = lines.select("value", F.split(line, r"\|", -1).alias("_f"))
    fld = [F.get(F.col("_f"), i) for i in range(FIELD_COUNT)]
    # Nearly every line is settled by the first pattern; only long integers are read here.
    valid = line.rlike(_IN_RANGE) | (
        line.rlike(VALID_SHAPE)
        & fld[0].try_cast("bigint").isNotNull()
        & fld[4].try_cast("bigint").isNotNull()
        & _fits(fld[2], "int")
        & _fits(fld[5], "int")
        & _fits(fld[7], "bigint")
    )
    # These are read from valid lines only, where an integer field is digits or empty.
    return split.select(
        "value",
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        fld[0].try_cast("bigint").alias("movie_id"),
        empty_to_null(fld[1]).alias("title"),
        fld[2].try_cast("int").alias("year"),
        F.split(fld[3], ",", -1).alias("genres"),
        fld[4].try_cast("bigint").alias("rating_id"),
        fld[5].try_cast("int").alias("rating_value"),
        empty_to_null(fld[6]).alias("feeling"),
        epoch_to_timestamp(fld[7].try_cast("bigint")).alias("rated_at"),
    )


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame of export lines (column ``value``) into typed rows and rejects.

    Valid rows follow :data:`reelstats.schemas.EXPORT`; repeated lines stay
    repeated and genres keep file order (an empty field gives ``['']``).
    Rejects keep the line exactly as given.
    """
    classified = _classify(lines)
    rows = classified.where("_valid").select(*schemas.EXPORT_COLUMNS)
    return rows, classified.where(~F.col("_valid")).select("value")


def read_export(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read an export text file or folder; returns (rows, rejects)."""
    lines = spark.read.schema(schemas.LINES).text(path)
    return parse_export_lines(lines)


def refused(rows: DataFrame) -> Column:
    """True for a denormalized row that the export format cannot carry."""
    bad_text = contains_any(F.col("title"), "|\r\n") | contains_any(F.col("feeling"), "|\r\n")
    bad_genre = F.coalesce(
        F.exists(F.col("genres"), lambda g: contains_any(g, "|\r\n,")), F.lit(False)
    )
    return bad_text | bad_genre


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def export_line(rows: DataFrame) -> Column:
    """The export line for one denormalized row; nulls are written as empty fields."""
    return F.concat_ws(
        "|",
        _text(F.col("movie_id")),
        _text(F.col("title")),
        _text(F.col("year")),
        F.coalesce(F.array_join(F.col("genres"), ","), F.lit("")),
        _text(F.col("rating_id")),
        _text(F.col("rating_value")),
        _text(F.col("feeling")),
        _text(F.unix_seconds(F.col("rated_at"))),
    )


def encode_export(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split denormalized rows into (lines, refused rows).

    ``lines`` has ``rating_id`` and ``value``; refused rows keep their columns.
    """
    flagged = rows.withColumn("_refused", refused(rows))
    lines = flagged.where(~F.col("_refused")).select(
        "rating_id", export_line(rows).alias("value")
    )
    refusals = flagged.where("_refused").drop("_refused")
    return lines, refusals


def write_export(rows: DataFrame, folder: str, compression: str = "none") -> tuple[str, str]:
    """Write denormalized rows as a headerless text export, in one pass over them.

    Returns two folders below ``folder``: the export's lines, and the refused rows
    as JSON records, which :func:`read_refused` reads. Either may hold no rows.
    ``compression`` is that of Spark's text files.
    """
    is_refused = refused(rows)
    record = F.to_json(F.struct(*schemas.EXPORT_COLUMNS), {"ignoreNullFields": "false"})
    rows.select(
        F.when(is_refused, record).otherwise(export_line(rows)).alias("value"),
        F.when(is_refused, "refused").otherwise("lines").alias("kind"),
    ).write.mode("errorifexists").partitionBy("kind").text(folder, compression=compression)
    written = SharedFolder(rows.sparkSession, folder)
    return written.make("kind=lines"), written.make("kind=refused")


def read_refused(spark: SparkSession, path: str) -> DataFrame:
    """The rows that an export refused, as they were before it."""
    return spark.read.schema(schemas.EXPORT).json(path)


# Equivalent SQL (DuckDB) for reading and writing the export format.

def _int_ok(field: str, sql_type: str) -> str:
    return (f"(regexp_full_match({field}, '-?[0-9]+') "
            f"AND TRY_CAST({field} AS {sql_type}) IS NOT NULL)")


PARSED_EXPORT_CTE = f"""
export_split AS (
    SELECT value, string_split(regexp_replace(value, '\\r$', ''), '|') AS p FROM export_lines
),
export_checked AS (
    SELECT value, p, coalesce(len(p) = 8
        AND {_int_ok('p[1]', 'BIGINT')} AND {_int_ok('p[5]', 'BIGINT')}
        AND (p[3] = '' OR {_int_ok('p[3]', 'INTEGER')})
        AND (p[6] = '' OR {_int_ok('p[6]', 'INTEGER')})
        AND (p[8] = '' OR {_int_ok('p[8]', 'BIGINT')}), false) AS ok
    FROM export_split
),
parsed_export AS (
    SELECT TRY_CAST(p[1] AS BIGINT) AS movie_id, nullif(p[2], '') AS title,
           TRY_CAST(nullif(p[3], '') AS INTEGER) AS year, string_split(p[4], ',') AS genres,
           TRY_CAST(p[5] AS BIGINT) AS rating_id,
           TRY_CAST(nullif(p[6], '') AS INTEGER) AS rating_value,
           nullif(p[7], '') AS feeling,
           to_timestamp(TRY_CAST(nullif(p[8], '') AS BIGINT)) AS rated_at
    FROM export_checked WHERE ok
)"""

READ_EXPORT_SQL = f"WITH {PARSED_EXPORT_CTE} SELECT * FROM parsed_export"

EXPORT_REJECTS_SQL = f"WITH {PARSED_EXPORT_CTE} SELECT value FROM export_checked WHERE NOT ok"


def _refused_sql() -> str:
    from reelstats.operators.denormalize import DENORMALIZE_SQL

    return f"""
WITH denormalized AS ({DENORMALIZE_SQL}),
flagged AS (
    SELECT *, (coalesce(regexp_matches(title, '[|\\r\\n]'), false)
               OR coalesce(regexp_matches(feeling, '[|\\r\\n]'), false)
               OR coalesce(list_bool_or(list_transform(genres, lambda g: regexp_matches(g, '[|\\r\\n,]'))), false))
              AS refused
    FROM denormalized
)"""


EXPORT_REFUSALS_SQL = _refused_sql() + """
SELECT movie_id, title, year, genres, rating_id, rating_value, feeling, rated_at
FROM flagged WHERE refused
"""

EXPORT_SNAPSHOT_SQL = _refused_sql() + """
SELECT rating_id, concat_ws('|',
    coalesce(CAST(movie_id AS VARCHAR), ''), coalesce(title, ''), coalesce(CAST(year AS VARCHAR), ''),
    coalesce(array_to_string(genres, ','), ''), coalesce(CAST(rating_id AS VARCHAR), ''),
    coalesce(CAST(rating_value AS VARCHAR), ''), coalesce(feeling, ''),
    coalesce(CAST(epoch(rated_at)::BIGINT AS VARCHAR), '')) AS value
FROM flagged WHERE NOT refused
"""
