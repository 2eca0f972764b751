"""Relayed change messages: five pipe-delimited, optionally quoted fields.

``id|target|operation|key_value|payload``. A field that starts with a double
quote runs to its closing quote; inside it a pipe is literal and a doubled
quote stands for one quote. Any other field is taken literally up to the next
pipe. The whole line is matched by one regular expression, so a line is either
read completely or set aside verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats import schemas

# One field: quoted (doubled quotes inside), unquoted (no leading quote), or empty.
_FIELD = r'("(?:[^"]++|"")*+"|[^"|][^|]*+|)'

# The shape of a valid message: an integer id, two fields, a non-empty integer
# key and a non-empty payload, each integer optionally quoted.
_INTEGER_FIELD = r'("-?[0-9]++"|-?[0-9]++)'
_NON_EMPTY_FIELD = r'(?:"(?:[^"]++|"")++"|[^"|][^|]*+)'
VALID_SHAPE = (
    r"^" + r"\|".join([_INTEGER_FIELD, _FIELD, _FIELD, _INTEGER_FIELD, _NON_EMPTY_FIELD]) + r"\z"
)


# One field and the delimiter (or end of line) after it, for sequential extraction.
_FIELD_STEP = _FIELD + r"(?:\||\z)"


def _decode(raw: Column) -> Column:
    """Strip the quotes of a quoted field and undouble its inner quotes."""
    inner = F.substring(raw, F.lit(2), F.length(raw) - F.lit(2))
    return F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``_valid`` and the decoded fields ``_id`` ... ``_payload``.

    Validity is one match of the message shape on the raw line plus range
    checks of the two integers; a filter on it stays cheap even where the
    optimizer evaluates it below the field extraction. One sequential
    extraction yields the five raw fields, which for a valid line are exactly
    its fields.
    """
    raw = F.regexp_extract_all(F.col("value"), F.lit(_FIELD_STEP), 1)
    fields = messages.select("*", raw.alias("_raw")).select(
        *messages.columns,
        *[_decode(F.get(F.col("_raw"), i)).alias(f"_f{i}") for i in range(5)],
    )
    value = F.col("value")
    shape_ok = value.rlike(VALID_SHAPE)
    # On a valid shape the id is the text before the first pipe and the key is
    # the shape's fourth group, so the checks never touch the extracted fields.
    id_ = F.replace(F.substring_index(value, "|", 1), F.lit('"'), F.lit("")).try_cast("bigint")
    key = F.replace(F.regexp_extract(value, VALID_SHAPE, 4), F.lit('"'), F.lit("")).try_cast("bigint")
    return fields.select(
        *messages.columns,
        F.coalesce(shape_ok & id_.isNotNull() & key.isNotNull(), F.lit(False)).alias("_valid"),
        F.when(shape_ok, id_).alias("_id"),
        F.col("_f1").alias("_target"),
        F.col("_f2").alias("_operation"),
        F.when(shape_ok, key).alias("_key_value"),
        F.col("_f4").alias("_payload"),
    )


def parse_changes(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse messages (column ``value``) into typed events and rejects.

    Events follow :data:`reelstats.schemas.CHANGES`; repeated deliveries stay
    repeated. Rejects keep every input column unchanged (for example
    ``value`` and ``arrived_at``).
    """
    return split_messages(classify_messages(messages), messages.columns)


def split_messages(classified: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Events and rejects, as in :func:`parse_changes`, of messages that are classified already."""
    events = classified.where("_valid").select(
        F.col("_id").alias("id"),
        F.col("_target").alias("target"),
        F.col("_operation").alias("operation"),
        F.col("_key_value").alias("key_value"),
        F.col("_payload").alias("payload"),
    )
    rejects = classified.where(~F.col("_valid")).select(*columns)
    return events, rejects


def _quoted(c: Column) -> Column:
    text = F.coalesce(c.cast("string"), F.lit(""))
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def encode_changes(changes: DataFrame) -> DataFrame:
    """Encode change-log rows as fully quoted messages: columns ``id`` and ``value``."""
    return changes.select(
        "id",
        F.concat_ws("|", *[_quoted(F.col(c)) for c in schemas.CHANGE_COLUMNS]).alias("value"),
    )


# Equivalent SQL (DuckDB) for the message format.

_SQL_FIELD = '("(?:[^"]|"")*"|[^"|][^|]*|)'
_SQL_LINE = "^" + "\\|".join([_SQL_FIELD] * 5) + "$"


def _sql_decode(i: int) -> str:
    raw = f"regexp_extract(value, '{_SQL_LINE}', {i})"
    return (f"CASE WHEN starts_with({raw}, '\"') "
            f"THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END")


def _sql_int_ok(expr: str) -> str:
    return f"(regexp_full_match({expr}, '-?[0-9]+') AND TRY_CAST({expr} AS BIGINT) IS NOT NULL)"


PARSED_MESSAGES_CTE = f"""
message_fields AS (
    SELECT value, arrived_at, regexp_full_match(value, '{_SQL_LINE}') AS matched,
           {_sql_decode(1)} AS f1, {_sql_decode(2)} AS f2, {_sql_decode(3)} AS f3,
           {_sql_decode(4)} AS f4, {_sql_decode(5)} AS f5
    FROM change_messages
),
message_checked AS (
    SELECT *, coalesce(matched AND {_sql_int_ok('f1')} AND {_sql_int_ok('f4')} AND f5 <> '', false) AS ok
    FROM message_fields
),
parsed_messages AS (
    SELECT TRY_CAST(f1 AS BIGINT) AS id, f2 AS target, f3 AS operation,
           TRY_CAST(f4 AS BIGINT) AS key_value, f5 AS payload, arrived_at
    FROM message_checked WHERE ok
)"""

PARSE_CHANGES_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT id, target, operation, key_value, payload FROM parsed_messages
"""

CHANGE_MESSAGE_REJECTS_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT value, arrived_at FROM message_checked WHERE NOT ok
"""

ENCODE_CHANGES_SQL = """
SELECT id, concat_ws('|',
    '"' || replace(coalesce(CAST(id AS VARCHAR), ''), '"', '""') || '"',
    '"' || replace(coalesce(target, ''), '"', '""') || '"',
    '"' || replace(coalesce(operation, ''), '"', '""') || '"',
    '"' || replace(coalesce(CAST(key_value AS VARCHAR), ''), '"', '""') || '"',
    '"' || replace(coalesce(payload, ''), '"', '""') || '"') AS value
FROM changes
"""
