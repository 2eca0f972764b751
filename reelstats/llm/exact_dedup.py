"""Exact duplicates by two-pass Bloom filtering.

The first pass counts how many rows set each bit of a blocked Bloom filter and
keeps the bits that two or more rows set. The second pass tests every row: one
of whose bits was set only once has no equal anywhere and passes straight
through; only the possible repeats are shuffled and grouped by their full hash.

The filter has a fixed number of bits, so its broadcast never grows with the
data. Beyond its capacity more unique rows are taken for possible repeats, which
costs shuffle and never changes the result.

Two texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty. Of equal texts the row with the largest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.texts import ascii_lower, packed_rows
from reelstats.session import checkpoint_root

FILTER_BITS = 1 << 27
_BLOCK_BITS = 4096
_HASHES = 2


def _normalised(text: Column) -> Column:
    return ascii_lower(F.coalesce(text, F.lit("")))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(key, F.lit(blocks)).cast("int")


def _bit(key: Column, i: int) -> Column:
    """The i-th of a key's bits within its block, 12 bits of the hash each."""
    return F.shiftrightunsigned(key, 40 - 12 * i).bitwiseAND(_BLOCK_BITS - 1).cast("int")


def repeat_filter(keys: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """First pass: blocks of bits that at least two rows of ``key`` have set.

    Returns (block, words): at most ``bits / 4096`` rows of 64 longs.
    """
    blocks = bits // _BLOCK_BITS
    key = F.col("key")
    shared = (
        keys.select(
            _block(key, blocks).alias("block"),
            F.explode(F.array_distinct(F.array(*[_bit(key, i) for i in range(_HASHES)]))).alias("bit"),
        )
        .groupBy("block", "bit")
        .count()
        .filter("count > 1")
    )
    words = shared.groupBy("block", F.expr("bit div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("value")
    )
    by_word = F.map_from_entries(F.collect_list(F.struct("word", "value")))
    return words.groupBy("block").agg(by_word.alias("m")).select(
        "block",
        F.transform(
            F.sequence(F.lit(0), F.lit(_BLOCK_BITS // 64 - 1)),
            lambda i: F.coalesce(F.col("m")[i], F.lit(0).cast("long")),
        ).alias("words"),
    )


def _flagged(rows: DataFrame, seen_twice: DataFrame, bits: int) -> DataFrame:
    """Second pass: add ``maybe``, true where all of a row's bits are shared."""
    key = F.col("key")
    tests = None
    for i in range(_HASHES):
        hit = F.getbit(F.col("words")[F.shiftright(_bit(key, i), 6)], _bit(key, i).bitwiseAND(63)) == 1
        tests = hit if tests is None else tests & hit
    joined = rows.withColumn("block", _block(key, bits // _BLOCK_BITS)).join(
        F.broadcast(seen_twice), "block", "left"
    )
    return joined.withColumn("maybe", F.coalesce(tests, F.lit(False))).drop("block", "words")


def mark_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the largest id of the group. Rows that repeat the id and the
    text of the row that stays are the same document and are all marked kept. A
    null id loses against any other. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        docs[id_col].alias("id"), _normalised(docs[text_col]).alias("text")
    )
    hashed = rows.select("id", "text", F.xxhash64("text").alias("key"))
    seen_twice = repeat_filter(hashed.select("key"), filter_bits)
    # The marks are small next to the texts: stored once, read by each branch.
    marks = (
        _flagged(hashed, seen_twice, filter_bits)
        .select("id", F.sha2("text", 256).alias("sha"), "maybe")
        .checkpoint()
    )
    unique = marks.filter(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha"
    )
    repeats = marks.filter("maybe")
    # Stored apart, so that the join below can split the rows of a very large group.
    groups = repeats.groupBy("sha").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    ).checkpoint()
    grouped = repeats.join(groups, "sha").select("id", "keep_id", "group_size", "sha")
    return unique.unionByName(grouped).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """The input's rows and columns with one row of each group of equal texts.

    Rows without an equal never leave their partition. Of rows that also share
    the id, any one stays.
    """
    checkpoint_root(docs.sparkSession)
    rows = packed_rows(docs).select(
        "row",
        F.xxhash64(_normalised(F.col("row")[text_col])).alias("key"),
    )
    seen_twice = repeat_filter(rows.select("key"), filter_bits).checkpoint()
    flagged = _flagged(rows, seen_twice, filter_bits)
    repeats = flagged.filter("maybe").select(
        "row",
        F.col("row")[id_col].alias("id"),
        F.sha2(_normalised(F.col("row")[text_col]), 256).alias("sha"),
    )
    # A null id takes part as a struct, which equi-joins can compare.
    winners = repeats.groupBy("sha").agg(F.max(F.struct("id")).alias("winner"))
    kept = (
        repeats.withColumn("winner", F.struct("id"))
        .join(winners, ["sha", "winner"], "left_semi")
        .dropDuplicates(["sha", "winner"])
    )
    return flagged.filter(~F.col("maybe")).select("row.*").unionByName(kept.select("row.*"))
