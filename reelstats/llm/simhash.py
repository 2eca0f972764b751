"""Near-duplicates by SimHash fingerprints and pivot distance tables.

A text's fingerprint takes each of its 64 bits from the majority of its word
shingles' hashes. Texts are linked when their fingerprints differ in few bits.

Documents with one fingerprint are first folded into one entry. Each entry gets
a table of its Hamming distances to reference fingerprints. Entries that may be
close share two of the fingerprint's bit blocks exactly (with ``d`` differing
bits and ``d + 2`` blocks, at least two stay equal); among those that do, pairs
whose distance to any reference differs by more than ``d`` cannot be close and
are discarded, and the rest are verified bit by bit. A group reports only the
links that join its members, not all pairs; links then give components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.texts import packed_rows
from reelstats.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
_PIVOTS = 8
#: Entries that are compared in one group; larger groups are split into pairs of parts.
_GROUP = 8192
_CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, as an unsigned 64-bit integer; 0 without any word."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = [e - 1 for e in accumulate(len(p) + 1 for p in parts)]
    starts = [0, *[e + 1 for e in ends[:-1]]]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[min(words, len(parts)) - 1 :])), "<u8"
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at : at + _CHUNK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def pivots(count: int = _PIVOTS) -> list[int]:
    """Reference fingerprints: fixed, and far apart as random ones are."""
    return [xxhash.xxh64_intdigest(b"pivot", i) - (1 << 63) for i in range(count)]


def _close_links(max_bits: int):
    """Links that join the entries of each group; rows come sorted by group and first pivot distance."""

    def linked(group: np.ndarray, prints: np.ndarray, table: np.ndarray) -> list[tuple[int, int]]:
        root = np.arange(len(group))
        links = []
        at, step = np.arange(len(group) - 1), 1
        while len(at):
            other = at + step
            near = (group[at] == group[other]) & (table[other, 0] - table[at, 0] <= max_bits)
            at, other = at[near], other[near]  # sorted: what is too far now stays so
            fits = (np.abs(table[at] - table[other]) <= max_bits).all(1)
            a, b = at[fits], other[fits]
            same = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            a, b = a[same], b[same]
            apart = root[a] != root[b]
            if apart.any():
                for x, y in zip(a[apart].tolist(), b[apart].tolist()):
                    u, v = x, y
                    while root[u] != u:
                        u = root[u]
                    while root[v] != v:
                        v = root[v]
                    if u != v:
                        root[max(u, v)] = min(u, v)
                        links.append((x, y))
                while (root[root] != root).any():
                    root = root[root]
            step += 1
            at = at[at + step < len(group)]
        return links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if held.num_rows < _CHUNK:
                continue
            group = held.column("group").to_numpy()
            whole = int(np.searchsorted(group == group[-1], True))  # rows of groups that have ended
            if whole:
                yield from report(held.slice(0, whole))
                held = held.slice(whole).combine_chunks()
        if held is not None and held.num_rows:
            yield from report(held)

    def report(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        node = rows.column("node").to_numpy()
        prints = rows.column("fingerprint").to_numpy().view(np.uint64)
        table = rows.column("distances").to_numpy().view(np.int8).reshape(-1, _PIVOTS)
        links = linked(rows.column("group").to_numpy(), prints, table)
        if links:
            a, b = np.array(links).T
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    return run


def close_links(entries: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all entries (node, fingerprint) at most ``max_bits`` apart."""
    spark = entries.sparkSession
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    part = lambda i: F.shiftrightunsigned("fingerprint", cuts[i]).bitwiseAND((1 << (cuts[i + 1] - cuts[i])) - 1)
    keys = [F.xxhash64(F.lit(i), F.lit(j), part(i), part(j)) for i, j in combinations(range(blocks), 2)]
    # Eight distances of seven bits at most, a byte each, first pivot lowest.
    distances = F.lit(0).cast("long")
    for i, pivot in enumerate(pivots()):
        distances = distances.bitwiseOR(F.shiftleft(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(pivot))).cast("long"), 8 * i))
    keyed = entries.withColumn("distances", distances).withColumn("group", F.explode(F.array(*keys)))
    # A large group becomes several: one for each pair of its parts.
    large = keyed.groupBy("group").count().filter(F.col("count") > _GROUP).withColumn("parts", F.expr(f"cast(ceil(count / {_GROUP // 2}) as int)"))
    split = (
        keyed.join(large, "group", "left")
        .withColumn("own", F.pmod(F.hash("fingerprint"), F.coalesce("parts", F.lit(1))))
        .withColumn("other", F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)")))
        .withColumn("group", F.when(F.col("parts").isNull(), F.col("group")).otherwise(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))))
    )
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        split.select("group", "node", "fingerprint", "distances")
        .repartition(count, "group")
        .sortWithinPartitions("group", F.col("distances").bitwiseAND(127))
        .mapInArrow(_close_links(max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per input row: id, fingerprint (16 hex digits) and component_id.

    The component is the smallest id that can be reached over links. A null or
    wordless text has fingerprint zero and links like any other; a text shorter
    than a shingle is one shingle. Null ids count as larger than any other and
    form components by themselves when nothing else is linked. An empty table
    gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, words).checkpoint()
    entries = prints.groupBy("fingerprint").agg(F.min("id").alias("node")).filter("node is not null").checkpoint()
    components = connected_components(close_links(entries, max_bits))
    by_print = entries.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(by_print, "fingerprint", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_representatives(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The input's rows and columns without near-duplicates of a smaller id.

    A row without an id always stays.
    """
    found = near_duplicates(docs, id_col, text_col, words, max_bits)
    others = found.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("id"))
    rows = packed_rows(docs)
    return rows.join(others, rows["row"][id_col] == others["id"], "left_anti").select("row.*")
