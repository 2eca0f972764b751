"""Shards on a consistent-hash ring with virtual nodes and bounded loads.

Every row has a place on a ring of fixed ticks and belongs to the next virtual
node clockwise. A shard takes no more rows than its bound; what overflows goes
on clockwise to the next node whose shard has room. Rows of a tick are placed
together, so the placement is decided on the counts per tick, of which there
are a fixed number whatever the table's size.

A key that repeats many times is cut into runs with places of their own, so
copies of one key spread over the ring instead of filling one tick.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root

TICK_BITS = 14
_RUN = 4096


def _nodes(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(tick, shard) of every virtual node, clockwise."""
    place = lambda s, v: int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(), "big")
    return sorted((place(s, v) >> (64 - TICK_BITS), s) for s in range(shards) for v in range(virtual_nodes))


def load_bounds(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard may take.

    Without slack the bounds add up to the rows exactly, so any two shards
    differ by one row at most.
    """
    if slack > 0:
        return [-(-int(rows * (1 + slack)) // shards) + 1] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def place_ticks(
    counts: dict[int, int], shards: int, virtual_nodes: int, slack: float
) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each tick go: (tick, first, end, shard, slot of first).

    In each round every tick with rows left offers them to its next node, so
    a shard serves the ticks nearest to its nodes first.
    """
    nodes = _nodes(shards, virtual_nodes)
    ticks = [t for t, _ in nodes]
    room = load_bounds(sum(counts.values()), shards, slack)
    used = [0] * shards
    waiting = [(t, 0, n, bisect_left(ticks, t)) for t, n in sorted(counts.items())]
    placed = []
    while waiting:
        left = []
        for tick, first, end, node in waiting:
            shard = nodes[node % len(nodes)][1]
            take = min(end - first, room[shard] - used[shard])
            if take:
                placed.append((tick, first, first + take, shard, used[shard]))
                used[shard] += take
            if first + take < end:
                left.append((tick, first + take, end, node + 1))
        waiting = left
    return placed


def assign_shards(
    docs: DataFrame,
    key: str,
    carried: dict[str, Column],
    shards: int,
    virtual_nodes: int = 64,
    slack: float = 0.0,
) -> DataFrame:
    """One row per input row: the key, the carried columns, shard and slot.

    ``slack`` is the share by which a shard may exceed the mean; more slack
    moves fewer rows when the number of shards changes. Slots count from 0 in
    each shard without gaps. Rows alike in key and carried columns are
    interchangeable. A null key is a key like any other; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    columns = [key, *carried]
    runs = (
        docs.select(docs[key].alias(key), *[c.alias(n) for n, c in carried.items()])
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_run", F.explode(F.expr(f"sequence(0L, _copies - 1, {_RUN}L)")))
        .withColumn("_n", F.least(F.col("_copies") - F.col("_run"), F.lit(_RUN)))
        .withColumn("_tick", F.shiftrightunsigned(F.xxhash64(key, "_run"), 64 - TICK_BITS).cast("int"))
        .drop("_copies")
        .checkpoint()
    )
    counts = {r["_tick"]: r["n"] for r in runs.groupBy("_tick").agg(F.sum("_n").alias("n")).collect()}
    parts = spark.createDataFrame(
        place_ticks(counts, shards, virtual_nodes, slack),
        "_tick int, _first long, _end long, shard int, _slot long",
    )
    before = Window.partitionBy("_tick").orderBy(*columns, "_run")
    at = runs.withColumn("_at", F.sum("_n").over(before) - F.col("_n"))
    inside = at.join(F.broadcast(parts), "_tick").filter("_at < _end and _at + _n > _first")
    return inside.withColumn(
        "_row", F.explode(F.expr("sequence(greatest(_at, _first), least(_at + _n, _end) - 1)"))
    ).select(*columns, "shard", (F.col("_slot") + F.col("_row") - F.col("_first")).alias("slot"))
