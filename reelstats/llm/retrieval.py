"""Exact top-k search by inner product, with vectors grouped by length.

All vectors are cut into buckets of similar length (norm), longest first. Every
query first meets the longest bucket, which gives it a score that its k-th best
match cannot be below. A later bucket can only matter to a query whose own length
times the bucket's greatest length reaches that score, so each query visits the
first few buckets only. Within a bucket, the score needed divided by both lengths
is a threshold on the cosine. Where it is high, a candidate must also agree with
the query in the query's largest coordinates, and those that can't are discarded by
coordinates; where it is low, by their length alone. What is left is verified by
its full inner product.

Queries travel in blocks to the buckets they need; no bucket or block holds more
than a fixed number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root

BUCKET = 4096
_QUERIES = 512
#: Cosine from which single coordinates tell enough to be looked at first.
_COORDINATE_COSINE = 0.6
_FOCUS = 4
#: Sums of products are exact in doubles while the product of two vectors' lengths is no greater.
_EXACT = float(1 << 52)
_LARGEST = (1 << 63) - 1


def usable(vector: str) -> str:
    """SQL condition: a vector without null, infinite or NaN components."""
    return f"{vector} is not null and size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    found = np.zeros((len(sizes), width))
    found[np.arange(width) < sizes[:, None]] = values
    return found


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(ids) > 4 * k:
        least = np.partition(scores, -k)[-k]
        near = np.nonzero(scores >= least)[0]
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def exact_scores(vectors: np.ndarray, query: np.ndarray, reach: float) -> np.ndarray:
    """Inner products of whole numbers; those beyond 64-bit integers count as the largest such.

    ``reach`` is at least the length of the query times that of any of the vectors.
    """
    scores = vectors @ query
    if reach <= _EXACT:
        return scores
    with np.errstate(over="ignore"):
        long = np.nonzero(~(np.sqrt((vectors**2).sum(1)) * np.sqrt(query @ query) <= _EXACT))[0]
    if not len(long):
        return scores.astype(np.int64)
    scores[long] = 0
    found, own = scores.astype(np.int64), [int(x) for x in query]
    for i in long:
        total = sum(int(x) * y for x, y in zip(vectors[i], own))
        found[i] = max(-_LARGEST, min(_LARGEST, total))
    return found


def search_bucket(
    query_ids: np.ndarray, queries: np.ndarray, needed: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the places and scores of its best matches in a bucket that reach the score it needs."""
    squares = (vectors**2).sum(1)
    norms = np.sqrt(squares)
    order = np.argsort(-norms, kind="stable")
    longest_first = norms[order]
    products = None
    for i, query in enumerate(queries):
        own_squares = float(query @ query)
        own = np.sqrt(own_squares)
        reach = own * norms.max(initial=0.0)
        if reach * (1 + 1e-9) < needed[i]:
            continue
        if reach and needed[i] / reach >= _COORDINATE_COSINE:
            # Over the focus coordinates f: q.v <= q_f.v_f + |rest of q| * |rest of v|.
            focus = np.argpartition(-np.abs(query), min(_FOCUS, len(query) - 1))[:_FOCUS]
            part = vectors[:, focus]
            rest = np.sqrt(np.maximum(squares - (part**2).sum(1), 0)) * np.sqrt(max(own_squares - (query[focus] ** 2).sum(), 0))
            may = np.nonzero((part @ query[focus] + rest) * (1 + 1e-9) + 1e-6 >= needed[i])[0]
            scores = exact_scores(vectors[may], query, reach)
        elif needed[i] > 0:
            may = order[: np.searchsorted(-longest_first * own * (1 + 1e-9), -needed[i], "right")]
            scores = exact_scores(vectors[may], query, reach)
        elif reach > _EXACT:
            may, scores = np.arange(len(ids)), exact_scores(vectors, query, reach)
        else:
            if products is None:
                products = vectors @ queries.T
            may, scores = np.arange(len(ids)), products[:, i]
        fits = (scores >= needed[i]) & (ids[may] != query_ids[i])
        may, scores = may[fits], scores[fits]
        best = _best(ids[may], scores, k)
        if len(best):
            yield i, may[best], scores[best].astype(np.int64)


def _blocks(limit: int, width: int):
    """Put the rows (id, v, needed) of a partition together, ``limit`` to a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= limit:
                yield from cut(held)
                held, count = [], 0
        if count:
            yield from cut(held)

    def cut(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        for at in range(0, table.num_rows, limit):
            part = table.slice(at, limit)
            vectors, needed = _matrix(part.column("v"), width), part.column("needed").to_numpy()
            norms = np.sqrt((vectors**2).sum(1))
            # The least length that a partner of any of these needs.
            least = float(np.where(needed > 0, needed / np.maximum(norms, 1e-9), 0).min())
            columns = {
                "longest": pa.array([float(norms.max())]),
                "least": pa.array([least * (1 - 1e-9)]),
                "ids": pa.array([part.column("id").to_numpy().astype("<i8").tobytes()], pa.binary()),
                "needed": pa.array([needed.astype("<f8").tobytes()], pa.binary()),
                "vectors": pa.array([vectors.astype("<f8").tobytes()], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _unpacked(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "<i8"), np.frombuffer(vectors, "<f8").reshape(-1, width)


def _first_needs(block: tuple[bytes, bytes], width: int, k: int):
    """Add ``needed``: each query's k-th best score in one bucket, or minus infinity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = _unpacked(*block, width)
        longest = np.sqrt((vectors**2).sum(1).max())
        for batch in batches:
            found = np.full(batch.num_rows, -np.inf)
            own = batch.column(0).to_numpy()
            for i, query in enumerate(_matrix(batch.column(1), width)):
                scores = exact_scores(vectors, query, longest * np.sqrt(query @ query))[ids != own[i]]
                if len(scores) >= k:
                    found[i] = np.partition(scores, -k)[-k]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found)], ["id", "v", "needed"])

    return run


def _verified(width: int, k: int):
    """Search each (query block, bucket) pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, queries = _unpacked(row["query_ids"], row["queries"], width)
                ids, vectors = _unpacked(row["ids"], row["vectors"], width)
                needed = np.frombuffer(row["needed"], "<f8")
                for i, at, scores in search_bucket(query_ids, queries, needed, ids, vectors, k):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), query_ids[i])), pa.array(ids[at]), pa.array(scores)],
                        ["query_id", "id", "score"],
                    )

    return run


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank from 1, id, score) of each query's k highest inner products.

    Both tables have an id and a vector of whole numbers. A row with the query's own
    id is no match for it. Unusable vectors (see :func:`usable`) and null ids take no
    part; of two lengths, the shorter vector counts as filled up with zeros.
    All scores are exact; those beyond the range of a long count as its largest or least number.
    Ties go to the smaller id. A query without any candidate gives no rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)

    def prepared(table: DataFrame) -> DataFrame:
        rows = table.select(table[id_col].cast("long").alias("id"), table[vector_col].alias("v"))
        return rows.filter("id is not null").filter(usable("v")).withColumn("v", F.expr("transform(v, x -> double(x))"))

    candidates, asked = prepared(vectors), prepared(queries)
    squares = F.expr("aggregate(v, 0D, (a, x) -> a + x * x)")
    count, width = candidates.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    query_width = asked.agg(F.max(F.size("v"))).first()[0]
    if not count or not query_width:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    width = max(width, query_width)
    block = "longest double, least double, ids binary, needed binary, vectors binary"
    buckets = (
        candidates.repartitionByRange(-(-count // BUCKET), squares.desc(), "id")
        .withColumn("needed", F.lit(0.0))
        .mapInArrow(_blocks(BUCKET, width), block)
        .select("longest", "ids", "vectors")
        .checkpoint()
    )
    longest = buckets.orderBy(F.desc("longest")).first()
    needs = asked.mapInArrow(
        _first_needs((bytes(longest["ids"]), bytes(longest["vectors"])), width, k), "id long, v array<double>, needed double"
    )
    # Queries of similar length share a block, so that a needy one doesn't take short ones along.
    asking = needs.sortWithinPartitions(squares).mapInArrow(_blocks(_QUERIES, width), block).select(
        "least", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "needed"
    )
    # Blocks of the stated queries meet the buckets long enough for one of them.
    pairs = buckets.join(asking, F.col("longest") >= F.col("least"))
    found = pairs.select("query_ids", "queries", "needed", "ids", "vectors").mapInArrow(
        _verified(width, k), "query_id long, id long, score long"
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
