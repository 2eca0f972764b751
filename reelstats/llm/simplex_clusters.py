"""Centroid clustering (k-means) that rules out centroids by n-simplex projection.

A few pivots are picked once. A vector's distances to them are turned into the apex of a
simplex whose base the pivots span: its first coordinates are exact, the last
is the height above the base. For two apexes, the distance between them is a lower bound of
the distance between their vectors, and with the last coordinate's sign turned it is an
upper bound. The apexes of all vectors are stored beside them, so every round only
projects the centroids, drops those whose lower bound exceeds the least upper bound,
and compares the rest by exact whole-number distances.

Vectors and centroids are whole numbers, and a centroid is the exact mean rounded down,
so results don't depend on how Spark splits the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import fresh_folder

PIVOTS = 8
#: With components below this, squared distances of vectors of 64 components fit 64 bits.
LARGEST = 1 << 27
#: Slack on the bounds, for what doubles lose.
_SLACK = 1e-6


class Simplex:
    """Projects vectors to apexes above the simplex that some pivots span."""

    def __init__(self, candidates: np.ndarray, most: int = PIVOTS) -> None:
        """Pick up to ``most`` of the candidates, each as far as can be from the span of those before."""
        points = candidates.astype("f8")
        chosen, heights = [0], ((points - points[0]) ** 2).sum(1)
        self.base = np.zeros((1, 0))  # a row of coordinates for every pivot
        while len(chosen) < most and heights.max() > 1e-6 * (1 + (points**2).sum(1).max()):
            chosen.append(int(heights.argmax()))
            self.pivots = points[chosen[:-1]]
            apex = self.apexes(points[chosen[-1:]])
            self.base = np.vstack([np.pad(self.base, ((0, 0), (0, 1))), apex])
            self.pivots = points[chosen]
            heights = self.apexes(points)[:, -1] ** 2
            heights[chosen] = 0
        self.pivots = points[chosen]

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One coordinate for each pivot, from the vectors' distances to the pivots."""
        squares = ((vectors[:, None, :] - self.pivots) ** 2).sum(2)
        found = np.zeros((len(vectors), len(self.pivots)))
        # Pivot i lies at (b_1 .. b_i, 0 ..): the difference of two squared distances gives coordinate i.
        for i in range(1, len(self.pivots)):
            own = self.base[i]
            known = found[:, : i - 1] @ own[: i - 1]
            found[:, i - 1] = (squares[:, 0] - squares[:, i] + own @ own - 2 * known) / (2 * own[i - 1])
        height = squares[:, 0] - (found[:, :-1] ** 2).sum(1)
        found[:, -1] = np.sqrt(np.maximum(height, 0))
        return found


def bounds(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distances between all pairs of two sets of apexes."""
    base = ((left[:, None, :-1] - right[None, :, :-1]) ** 2).sum(2)
    a, b = left[:, None, -1], right[None, :, -1]
    return base + (a - b) ** 2, base + (a + b) ** 2


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, projected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each vector's nearest centroid, ties to the smaller number."""
    lower, upper = bounds(apexes, projected)
    scale = (apexes**2).sum(1, keepdims=True) + (projected**2).sum(1).max()
    possible = lower - _SLACK * scale <= upper.min(1, keepdims=True) + 1
    best = np.full(len(vectors), np.iinfo("i8").max)
    cluster = np.zeros(len(vectors), "i8")
    for number, centroid in enumerate(centroids):
        rows = np.nonzero(possible[:, number])[0]
        distance = ((vectors[rows] - centroid) ** 2).sum(1)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], number
    return cluster, best


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(kind, copy=False)


def _assigned(centroids: np.ndarray, simplex: Simplex):
    """Rows (id, v, apex) with their cluster and distance."""
    projected = simplex.apexes(centroids.astype("f8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = nearest(_matrix(batch.column(1), "i8"), _matrix(batch.column(2), "f8"), centroids, projected)
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], ["id", "cluster", "distance"])

    return run


def _summed(centroids: np.ndarray, simplex: Simplex):
    """For each cluster and component, the vectors in a batch and their sum."""
    projected = simplex.apexes(centroids.astype("f8"))
    width = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(1), "i8")
            cluster, _ = nearest(vectors, _matrix(batch.column(2), "f8"), centroids, projected)
            found = np.unique(cluster)
            sums = np.stack([vectors[cluster == c].sum(0) for c in found])
            columns = [np.repeat(found, width), np.tile(np.arange(width), len(found)), np.repeat(np.bincount(cluster)[found], width), sums.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "place", "rows", "total"])

    return run


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, width: int = 64, scale: int = 64,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Every vector's cluster: id, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.

    Vectors with exactly ``width`` components, all finite, take part; others are left
    out. Each component x counts as the whole number floor(scale * x). The first
    centroids are the vectors whose SHA-256 of ``seed:id`` is smallest (fewer, if there
    are fewer vectors); rows without an id come last there, and of rows that share an id the smaller
    vector comes first. Each round moves every centroid to its vectors' mean, rounded
    down; one without vectors stays. A table without vectors gives no rows. Whole numbers of 2**27 or
    more raise a ValueError, as their distances could exceed a long.
    """
    spark = vectors.sparkSession
    own = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = own.filter((F.size("v") == width) & finite).withColumn("v", F.transform("v", lambda x: F.floor(x * scale)))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()
    kind = rows.schema["id"].dataType.simpleString()
    if not first:
        columns = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], f"`{id_col}` {kind}, {columns}")
    largest = rows.agg(F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()[0]
    if largest >= LARGEST:
        raise ValueError(f"a component of {largest} is too large for exact distances; the limit is {LARGEST}")
    centroids = np.array([r.v for r in first], "i8")
    simplex = Simplex(centroids)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(_matrix(batch.column(1), "f8"))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(apexes.ravel()), apexes.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["id", "v", "apex"])

    folder = fresh_folder(spark, "apexes")
    rows.mapInArrow(projected, f"id {kind}, v array<long>, apex array<double>").write.parquet(folder)
    stored = spark.read.parquet(folder)
    for _ in range(rounds):
        parts = stored.mapInArrow(_summed(centroids, simplex), "cluster long, place long, rows long, total long")
        # One row for each cluster and component.
        sums = parts.groupBy("cluster", "place").agg(F.sum("rows").alias("rows"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        for r in sums.collect():
            centroids[r.cluster, r.place] = int(r.total) // r.rows
    folder = fresh_folder(spark, "clusters")
    stored.mapInArrow(_assigned(centroids, simplex), f"id {kind}, cluster long, distance long").write.parquet(folder)
    found = spark.read.parquet(folder)
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [
        (c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
        for c, total in inertia.items()
    ]
    named = spark.createDataFrame(about, "cluster long, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select(
        F.col("id").alias(id_col), F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
