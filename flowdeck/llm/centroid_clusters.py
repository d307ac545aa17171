"""Cluster vectors around moving centroids, exactly, with few full comparisons.

Vectors are compared as whole numbers, so results do not depend on the order in
which rows are added up. Every vector's distances to a few fixed pivots are
computed once and stored beside it. By the triangle inequality, the distance
between a vector and a centroid is at least the difference of their distances
to any pivot. Each round, these differences rule out most centroids of a
vector, and only those that remain are compared with it in full.

A task adds up its vectors per cluster before anything is shuffled. The driver
holds only centroids, pivots and one sum per cluster and component.

Defined results: vectors that are null, have another number of components, or
hold null or non-finite ones are left out. Components beyond ``LIMIT`` whole
steps count as ``LIMIT``, so that squared distances fit a long. Rows that repeat
an id are vectors of their own, and rows with a null id take part but never
start a centroid while others can. With fewer vectors than clusters, every
vector starts one. Equal distances go to the smaller cluster number. An empty
table gives an empty result, other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.sinks.tables import stage
from flowdeck.sources.tables import read_table

LIMIT = 2 ** 27
PIVOTS = 12
CANDIDATES = 256  # rows from which pivots are chosen; they only affect speed
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_points(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id, point``: usable vectors with every component x as floor(scale * x)."""
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    steps = F.transform(values, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))))
    return vectors.where((F.size("embedding") == dims) & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), steps.cast("array<int>").alias("point"))


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the ``points``, each the farthest from those chosen before."""
    chosen, nearest = [0], np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
        chosen.append(int(nearest.argmax()))
    return points[chosen]


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances between all ``points`` and a few ``others``, in double precision."""
    return np.stack([np.sqrt(((points - other) ** 2).sum(axis=1, dtype=np.float64)) for other in others], axis=1)


def nearest_centroids(points: np.ndarray, reach: np.ndarray, centroids: np.ndarray,
                      centroid_reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Per point its nearest centroid and squared distance; also how many distances were computed.

    ``reach`` and ``centroid_reach`` are the distances to the pivots.
    """
    bound = np.zeros((len(points), len(centroids)))
    for of_points, of_centroids in zip(reach.T, centroid_reach.T):
        np.maximum(bound, np.abs(of_points[:, None] - of_centroids), out=bound)
    least = np.maximum(bound * (1 - 1e-9) - 1e-6, 0) ** 2  # rounding never rules out the nearest
    cluster = bound.argmin(axis=1)
    best = ((points - centroids[cluster]) ** 2).sum(axis=1)
    compared = len(points)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((least[:, number] <= best) & (cluster != number))
        found = ((points[rows] - centroid) ** 2).sum(axis=1)
        closer = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = found[closer], number
        compared += len(rows)
    return cluster, best, compared


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector.

    The first centroids are the vectors with the smallest SHA-256 of ``1:<vec_id>``.
    """
    spark = vectors.sparkSession
    points = whole_points(vectors, dims, scale)
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(digest.asc_nulls_last(), "point").limit(max(clusters, CANDIDATES)).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    sample = np.array([row.point for row in first], dtype=np.int64)
    centroids, pivots = sample[:clusters], spread_out(sample, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = distances(_matrix(batch.column("point"), np.int64), pivots)
            offsets = pa.array(np.arange(len(reach) + 1) * len(pivots), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, reach.ravel())],
                                             ["vec_id", "point", "reach"])

    table = stage(points.mapInArrow(measure, "vec_id long, point array<int>, reach array<double>"), "pivot_distances")

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = _matrix(batch.column("point"), np.int64)
        return rows, *nearest_centroids(rows, _matrix(batch.column("reach"), np.float64), centroids,
                                        distances(centroids, pivots))[:2]

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
            for batch in batches:
                rows, cluster, _ = assign(batch, centroids)
                for number in np.unique(cluster):
                    sums[number] += rows[cluster == number].sum(axis=0)
                sizes += np.bincount(cluster, minlength=len(centroids))
            yield pa.RecordBatch.from_pydict({
                "cluster": np.repeat(np.arange(len(centroids), dtype=np.int32), dims),
                "at": np.tile(np.arange(dims, dtype=np.int32), len(centroids)),
                "total": sums.ravel(), "size": np.repeat(sizes, dims)})

        moved = centroids.copy()
        for row in (table.mapInArrow(add_up, "cluster int, at int, total long, size long").groupBy("cluster", "at")
                    .agg(F.sum("total").alias("total"), F.sum("size").alias("size")).where("size > 0").collect()):
            moved[row.cluster, row.at] = row.total // row.size
        centroids = moved

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, squared = assign(batch, centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "cluster": cluster.astype(np.int32),
                                              "distance": squared})

    labelled = stage(table.mapInArrow(label, "vec_id long, cluster int, distance long"), "clustered_vectors")
    sums = {row.cluster: row.total for row in labelled.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    facts = spark.createDataFrame([
        (number, _as_long(sums[number]), _as_long(sum(sums.values())),
         hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest()) for number in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster: a bounded broadcast.
    return labelled.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _as_long(total) -> int | None:
    """``total``, or null where it does not fit a long."""
    return int(total) if total < 2 ** 63 else None


def centroid_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the 64-component vectors of ``embeddings``."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
