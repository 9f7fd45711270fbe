"""Exact k-means on integer vectors, with Orchard's search for the nearest centroid.

Every centroid has a list of all others, nearest first. The search for a vector walks the list of the
nearest centroid found so far. As soon as it meets a nearer one, it goes on in that one's list. It ends at
the first centroid that is more than twice as far from the current one as the vector is: by the triangle
inequality, no later one can be nearer. Centroids already compared are marked, so none is compared twice.

All arithmetic is on integers, so results don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.vectors import is_usable, matrix
from shelfline.plans.workspace import staged

#: Scaled components stay below this, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
#: Vectors searched at a time.
TOGETHER = 4096


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of every point, and its squared distance; ties go to the smaller number."""
    between = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    lists = between.argsort(axis=1, kind="stable")
    best = np.zeros(len(points), dtype=np.int64)
    distance = ((points - centroids[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(centroids)), dtype=bool)
    seen[:, 0] = True
    place = np.zeros(len(points), dtype=np.int64)
    walking = np.arange(len(points))
    while len(walking):
        listed = lists[best[walking], place[walking]]
        within = between[best[walking], listed] <= 4 * distance[walking]
        walking, listed = walking[within], listed[within]
        place[walking] += 1
        new = ~seen[walking, listed]
        point, other = walking[new], listed[new]
        seen[point, other] = True
        found = ((points[point] - centroids[other]) ** 2).sum(axis=1)
        nearer = (found < distance[point]) | ((found == distance[point]) & (other < best[point]))
        jumping = point[nearer]
        best[jumping], distance[jumping], place[jumping] = other[nearer], found[nearer], 0
        walking = walking[place[walking] < len(centroids)]
    return best, distance


def _scaled(vectors: pa.ListArray, scale: int) -> np.ndarray:
    points = np.floor(matrix(vectors).astype(np.float64) * scale)
    if np.abs(points).max(initial=0) >= LARGEST:
        raise ValueError(f"a component times {scale} is not below {LARGEST}; use a smaller scale")
    return points.astype(np.int64)


def _searched(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[tuple]:
    """Slices of the batches with their scaled points, nearest centroids and distances."""
    for batch in batches:
        for start in range(0, batch.num_rows, TOGETHER):
            some = batch.slice(start, TOGETHER)
            points = _scaled(some.column("vector"), scale)
            yield some, points, *nearest_centroids(points, centroids)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Every centroid moved to the rounded-down mean of its vectors; one without vectors stays."""
    count, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((count, dimensions), dtype=np.int64), np.zeros(count, dtype=np.int64)
        for _, points, best, _ in _searched(batches, centroids, scale):
            np.add.at(total, best, points)
            members += np.bincount(best, minlength=count)
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(members), pa.array(list(total))],
                                         names=["cluster", "members", "total"])

    per_task = vectors.select("vector").mapInArrow(sums, "cluster int, members bigint, total array<bigint>")
    rows = per_task.groupBy("cluster").agg(
        F.sum("members").alias("members"),
        F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(dimensions)]).alias("total")).collect()
    moved = centroids.copy()
    for row in rows:
        if row["members"]:
            moved[row["cluster"]] = [value // row["members"] for value in row["total"]]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Cluster vectors; each component is multiplied by ``scale`` and rounded down first.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all rows) and ``centroid_sha256``, a digest of the centroid's components.

    The first centroids are the vectors with the smallest hash of their id, so a rerun gives the same
    result. Null vectors, those of another length and those with a null or non-finite component are left
    out. Repeated rows count each time. Fewer vectors than ``clusters`` give as many clusters; an empty
    table gives no rows. Other columns are not read.
    """
    usable = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector")).where(
        (F.size("vector") == dimensions) & is_usable(F.col("vector")))
    seed = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(seed.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()
    id_type = usable.schema["vec_id"].dataType.simpleString()
    result = f"vec_id {id_type}, cluster int, distance bigint"
    spark = vectors.sparkSession
    if first.num_rows == 0:
        return spark.createDataFrame([], f"{result}, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    centroids = _scaled(first.column("vector").combine_chunks(), scale)
    for _ in range(rounds):
        centroids = _moved(usable, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, _, best, distance in _searched(batches, centroids, scale):
            yield pa.RecordBatch.from_arrays([some.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    assigned = staged(usable.mapInArrow(assign, result), "clustered_vectors")
    sums = {row["cluster"]: row["sum"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    about = spark.createDataFrame(
        [(cluster, inertia, sum(sums.values()), digests[cluster]) for cluster, inertia in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row for each cluster, however many vectors there are.
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                               "centroid_sha256")
