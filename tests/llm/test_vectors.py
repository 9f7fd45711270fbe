"""Clusters and nearest neighbours of made-up vectors against brute force."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm.centroids import cluster_vectors, nearest_centroids
from shelfline.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, cluster string, score string"
NAN, INF = float("nan"), float("inf")


def made_up_vectors(count: int, dimensions: int = 8) -> list[tuple]:
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(6, dimensions))
    return [(i, (centres[i % 6] + 0.4 * draw.normal(size=dimensions)).astype("float32").tolist()) for i in range(count)]


def frame(spark, rows):
    """Columns named like those of the results must not disturb them."""
    return spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA)


ODD = [(900, None), (901, [1.0, None] * 4), (902, [NAN] * 8), (903, [INF] * 8), (904, []), (905, [1.0] * 7)]


def test_search_finds_the_nearest_centroid_and_the_smaller_number_on_ties():
    draw = np.random.default_rng(1)
    points, centroids = draw.integers(-3, 4, (3000, 3)), draw.integers(-3, 4, (40, 3))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    best, distance = nearest_centroids(points, centroids)
    assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters_equal_plain_k_means(spark):
    rows = made_up_vectors(300)
    rows += [(1000 + i, rows[0][1]) for i in range(50)]
    points = np.floor(np.array([v for _, v in rows], dtype="float32").astype(float) * 64).astype(int)
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())[:5]
    centroids = points[first]
    for turn in range(4):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        best = distances.argmin(axis=1)
        if turn < 3:
            centroids = np.array([points[best == k].sum(axis=0) // (best == k).sum() if (best == k).any() else centroids[k]
                                  for k in range(5)])
    got = {r.vec_id: r for r in cluster_vectors(frame(spark, rows + ODD), clusters=5, dimensions=8).collect()}
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == {
        rows[i][0]: (best[i], distances[i].min()) for i in range(len(rows))}
    one = got[0]
    assert one.inertia == distances.min(axis=1).sum()
    assert one.cluster_inertia == distances[best == one.cluster].min(axis=1).sum()
    assert one.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[one.cluster])).encode()).hexdigest()


def test_clusters_of_few_or_no_vectors(spark):
    assert cluster_vectors(frame(spark, ODD), dimensions=8).count() == 0
    few = cluster_vectors(frame(spark, [(1, [0.5] * 8), (1, [0.5] * 8), (None, [2.0] * 8)]), dimensions=8).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in few) == [(0, 0), (1, 0), (1, 0)]
    with pytest.raises(ValueError):
        cluster_vectors(frame(spark, [(1, [1e30] * 8)]), dimensions=8)


def expected_neighbours(rows: list[tuple], k: int) -> dict:
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype="float32").astype(float)
    found = {}
    for i in range(0, len(rows)):
        if ids[i] % 20 == 0:
            scores = (vectors * vectors[i]).sum(axis=1)
            found[ids[i]] = [ids[j] for j in np.lexsort((ids, -scores)) if j != i][:k]
    return found


def test_neighbours_with_many_copies(spark):
    rows = made_up_vectors(200)
    rows += [(1000 + i, rows[3][1]) for i in range(100)]
    got = nearest_neighbours(frame(spark, [*rows, *ODD, (940, [0.0] * 8), (None, [9.0] * 8)]), F.col("vec_id") % 20 == 0, k=7)
    found = {}
    for row in got.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(found[row.query_id])
    assert found == expected_neighbours(rows, 7)


def test_neighbours_reach_nine_tenths_of_the_exact_ones(spark, monkeypatch):
    """Blocks large enough that most of their vectors are never compared."""
    monkeypatch.setattr("shelfline.llm.neighbours.LEAST_BLOCKS", 1)
    rows = made_up_vectors(12000, 32)
    expected = expected_neighbours(rows, 20)
    got = nearest_neighbours(frame(spark, rows), F.col("vec_id") % 20 == 0).select("query_id", "vec_id").collect()
    hits = sum(row.vec_id in expected[row.query_id] for row in got)
    assert len(got) == 20 * len(expected) and hits >= 0.9 * len(got)


def test_neighbours_of_an_empty_table_and_of_few_rows(spark):
    assert nearest_neighbours(frame(spark, []), F.lit(True)).count() == 0
    rows = nearest_neighbours(frame(spark, [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (5, [2.0, 0.0]), (7, [1.0])]),
                              F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in rows] == [(20, 1, 5, 2.0)]
