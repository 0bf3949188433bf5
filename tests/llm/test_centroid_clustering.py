"""Clusters against plain k-means in whole numbers, on made-up vectors."""

import hashlib

import numpy as np

from fennec.llm import centroid_clustering


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((5, 6)) * 3
    rows = [(i, [float(x) for x in centres[i % 5] + rng.standard_normal(6)]) for i in range(600)]
    rows += [(i, rows[0][1]) for i in range(600, 700)]
    odd = [(800, None), (801, []), (802, [1.0] * 5), (803, [float("nan")] * 6), (804, [None] * 6), (805, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<double>, cluster string")
    found = centroid_clustering.cluster_vectors(table, k=4, rounds=5, dimensions=6).collect()

    vectors = np.floor(1024 * np.array([v for _, v in rows])).astype(int)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())
    centroids = vectors[order[:4]]
    for left in range(5, -1, -1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = distances.argmin(1)
        if left:
            centroids = np.array([vectors[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else centroids[c] for c in range(4)])
    best = distances.min(1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [(i, nearest[i], best[i], best[nearest == nearest[i]].sum(), best.sum(), digests[nearest[i]]) for i in range(len(rows))]
    assert sorted(map(tuple, found)) == expected


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, 1e30]), (None, [-0.5, 0.0])], "vec_id long, embedding array<double>")
    found = centroid_clustering.cluster_vectors(table, dimensions=2).collect()
    assert {r.cluster for r in found} == {0, 1} and {r.inertia for r in found} == {0}
    empty = centroid_clustering.cluster_vectors(table.limit(0), dimensions=2)
    assert empty.count() == 0 and empty.columns == centroid_clustering.cluster_vectors(table, dimensions=2).columns


def test_codes_settle_most_vectors_near_their_centroid():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, (8, 64))
    vectors = np.repeat(centroids, 50, axis=0) + rng.integers(-50, 50, (400, 64))
    cells = centroid_clustering.Cells(vectors, vectors.min(0), vectors.max(0))
    unread = np.full_like(vectors, 1 << 20)  # would give other results if it were used
    assert (centroid_clustering.assign(cells.encode(vectors), unread, centroids, cells.intervals(centroids)) == np.repeat(np.arange(8), 50)).all()
