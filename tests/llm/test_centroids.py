"""Clustering against a plain search of all centroids."""

import hashlib

import numpy as np
import pytest

from quadro.llm import centroids


def brute_force(rows, clusters, rounds):
    kept = {i: np.floor(np.array(v, np.float64) * 256).astype(np.int64) for i, v in rows}
    drawn = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    middle = [kept[i] for i in drawn[:clusters]]
    for last in [False] * rounds + [True]:
        found = {i: min(((int(((v - m) ** 2).sum()), c) for c, m in enumerate(middle))) for i, v in kept.items()}
        if last:
            return {i: (c, d) for i, (d, c) in found.items()}, middle
        for c in range(len(middle)):
            if own := [kept[i] for i in kept if found[i][1] == c]:
                middle[c] = np.array([int(x) // len(own) for x in np.sum(own, axis=0)])


@pytest.mark.parametrize("spread", [0.01, 2.0])
def test_threshold_search_equals_all_distances_also_with_ties(spread):
    rng = np.random.default_rng(5)
    middle = rng.integers(-9, 9, (30, 4))
    middle[7] = middle[21]
    vectors = np.concatenate([middle, rng.normal(0, 9 * spread, (700, 4)).astype(np.int64)])
    distances = ((vectors[:, None] - middle[None]) ** 2).sum(axis=2)
    best, least = centroids.nearest_centroids(vectors, middle)
    assert (best == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_clusters_equal_brute_force_and_odd_vectors_are_left_out(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=5) + i % 3).tolist()) for i in range(300)]
    rows += [(400, rows[0][1]), (401, rows[0][1])]
    odd = [(500, None), (501, []), (502, [1.0] * 4), (503, [None] * 5), (504, [float("nan")] * 5), (505, [float("inf")] * 5), (506, [1e30] * 5)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster int, vector string").repartition(3)
    got = centroids.cluster_vectors(table, clusters=8, rounds=4, dims=5).collect()
    want, middle = brute_force(rows, 8, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(rows)
    for r in got:
        assert r.inertia == sum(d for _, d in want.values()) and r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[r.cluster])).encode()).hexdigest()


def test_few_vectors_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (None, [1.0, 2.0]), (3, [9.0, 9.0])], "vec_id long, embedding array<float>")
    got = centroids.cluster_vectors(rows, dims=2).collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in got) == [(0, 0, 0), (0, 0, 0), (3, 0, 0)]
    assert centroids.cluster_vectors(rows.limit(0), dims=2).count() == 0
