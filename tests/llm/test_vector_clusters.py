"""Clusters of vectors against a plain version, on small vectors made up here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ledgerline.llm import vector_clusters as vc

SCHEMA = "vec_id long, embedding array<float>, cluster int, place string"


def plain(rows, number, rounds):
    """Lloyd's clustering in memory."""
    kept = [(i, v) for i, v in rows if v is not None and len(v) == vc.AXES and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(256 * np.array([v for _, v in kept], np.float32).astype(float)).astype(np.int64)
    first = sorted(range(len(x)), key=lambda j: (hashlib.sha256(f"2:{kept[j][0]}".encode()).hexdigest(), x[j].tolist()))
    centroids = x[first[:number]]
    for turn in range(rounds + 1):
        distance = vc.distances(x, centroids)
        nearest = distance.argmin(axis=1)
        if turn < rounds:
            centroids = np.array(
                [x[nearest == k].sum(axis=0) // max(1, (nearest == k).sum()) if (nearest == k).any() else c for k, c in enumerate(centroids)]
            )
    return sorted((i, int(k), int(d)) for (i, _), k, d in zip(kept, nearest, distance.min(axis=1), strict=True)), centroids


def test_cluster_vectors(spark):
    random = np.random.default_rng(3)
    centres = random.normal(0, 1, (6, vc.AXES))
    rows = [(i, (centres[i % 6] + random.normal(0, 0.02, vc.AXES)).tolist()) for i in range(400)]
    same = rows[0][1]
    rows += [(1000 + i, same) for i in range(50)] + [(3, rows[4][1]), (7, None), (8, []), (9, [1.0] * 63)]
    rows += [(10, [None, *same[1:]]), (11, [float("nan"), *same[1:]]), (12, [float("-inf"), *same[1:]]), (13, [0.0] * vc.AXES)]
    docs = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    want, final = plain(rows, 12, 3)
    got, centroids = vc.cluster_vectors(docs, number=12, rounds=3)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert np.array_equal(centroids, final)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(5, [0.5] * vc.AXES, 1, "x")], SCHEMA)
    assert [tuple(r) for r in vc.cluster_vectors(one)[0].collect()] == [(5, 0, 0)]
    got, centroids = vc.cluster_vectors(one.limit(0))
    assert got.count() == 0 and len(centroids) == 0


def test_a_component_without_exact_distances_is_refused(spark):
    with pytest.raises(Exception, match="no exact distance"):
        vc.cluster_vectors(spark.createDataFrame([(5, [1e9] * vc.AXES, 1, "x")], SCHEMA))


def test_boxes_rule_out_far_centroids():
    random = np.random.default_rng(4)
    centroids = random.integers(-1000, 1000, (40, vc.AXES))
    vectors = centroids[7] + random.integers(-20, 20, (64, vc.AXES))
    near = vc.candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)
    assert near.tolist() == [7]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = 16
    cells = np.stack(np.meshgrid(range(side), range(side)), axis=-1).reshape(-1, 2)
    keys = vc.hilbert_keys(cells, 4)
    path = cells[sorted(range(len(cells)), key=lambda i: keys[i].tobytes())]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
