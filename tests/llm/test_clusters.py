"""Clustering against all distances, by exact integers."""

import hashlib
import math

import numpy as np

from rivulet.llm import clusters


def test_search_finds_the_first_of_the_nearest():
    draw = np.random.default_rng(3)
    for count, size, limit in ((1, 3, 3), (7, 2, 4), (30, 1, 20), (40, 64, 60)):
        centroids, vectors = draw.integers(-limit, limit, (count, size)), draw.integers(-limit, limit, (800, size))
        nearest, distance = clusters.Orchard(centroids).nearest(vectors)
        every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assert (nearest == every.argmin(axis=1)).all()
        assert (distance == every.min(axis=1)).all()


def plain_clusters(rows, count, rounds, seed):
    first = sorted(rows, key=lambda row: hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest())[:count]
    vectors, centroids = np.array([v for _, v in rows]), np.array([v for _, v in first])
    for step in range(rounds + 1):
        every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = every.argmin(axis=1)
        for k in set(nearest.tolist()) if step < rounds else ():
            own = vectors[nearest == k]
            centroids[k] = own.sum(axis=0) // len(own)
    return sorted((i, int(k), int(d)) for (i, _), k, d in zip(rows, nearest, every.min(axis=1))), centroids


def test_rounds_equal_a_plain_version(spark):
    draw = np.random.default_rng(4)
    values = draw.normal(0, 0.2, (700, 4)).round(2).astype(np.float32)
    values[100:400] = values[0]  # one very common vector
    odd = [(700, None), (701, [0.1]), (702, [0.1, None, 0.2, 0.3]), (703, [0.1, math.nan, 0.2, 0.3]), (704, [math.inf] * 4)]
    rows = [(i, value.tolist()) for i, value in enumerate(values)]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd], "vec_id bigint, embedding array<float>, cluster string")
    options = {"clusters": 9, "rounds": 4, "seed": 2, "size": 4}
    assigned, centroids = clusters.cluster_vectors(table.repartition(4), **options)
    expected, moved = plain_clusters([(i, [math.floor(256 * x) for x in value]) for i, value in rows], 9, 4, 2)
    found = clusters.with_inertia(assigned).collect()
    assert sorted((row.id, row.cluster, row.distance) for row in found) == expected
    assert (centroids == moved).all()
    assert {row.inertia for row in found} == {sum(d for _, _, d in expected)}
    for row in found:
        assert row.cluster_inertia == sum(d for _, k, d in expected if k == row.cluster)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5])], "vec_id bigint, embedding array<double>")
    assigned, centroids = clusters.cluster_vectors(table, clusters=5, rounds=2, size=2)
    assert [tuple(row) for row in assigned.collect()] == [(1, 0, 0)] * 2
    assert len(centroids) == 2
    assigned, centroids = clusters.cluster_vectors(table.limit(0), clusters=5, rounds=2, size=2)
    assert clusters.with_inertia(assigned).collect() == [] and len(centroids) == 0
