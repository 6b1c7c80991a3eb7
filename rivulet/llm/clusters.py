"""Group vectors around centroids, with exact integer arithmetic.

The nearest centroid is found by Orchard's search. Each centroid has a list of
the others by distance. A vector walks along its centroid's list, moves to the
list of any closer centroid it meets, measures none twice, and stops at an entry
more than twice as far from its centroid as the vector is: by the triangle
inequality nothing beyond can be as near. All vectors of a batch walk side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import saved

#: Up to a thousand components of this size have squared distances that fit into 64 bits four times over.
LARGEST = 1 << 24


class Orchard:
    """Centroids with the sorted lists of their neighbours."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.stack([((centroids - centroid) ** 2).sum(axis=1) for centroid in centroids])
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smallest of equally near ones, and the squared distance."""
        size, count = len(vectors), len(self.centroids)
        best = np.zeros(size, dtype=np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        seen = np.zeros((size, count), dtype=bool)
        seen[:, 0] = True
        place = np.zeros(size, dtype=np.int64)
        walking = np.arange(size)
        while len(walking):
            own, at = best[walking], place[walking]
            # Distances are squared, so twice as far is four times as much.
            on = self.apart[own, at] <= 4 * distance[walking]
            walking, own, at = walking[on], own[on], at[on]
            other = self.neighbours[own, at]
            place[walking] += 1
            new = ~seen[walking, other]
            met, other = walking[new], other[new]
            seen[met, other] = True
            found = ((vectors[met] - self.centroids[other]) ** 2).sum(axis=1)
            closer = (found < distance[met]) | ((found == distance[met]) & (other < best[met]))
            moved = met[closer]
            best[moved], distance[moved], place[moved] = other[closer], found[closer], 0
            walking = walking[place[walking] < count]
        return best, distance


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = values.reshape(len(vectors), -1)
    if matrix.size and np.abs(matrix).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST} of zero")
    return matrix


def _sums(centroids: np.ndarray) -> Callable:
    """Per task, the number and the componentwise sum of the vectors nearest to each centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orchard = Orchard(centroids)
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0))
            nearest, _ = orchard.nearest(vectors)
            np.add.at(total, nearest, vectors)
            count += np.bincount(nearest, minlength=len(centroids))
        cluster, place = np.indices(centroids.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (cluster, place, total.reshape(-1), count[cluster])], names=["cluster", "place", "total", "count"]
        )

    return run


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; those without any stay."""
    sums = vectors.select("vector").mapInArrow(_sums(centroids), "cluster bigint, place bigint, total bigint, count bigint")
    wide = (F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in ("total", "count"))
    centroids = centroids.copy()
    for row in sums.groupBy("cluster", "place").agg(*wide).where("count > 0").collect():  # one row per component
        centroids[row["cluster"], row["place"]] = int(row["total"]) // int(row["count"])
    return centroids


def _assigned(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orchard = Orchard(centroids)
        for batch in batches:
            nearest, distance = orchard.nearest(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"]
            )

    return run


def grid_vectors(vectors: DataFrame, id_column: str, vector_column: str, size: int, scale: float) -> DataFrame:
    """Vectors of ``size`` finite components as integers: each component times ``scale``, rounded down.

    Vectors that are null, of another size or with a null or non-finite component are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    usable = F.when(F.size(vector) == size, F.when(finite, vector))
    return (
        vectors.select(F.col(id_column).cast("bigint").alias("id"), usable.alias("vector"))
        .where(F.col("vector").isNotNull())
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    )


def cluster_vectors(
    vectors: DataFrame, *, clusters: int, rounds: int, seed: int = 0, scale: float = 256.0, size: int = 64,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to centroids that move ``rounds`` times; returns the assignment and the centroids.

    Vectors are put on an integer grid (``grid_vectors``), so results do not depend on
    the order of additions. The first centroids are the vectors whose ids have the smallest
    SHA-256 together with ``seed``; with fewer vectors there are fewer clusters.
    The assignment has ``id``, ``cluster`` and the squared ``distance``, one row per
    usable vector, repeated rows and ids included; an empty table gives an empty one.
    """
    kept = saved(grid_vectors(vectors, id_column, vector_column, size, scale), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(drawn, "vector").limit(clusters).collect()  # as many rows as clusters
    centroids = np.array([row["vector"] for row in first], dtype=np.int64).reshape(len(first), size)
    if not len(centroids):
        return kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    for _ in range(rounds):
        centroids = _moved(kept, centroids)
    return kept.select("id", "vector").mapInArrow(_assigned(centroids), "id bigint, cluster int, distance bigint"), centroids


def with_inertia(assigned: DataFrame) -> DataFrame:
    """Add the summed distances of each row's cluster and of all clusters."""
    assigned = saved(assigned, "clusters")
    per_cluster = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia")  # one row per cluster
    return assigned.join(F.broadcast(per_cluster.select("*", total)), "cluster")
