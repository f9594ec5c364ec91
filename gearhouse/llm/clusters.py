"""k-means on whole numbers, the nearest centroid found by a tournament of bisectors.

Halfway between two centroids lies a plane: on which side a vector is says
which of the two is nearer.  Normals and thresholds of these planes are whole
numbers, computed once a round for every pair of centroids; k - 1 sign tests
then leave one centroid to a vector, and a vector on the plane stays with the
smaller number.  Nothing is rounded, so reruns on any cluster agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.sources.store import materialize

# Whole numbers below this keep every distance of up to 64 components within 63 bits.
LARGEST = 1 << 27


class Bisectors:
    """Planes halfway between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of every point, the smaller one on a tie."""
        best = np.zeros(len(points), dtype=np.int64)
        for other in range(1, len(self.centroids)):
            beyond = (points * self.normals[best, other]).sum(axis=1) > self.thresholds[best, other]
            best[beyond] = other
        return best


def _points(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    return np.floor(np.array(column.flatten()).reshape(-1, dims) * scale).astype(np.int64)


def clusters(
    vectors: DataFrame,
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    k: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """One row per vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    A component x counts as ``floor(scale * x)``.  The first centroids are the
    ``k`` vectors whose ids have the smallest SHA-256 (with ``seed`` before
    them), fewer if there are fewer vectors; each round assigns all vectors
    and moves every centroid that has any to their mean, rounded down.
    ``distance`` is squared; ``cluster_inertia`` and ``inertia`` are its sums.

    Vectors that are NULL, of another length, or with NULL or non-finite
    components are left out; so are those with components of ``LARGEST /
    scale`` or more, whose distances fit no 64-bit number.  Repeated rows
    count as often as they occur, rows without an id like all others.  An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    sound = rows.where(F.size("v") == dims).where(
        F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST / scale), F.lit(False)))
    )
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = sound.orderBy(place.asc_nulls_last(), "v").limit(k).select("v").toArrow()
    centroids = _points(chosen["v"].combine_chunks(), dims, scale)

    for _ in range(rounds if len(centroids) else 0):
        planes = Bisectors(centroids)

        def add(batches: Iterator[pa.RecordBatch], planes=planes) -> Iterator[pa.RecordBatch]:
            # The last column counts the vectors.
            sums = np.zeros((len(planes.centroids), dims + 1), dtype=np.int64)
            for batch in batches:
                points = _points(batch["v"], dims, scale)
                np.add.at(sums, planes.nearest(points), np.pad(points, ((0, 0), (0, 1)), constant_values=1))
            cluster, component = np.indices(sums.shape)
            columns = [pa.array(x.ravel()) for x in (cluster, component, sums)]
            yield pa.record_batch(columns, names=["cluster", "component", "total"])

        partial = sound.select("v").mapInArrow(add, "cluster bigint, component bigint, total bigint")
        sums = np.zeros((len(centroids), dims + 1), dtype=np.int64)
        for row in partial.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():
            sums[row["cluster"], row["component"]] = row["total"]
        some = sums[:, -1] > 0
        centroids = centroids.copy()
        centroids[some] = sums[some, :-1] // sums[some, -1:]

    planes = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch["v"], dims, scale)
            cluster = planes.nearest(points)
            away = ((points - planes.centroids[cluster]) ** 2).sum(axis=1)
            columns = [batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(away)]
            yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])

    id_type = sound.schema["vec_id"].dataType.simpleString()
    assigned = materialize(sound.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint"))
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    totals = [
        (i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(centroids.tolist())
    ]
    totals = spark.createDataFrame(totals, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row per centroid.
    joined = assigned.join(F.broadcast(totals), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
