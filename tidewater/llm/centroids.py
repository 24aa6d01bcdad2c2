"""Clusters embedding vectors around centroids.

Each round, Spark assigns every vector to its nearest centroid and adds the
vectors of each cluster up.  A vector meets the centroids in the order of their
component means, from its own mean outward.  Two inequalities reject most of them
without a distance: with n components of means m and deviations v from the mean,

    distance >= n * (m1 - m2) ** 2                       (ends the scan)
    distance >= n * (m1 - m2) ** 2 + (v1 - v2) ** 2      (skips one centroid)

What is left is measured in integers, so results don't depend on how rows are dealt.

Defined results: vectors of another size than asked, null ones, and those with null,
non-finite or very large components have no row; of equally near centroids the one
with the smallest number is taken; with fewer vectors than clusters each starts one;
an empty table gives no rows; rows that share an id are separate vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import staged
from tidewater.llm.vectors import integer_vectors, matrix

SLACK = 1e-9  # bounds are rounded, distances are not


class NearestCentroid:
    """Finds the nearest of some integer centroids for many vectors at once."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.centroids = centroids[self.order]
        self.sums = sums[self.order].astype(float)
        self.deviations = self.deviation(self.centroids)

    @staticmethod
    def deviation(vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(vectors - vectors.mean(axis=1, keepdims=True)).sum(axis=1))

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, and the squared distance to it."""
        count, size = vectors.shape
        vectors = vectors.astype(np.int64)
        sums, deviations = vectors.sum(axis=1).astype(float), self.deviation(vectors)
        near = np.full(count, len(self.order))
        best = np.full(count, np.iinfo(np.int64).max)
        right = np.searchsorted(self.sums, sums)
        left, active = right - 1, np.arange(count)
        padded = np.concatenate([self.sums, [np.inf, -np.inf]])  # beyond the last, before the first
        while len(active):
            gap_left = sums[active] - padded[left[active]]
            gap_right = padded[right[active]] - sums[active]
            go_left = gap_left <= gap_right
            bound = np.square(np.minimum(gap_left, gap_right)) / size * (1 - SLACK)
            going = bound <= best[active]
            going &= np.isfinite(bound)
            active, go_left, bound = active[going], go_left[going], bound[going]
            place = np.where(go_left, left[active], right[active])
            left[active] -= go_left
            right[active] += ~go_left
            spread = np.square(deviations[active] - self.deviations[place])
            slack = SLACK * (1 + np.square(deviations[active]))
            close = bound + spread * (1 - SLACK) - slack <= best[active]
            rows, place = active[close], place[close]
            difference = vectors[rows] - self.centroids[place]
            distance = np.einsum("ij,ij->i", difference, difference)
            number = self.order[place]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < near[rows]))
            near[rows[better]], best[rows[better]] = number[better], distance[better]
        return near, best


def _sums(centroids: np.ndarray):
    """Per task, the size and the component sums of each cluster."""
    search, size = NearestCentroid(centroids), centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = matrix(batch.column(0), size)
            near, _ = search.assign(vectors)
            counts += np.bincount(near, minlength=len(centroids))
            for number in np.unique(near):
                sums[number] += vectors[near == number].sum(axis=0, dtype=np.int64)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array(counts[found]), pa.array(list(sums[found]), pa.list_(pa.int64()))],
            ["cluster", "vectors", "sums"])

    return run


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its cluster's mean; one without vectors stays."""
    parts = vectors.select("codes").mapInArrow(_sums(centroids), "cluster int, vectors bigint, sums array<bigint>")
    totals = parts.select("cluster", "vectors", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum("vectors").alias("vectors"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    after = centroids.copy()
    for cluster, place, count, total in totals.collect():  # clusters times components
        after[cluster, place] = int(total) // count
    return after


def _assigned(centroids: np.ndarray):
    search, size = NearestCentroid(centroids), centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, distance = search.assign(matrix(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(near, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64,
                    clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """One row per vector: its cluster, the squared distance to its centroid, and sums of these.

    The first centroids are the vectors whose ids come first when hashed with ``seed``.
    """
    spark = table.sparkSession
    vectors = staged(integer_vectors(table, id_col, vector_col, size), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn, "codes").limit(clusters).select("codes").collect()
    empty = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], empty)
    centroids = np.array([np.frombuffer(row[0], "<i4") for row in first]).astype(np.int64)
    for _ in range(rounds):
        after = moved(vectors, centroids)
        if np.array_equal(after, centroids):  # all further rounds would end here as well
            break
        centroids = after
    found = staged(vectors.mapInArrow(_assigned(centroids), "vec_id bigint, cluster int, distance bigint"), "clusters")
    inertia = {row[0]: int(row[1]) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    figures = [(number, inertia[number], sum(inertia.values()),
                hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
               for number in inertia]
    about = spark.createDataFrame(figures, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
