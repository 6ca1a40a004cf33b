"""Exact k-means on integer-quantized vectors, using the Shallot nearest-centroid search (Borgelt, 2020).

Between iterations, each vector stores its two nearest centroids, an upper bound on the distance to the nearest and
a lower bound on the distance to all others. When the bounds no longer guarantee the assignment, the search starts at
the closer of the two and scans that centroid's neighbours in order of distance, within a shrinking radius.

Vectors are never shuffled. Each iteration materializes them with their bounds, so losing an executor only recomputes
part of one iteration. Only per-cluster sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, posexplode, sha2, size
from pyspark.sql.pandas.types import from_arrow_schema

from pixloom.kernels.arrow import to_matrix
from pixloom.llm.arrays import Grouping
from pixloom.llm.tasks import prepare_session
from pixloom.llm.vectors import SCALE, TOLERANCE, as_vectors, quantize_vectors
from pixloom.operators.joins import lookup_join
from pixloom.runtime import broadcast_model, create_small_dataframe
from pixloom.storage import materialize, temporary_table

# Each row is either a vector with its bounds or, if ``n`` is set, the partial ``sums`` of ``n`` vectors in a cluster.
_STATE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "vector": pa.list_(pa.int32()),
        "cluster": pa.int32(),
        "second": pa.int32(),
        "upper": pa.float64(),
        "lower": pa.float64(),
        "n": pa.int64(),
        "sums": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class KMeansResult:
    """``assignments`` contains each vector's id, its ``cluster`` and its squared ``distance`` to that centroid.

    ``clusters`` contains each ``cluster`` with its ``centroid``, ``n_vectors`` and ``cluster_inertia`` (the sum of
    squared distances), plus the total ``inertia``. Sums that overflow 64 bits are null.
    """

    assignments: DataFrame
    clusters: DataFrame

    def described(self) -> DataFrame:
        """Join each assignment with its cluster summary."""
        return lookup_join(
            self.assignments, self.clusters, ["cluster"], ["distance"], "inner"
        )


def k_means(
    vectors: DataFrame,
    k: int,
    n_components: int,
    n_updates: int = 5,
    seed: int = 0,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> KMeansResult:
    """Cluster vectors of length ``n_components``, quantizing each component x to ``floor(scale * x)``.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``, or all vectors if there
    are fewer. Each update assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and moves
    the centroid of each non-empty cluster to the floor of its mean. A final pass reassigns all vectors.

    Vectors are skipped if they are null, have the wrong length, contain a null or non-finite component, or would
    overflow 64-bit distances. Duplicate rows are counted separately. Rows with a null id are picked last as initial
    centroids. The centroids and their distance matrix must fit in a single broadcast, which is validated.
    """
    if min(k, n_components) < 1 or n_updates < 0:
        raise ValueError(
            "k and n_components must be positive, and n_updates must not be negative"
        )
    spark = vectors.sparkSession
    prepare_session(spark)
    inputs = vectors.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    with ExitStack() as stack:
        state = stack.enter_context(
            temporary_table(spark, _init_state(inputs, n_components, scale))
        )
        seeded_hash = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
        initial_rows = (
            state.orderBy(seeded_hash.asc_nulls_last(), "vector")
            .select("vector")
            .take(k)
        )
        points = prev_points = np.array(
            [row.vector for row in initial_rows], np.int64
        ).reshape(-1, n_components)
        for _ in range(n_updates):
            with stack.pop_all():
                state = stack.enter_context(
                    temporary_table(
                        spark, _update_state(state, Centroids(points, prev_points))
                    )
                )
            prev_points, points = points, _compute_cluster_means(state, points)
            if np.array_equal(prev_points, points):
                break
        assignments = materialize(
            _assign_clusters(state, Centroids(points, prev_points)), "assignments"
        )
    return KMeansResult(
        assignments.withColumnRenamed("id", id_col),
        _summarize_clusters(assignments, points),
    )


class DistanceBounds(NamedTuple):
    """Per-vector nearest centroids and distance bounds, carried across iterations and updated in place."""

    cluster: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, n_vectors: int) -> DistanceBounds:
        return cls(
            *np.zeros((2, n_vectors), np.int32),
            np.full(n_vectors, np.inf),
            np.zeros(n_vectors),
        )


class Centroids:
    """The centroids of one iteration, with their shifts from ``prev_points`` and neighbours sorted by distance."""

    def __init__(self, points: np.ndarray, prev_points: np.ndarray):
        self.points = points
        self._moves = np.linalg.norm(points - prev_points, axis=1) * (1 + TOLERANCE)
        distances = np.array(
            [np.linalg.norm(points - point, axis=1) for point in points]
        ).reshape(len(points), len(points))
        # An infinite self-distance sorts each centroid last among its neighbours, as a sentinel that ends the scan.
        np.fill_diagonal(distances, np.inf)
        self._neighbours = np.argsort(distances, axis=1).astype(np.int32)
        self._gaps = np.take_along_axis(distances, self._neighbours, axis=1) * (
            1 - TOLERANCE
        )

    def distances(self, vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return the integer squared distance from each vector to its centroid in ``clusters``."""
        differences = vectors - self.points[clusters]
        return np.einsum("ij,ij->i", differences, differences)

    def assign(self, vectors: np.ndarray, bounds: DistanceBounds) -> None:
        """Update the previous iteration's bounds in place so that each ``cluster`` is the nearest centroid."""
        cluster, second, upper, lower = bounds
        most_moved = self._moves.argmax()
        upper += self._moves[cluster]
        lower -= np.where(
            cluster == most_moved,
            np.delete(self._moves, most_moved).max(initial=0),
            self._moves[most_moved],
        )
        threshold = np.maximum(lower, self._gaps[cluster, 0] / 2)

        recheck_rows = np.flatnonzero(upper >= threshold)
        distances = self.distances(vectors[recheck_rows], cluster[recheck_rows])
        upper[recheck_rows] = np.sqrt(distances) * (1 + TOLERANCE)
        needs_search = upper[recheck_rows] >= threshold[recheck_rows]
        rows = recheck_rows[needs_search]
        nearest, distances = self._two_nearest(
            vectors[rows], cluster[rows], distances[needs_search], second[rows]
        )
        cluster[rows], second[rows] = nearest
        upper[rows], lower[rows] = np.sqrt(distances) * [
            [1 + TOLERANCE],
            [1 - TOLERANCE],
        ]

    def _two_nearest(
        self,
        vectors: np.ndarray,
        first: np.ndarray,
        first_distance: np.ndarray,
        second: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and squared distances of the two nearest centroids, each with shape (2, n_vectors)."""
        nearest = np.stack([first, first])
        distances = np.stack(
            [first_distance, np.full(len(vectors), np.iinfo(np.int64).max)]
        )

        def update_nearest(rows: np.ndarray, candidate: np.ndarray) -> None:
            dist = self.distances(vectors[rows], candidate)
            for rank in range(2):
                best = nearest[rank, rows]
                best_dist = distances[rank, rows]
                closer = (dist < best_dist) | ((dist == best_dist) & (candidate < best))
                nearest[rank, rows], candidate = np.where(
                    closer, candidate, best
                ), np.where(closer, best, candidate)
                distances[rank, rows], dist = np.where(
                    closer, dist, best_dist
                ), np.where(closer, best_dist, dist)

        rows_with_second = np.flatnonzero(second != first)
        update_nearest(rows_with_second, second[rows_with_second])
        # The two nearest centroids are within the vector's second-best distance, which bounds the search radius.
        centre, centre_dist, rows = (
            nearest[0].copy(),
            np.sqrt(distances[0]),
            np.arange(len(vectors)),
        )
        for step in range(len(self.points)):
            rows = rows[
                self._gaps[centre[rows], step]
                <= centre_dist[rows] + np.sqrt(distances[1, rows])
            ]
            if not len(rows):
                break
            neighbour = self._neighbours[centre[rows], step]
            unvisited = (neighbour != first[rows]) & (neighbour != second[rows])
            update_nearest(rows[unvisited], neighbour[unvisited])
        return nearest, distances


def _init_state(vectors: DataFrame, n_components: int, scale: int) -> DataFrame:
    def init_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in quantize_vectors(batch, scale):
                yield _build_state_batch(
                    id=rows["id"],
                    vector=as_vectors(matrix),
                    **DistanceBounds.unknown(len(rows))._asdict(),
                )

    return vectors.filter(size("vector") == n_components).mapInArrow(
        init_partition, from_arrow_schema(_STATE_SCHEMA)
    )


def _update_state(state: DataFrame, centroids: Centroids) -> DataFrame:
    """Return the vectors with updated bounds, followed by each partition's partial sums per cluster."""
    model = broadcast_model(state.sparkSession, centroids)

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(model.value.points)
        counts = np.zeros(len(model.value.points), np.int64)
        for batch, vectors, bounds in _iter_assigned_batches(batches, model.value):
            groups = Grouping([bounds.cluster])
            sums[groups.keys[0]] += groups.reduce(np.add, vectors)
            counts += np.bincount(bounds.cluster, minlength=len(counts))
            yield _build_state_batch(
                id=batch["id"], vector=batch["vector"], **bounds._asdict()
            )
        non_empty = np.flatnonzero(counts)
        yield _build_state_batch(
            cluster=non_empty, n=counts[non_empty], sums=as_vectors(sums[non_empty])
        )

    return _select_vector_rows(state).mapInArrow(
        update_partition, from_arrow_schema(_STATE_SCHEMA)
    )


def _assign_clusters(state: DataFrame, centroids: Centroids) -> DataFrame:
    model = broadcast_model(state.sparkSession, centroids)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors, bounds in _iter_assigned_batches(batches, model.value):
            distances = model.value.distances(vectors, bounds.cluster)
            yield pa.record_batch(
                {"id": batch["id"], "cluster": bounds.cluster, "distance": distances}
            )

    return _select_vector_rows(state).mapInArrow(
        assign_partition, "id BIGINT, cluster INT, distance BIGINT"
    )


def _iter_assigned_batches(
    batches: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, DistanceBounds]]:
    for batch in batches:
        vectors = to_matrix(batch["vector"], centroids.points.shape[1]).astype(np.int64)
        bounds = DistanceBounds(
            *(batch[name].to_numpy().copy() for name in DistanceBounds._fields)
        )
        centroids.assign(vectors, bounds)
        yield batch, vectors, bounds


def _compute_cluster_means(state: DataFrame, points: np.ndarray) -> np.ndarray:
    partial_sums = state.filter("n IS NOT NULL").select(
        "cluster", "n", posexplode("sums").alias("place", "term")
    )
    totals = partial_sums.groupBy("cluster", "place").agg(
        F.sum(col("term").cast("decimal(28, 0)")), F.sum("n")
    )
    means = points.copy()
    for cluster, dim, total, count in totals.collect():
        means[cluster, dim] = int(total) // count
    return means


def _summarize_clusters(assignments: DataFrame, points: np.ndarray) -> DataFrame:
    totals = assignments.groupBy("cluster").agg(
        F.count("*"), F.sum(col("distance").cast("decimal(28, 0)"))
    )
    counts, inertias = [0] * len(points), [0] * len(points)
    for cluster, count, inertia in totals.collect():
        counts[cluster], inertias[cluster] = count, int(inertia)
    *inertias, inertia = (
        total if total < 1 << 63 else None for total in (*inertias, sum(inertias))
    )
    rows = [
        (i, point, counts[i], inertias[i], inertia)
        for i, point in enumerate(points.tolist())
    ]
    schema = "cluster INT, centroid ARRAY<BIGINT>, n_vectors BIGINT, cluster_inertia BIGINT, inertia BIGINT"
    return create_small_dataframe(assignments.sparkSession, rows, schema)


def _select_vector_rows(state: DataFrame) -> DataFrame:
    return state.filter("n IS NULL").drop("n", "sums")


def _build_state_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["cluster"]))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in _STATE_SCHEMA.names}
    ).cast(_STATE_SCHEMA)
