import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixloom.llm import clustering, queries
from pixloom.runtime import create_small_dataframe
from pixloom.storage import list_names, make_scratch_path
from tests.comparing import assert_same_rows, read_stored_rows
from tests.llm.corpora import with_conflicting_columns


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def pairwise_squared_distances(vectors, centroids):
    return ((vectors[:, None] - centroids) ** 2).sum(axis=2)


def update_centroids(vectors, centroids):
    assignments = pairwise_squared_distances(vectors, centroids).argmin(axis=1)
    groups = [vectors[assignments == cluster] for cluster in range(len(centroids))]
    return np.array(
        [
            group.sum(axis=0) // len(group) if len(group) else old
            for group, old in zip(groups, centroids)
        ]
    )


def reference_kmeans(rows, k, seed):
    vectors = np.array([[math.floor(256 * x) for x in vector] for _, vector in rows])
    sort_keys = [
        "z" if vec_id is None else sha256(f"{seed}:{vec_id}") for vec_id, _ in rows
    ]
    centroids = np.array(
        [vector for _, vector in sorted(zip(sort_keys, vectors.tolist()))[:k]]
    )
    for _ in range(5):
        centroids = update_centroids(vectors, centroids)
    assignments = pairwise_squared_distances(vectors, centroids).argmin(axis=1)
    distances = pairwise_squared_distances(vectors, centroids).min(axis=1)
    return [
        (
            vec_id,
            cluster,
            distance,
            int(distances[assignments == cluster].sum()),
            int(distances.sum()),
            centroids[cluster],
        )
        for (vec_id, _), cluster, distance in zip(
            rows, assignments.tolist(), distances.tolist()
        )
    ]


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>"
        ).repartition(3)
    )


@settings(deadline=None)
@given(
    st.integers(0, 1 << 30),
    st.integers(1, 12),
    st.integers(1, 4),
    st.sampled_from([2, 6, 1000, 1 << 28]),
)
def test_bounded_search_finds_nearest_centroid_including_ties(seed, k, n_dims, max_abs):
    vectors = np.random.default_rng(seed).integers(-max_abs, max_abs, (120, n_dims))
    centroids = vectors[:k]
    prev_centroids = vectors[:k]
    bounds = clustering.DistanceBounds.unknown(len(vectors))
    for _ in range(6):
        clustering.Centroids(centroids, prev_centroids).assign(vectors, bounds)
        distances = pairwise_squared_distances(vectors, centroids)
        assert (bounds.cluster == distances.argmin(axis=1)).all()
        sorted_dists = np.sqrt(np.sort(distances, axis=1))
        assert (bounds.upper >= sorted_dists[:, 0]).all() and (
            bounds.lower[:, None] <= sorted_dists[:, 1:]
        ).all()
        prev_centroids = centroids
        centroids = update_centroids(vectors, centroids)


def test_prunes_most_distance_computations_for_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (60, 4))[
        rng.integers(60, size=5000)
    ] + rng.integers(-20, 20, (5000, 4))
    call_sizes = []
    original_fn = clustering.Centroids.distances
    monkeypatch.setattr(
        clustering.Centroids,
        "distances",
        lambda *a: call_sizes.append(len(a[1])) or original_fn(*a),
    )
    centroids = vectors[:60]
    prev_centroids = vectors[:60]
    bounds = clustering.DistanceBounds.unknown(len(vectors))
    for max_fraction in (0.7, 0.2, 0.1, 0.1):
        call_sizes.clear()
        clustering.Centroids(centroids, prev_centroids).assign(vectors, bounds)
        assert sum(call_sizes) < max_fraction * 60 * 5000
        prev_centroids = centroids
        centroids = update_centroids(vectors, centroids)


@pytest.mark.parametrize("k", [1, 7, 500])
def test_edge_case_rows_match_reference_and_leave_no_temp_files(
    spark, settings_of, as_if_large, k
):
    settings_of("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    rows = list(
        enumerate(
            (np.random.default_rng(3).integers(-4, 5, (150, 2)) / 256).tolist(), -10
        )
    )
    rows += [*rows[:20], (0, [0.5, -0.3]), (None, [0.0, 0.0]), (900, [1e5, -1e5])]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1e300, 1.0],
    ]
    result = clustering.k_means(
        make_embeddings_df(spark, [*rows, *enumerate(invalid, 1000)]), k, n_components=2
    )
    actual_df = result.described().select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia"
    )
    assert_same_rows(actual_df, [row[:5] for row in reference_kmeans(rows, k, 0)])
    assert result.clusters.count() == min(k, len(rows))
    assert not [
        name
        for name in list_names(make_scratch_path(spark, "any").rpartition("/")[0])
        if "temporary" in name
    ]


def test_empty_input(spark):
    assert (
        clustering.k_means(make_embeddings_df(spark, []), 3, n_components=2)
        .described()
        .collect()
        == []
    )


def test_query_matches_reference(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_stored_rows(data_dir, "embeddings")
    ]
    expected = [
        (*row[:5], sha256(",".join(map(str, row[5]))))
        for row in reference_kmeans(rows, 40, 2)
    ]
    assert_same_rows(queries.embedding_clusters(spark, data_dir), expected)
