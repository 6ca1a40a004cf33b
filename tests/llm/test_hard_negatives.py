import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from pixloom.llm import hard_negatives
from pixloom.runtime import create_small_dataframe
from pixloom.storage import materialize
from tests.comparing import assert_same_rows, read_stored_rows
from tests.llm.corpora import with_conflicting_columns


def reference_triplets(rows, anchor_stride):
    valid_rows = [
        (vec_id, label, tuple(math.floor(256 * x) for x in vector))
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and abs(x) < 1e20 for x in vector)
    ]
    triplets = []
    for anchor_id, anchor_label, anchor in {
        row for row in valid_rows if row[0] % anchor_stride == 0
    }:
        candidates = [row for row in valid_rows if row[0] != anchor_id]
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), i, label)
            for i, label, vector in candidates
        )
        for pos_score, pos_id in [
            (-score, i) for score, i, label in ranked if label == anchor_label
        ][:5]:
            negatives = [
                (i, -score) for score, i, label in ranked if label != anchor_label
            ]
            hard = [
                (i, score)
                for i, score in negatives
                if 30 * pos_score <= 100 * score <= 90 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, i, pos_score, score)
                for rank, (i, score) in enumerate(hard[:10], 1)
            ]
    return triplets


def mine_triplets(spark, rows, anchor_stride):
    df = create_small_dataframe(
        spark, rows, "vec_id BIGINT, label INT, embedding ARRAY<DOUBLE>"
    ).repartition(3)
    return hard_negatives.mine_hard_negatives(
        with_conflicting_columns(df), col("vec_id") % anchor_stride == 0
    )


def make_clustered_vectors(n_rows, n_clusters, noise):
    rng = np.random.default_rng(1)
    centroids = rng.normal(0.1, 0.25, (n_clusters, 16))
    labels = rng.integers(n_clusters, size=n_rows)
    return labels, centroids[labels] + rng.normal(0, noise, (n_rows, 16))


def test_stored_embeddings_match_reference(spark, data_dir):
    rows = [
        (row["vec_id"], row["label"], row["embedding"])
        for row in read_stored_rows(data_dir, "embeddings")
    ]
    assert_same_rows(mine_triplets(spark, rows, 10), reference_triplets(rows, 10))


def test_tight_clusters_in_many_blocks_match_reference(spark, settings_of, as_if_large):
    settings_of("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    labels, vectors = make_clustered_vectors(1200, 12, 0.004)
    rows = list(zip(range(1200), (labels % 5).tolist(), vectors.tolist(), strict=True))
    assert_same_rows(mine_triplets(spark, rows, 6), reference_triplets(rows, 6))


@pytest.mark.parametrize("n_distinct", [6000, 8])
def test_waves_limit_shuffled_rows_per_window_including_ties(
    spark, monkeypatch, n_distinct
):
    labels, vectors = make_clustered_vectors(n_distinct, 3, 0.2)
    rows = [
        (i, int(labels[i % n_distinct]), vectors[i % n_distinct].tolist())
        for i in range(6000)
    ]
    avg_rows_per_window = []
    original_scan = hard_negatives._scan

    def repartition_and_scan(wave_df, *args):
        matches_df = materialize(
            original_scan(wave_df.repartition(1 + wave_df.count() // 100), *args)
        )
        avg_rows_per_window.append(
            matches_df.groupBy("anchor_id", "window")
            .count()
            .agg(avg("count"))
            .first()[0]
        )
        return matches_df

    monkeypatch.setattr(hard_negatives, "_scan", repartition_and_scan)
    monkeypatch.setattr(hard_negatives, "FIRST_WAVE_ROWS", 400)
    monkeypatch.setattr(hard_negatives, "WAVE_GROWTH", 4)
    assert_same_rows(mine_triplets(spark, rows, 301), reference_triplets(rows, 301))
    # Each of the last wave's 45 tasks has 10 negatives per window, but only about 30 in total can make the top k.
    assert len(avg_rows_per_window) == 6 and max(avg_rows_per_window) < 80


@pytest.mark.parametrize("first_wave_rows", [1000, 4])
def test_edge_case_rows_ties_and_large_scores(spark, monkeypatch, first_wave_rows):
    monkeypatch.setattr(hard_negatives, "FIRST_WAVE_ROWS", first_wave_rows)
    rng = np.random.default_rng(2)
    rows = [
        (i, i % 3, (rng.integers(-2, 4, rng.integers(2, 5)) / 256).tolist())
        for i in range(-20, 100)
    ]
    rows += [
        *rows[:30],
        (0, 1, [1.0, 1.0]),
        (200, 1, []),
        (202, 1, [0.0, 0.0]),
        (204, 9, [1.0, 1.0]),
    ]
    rows += [(300 + i, i % 2, [3e6 - 400_000.1 * i, 0.7]) for i in range(6)] + [
        (400, 0, [0.01] * 100_000)
    ]
    rows += [(None, 1, [1.0]), (500, None, [1.0]), (502, 1, None)]
    rows += [
        (600 + 2 * i, 1, [1.0, x])
        for i, x in enumerate([None, math.nan, math.inf, -1e300])
    ]
    assert_same_rows(mine_triplets(spark, rows, 2), reference_triplets(rows, 2))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 1, [1.0])],
        [(0, 1, [1.0]), (1, 1, [1.0])],
        [(0, 1, [1.0]), (1, 2, [0.5])],
    ],
)
def test_returns_empty_without_rows_anchors_negatives_or_positives(spark, rows):
    assert mine_triplets(spark, rows, 2).collect() == []


def test_spanning_tree_is_minimal_and_topologically_ordered():
    order, parents, edges = hard_negatives.minimum_spanning_tree(
        np.array([[0, 0], [10, 0], [1, 0], [10, 2], [4, 4]])
    )
    assert order.tolist() == [0, 2, 4, 3, 1] and parents.tolist() == [-1, 0, 1, 2, 3]
    assert edges[1:] == pytest.approx([1, 5, math.sqrt(40), 2])


def test_nearby_anchors_rescore_few_candidates(monkeypatch):
    candidates = np.floor(256 * make_clustered_vectors(5000, 500, 0.1)[1]).astype(
        np.int64
    )
    anchors = np.floor(256 * make_clustered_vectors(100, 2, 0.001)[1]).astype(np.int64)
    order, parents, edges = hard_negatives.minimum_spanning_tree(anchors)
    shared = {
        "anchor": 0,
        "label": 0,
        "lows": [30_000],
        "highs": [32_000],
        "last_ids": [5000],
    }
    tree = {"anchor_id": -1 - order, "parent": parents, "edge": edges} | {
        name: [shared[name]] * 100 for name in shared
    }
    block = hard_negatives.CandidateBlock(
        pa.record_batch({"id": np.arange(5000), "label": [1] * 5000}), candidates
    )
    call_sizes, original_fn = [], block.scores
    monkeypatch.setattr(
        block,
        "scores",
        lambda anchor, idx: call_sizes.append(len(idx)) or original_fn(anchor, idx),
    )

    search = hard_negatives.TreeSearch(
        pa.record_batch(tree), anchors[order], same_label=False, k=5000
    )
    search.visit(block)
    dot_products = anchors @ candidates.T
    matches = search.found().to_pydict()
    expected = np.argwhere((dot_products >= 30_000) & (dot_products <= 32_000)).tolist()
    assert (
        sorted(
            [-1 - anchor_id, i]
            for anchor_id, i in zip(matches["anchor_id"], matches["id"])
        )
        == expected
    )
    assert sum(call_sizes) < dot_products.size / 10
