import numpy as np
import pyarrow as pa
import pytest

from pixloom.llm import bit_codes, neighbours, queries
from pixloom.llm.vectors import as_vectors
from pixloom.runtime import create_small_dataframe
from tests.comparing import assert_same_rows, read_stored_rows
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def test_query_has_exact_scores_and_high_recall(spark, data_dir):
    rows = read_stored_rows(data_dir, "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    results = queries.nearest_embeddings(spark, data_dir).sort("rank").collect()
    recalls = []
    for query_id, vector in zip(
        ids[ids % 20 == 0], vectors[ids % 20 == 0], strict=True
    ):
        scores = {
            vec_id: score
            for vec_id, score in zip(ids, vectors @ vector, strict=True)
            if vec_id != query_id
        }
        hits = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in hits] == list(range(1, 21))
        assert [row.score for row in hits] == pytest.approx(
            sorted((scores[row.vec_id] for row in hits), reverse=True)
        )
        recalls.append(
            len(
                {row.vec_id for row in hits} & set(sorted(scores, key=scores.get)[-20:])
            )
            / 20
        )
    assert np.mean(recalls) >= 0.98


def test_error_bounds_prune_most_exact_dot_products(monkeypatch):
    vectors = np.random.default_rng(0).standard_normal((8000, 64)) + 3
    block = bit_codes.QuantizedBlock(
        bit_codes.encode(np.arange(8000), vectors, 256, 42), 2.5
    )
    score_fn, pair_counts = block.scores, []
    monkeypatch.setattr(
        block,
        "scores",
        lambda *args: pair_counts.append(len(args[1])) or score_fn(*args),
    )
    neighbour_ids = (
        block.nearest(np.full(50, -1), vectors[:50], 20, np.full(50, -np.inf))["id"]
        .to_numpy()
        .reshape(50, 20)
    )
    assert (
        np.mean(neighbour_ids == np.argsort(-vectors[:50] @ vectors.T)[:, :20]) > 0.97
    )
    assert sum(pair_counts) < 0.1 * 50 * 8000


def test_top_k_threshold_carries_across_blocks(spark, settings_of):
    settings_of("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    vectors = (
        np.random.default_rng(1)
        .standard_normal((1210, 16))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::2] = vectors[0] * 4
    vectors_df = create_small_dataframe(
        spark, list(enumerate(vectors.tolist()))[::-1], VECTORS_SCHEMA
    ).coalesce(1)
    index_df = neighbours.build_index(vectors_df)
    assert index_df.count() == 13

    scores = vectors[:40] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = np.argsort(-scores.round(9), kind="stable")[:, :20]
    neighbour_ids = (
        neighbours.search(index_df, vectors_df.filter("vec_id < 40"))
        .sort("query_id", "rank")
        .toArrow()["vec_id"]
    )
    assert neighbour_ids[:20].to_pylist() == list(range(2, 42, 2))
    assert np.mean(neighbour_ids.to_numpy().reshape(40, 20) == expected) > 0.97


def test_search_prunes_most_blocks_of_clustered_vectors_with_high_recall(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((30, 32))[
        rng.integers(30, size=100_000)
    ] + rng.normal(0, 0.2, (100_000, 32))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(100_000), "embedding": as_vectors(vectors)})
    )
    n_probes = spark.sparkContext.accumulator(0)

    class CountingBlock(bit_codes.QuantizedBlock):
        def nearest(self, query_ids, *args):
            n_probes.add(len(query_ids))
            return super().nearest(query_ids, *args)

    def iter_counting_passes(batches, confidence):
        rows = [batch[i : i + 1] for batch in batches for i in range(len(batch))]
        yield [
            (row["block"][0].as_py(), CountingBlock(row, confidence)) for row in rows
        ]

    monkeypatch.setattr(neighbours, "_passes", iter_counting_passes)
    index_df = neighbours.build_index(vectors_df)
    results = (
        neighbours.search(index_df, vectors_df.filter("vec_id % 20 = 0"))
        .toArrow()
        .sort_by("query_id")
    )
    assert 5000 <= n_probes.value < 0.3 * 5000 * index_df.count()

    n_correct = 0
    for query_id, neighbour_ids in zip(
        range(0, 100_000, 20),
        results["vec_id"].to_numpy().reshape(5000, 20),
        strict=True,
    ):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        n_correct += (scores[neighbour_ids] >= np.partition(scores, -20)[-20]).sum()
    assert n_correct >= 0.98 * len(results)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0**100, 1.0]),
        (2, [2.0**100, 1.0]),
        (3, [1.0]),
        (4, [-2.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        *((vec_id, [0.5, 0.5]) for vec_id in range(10, 60)),
        *enumerate(invalid_vectors, 100),
    ]
    vectors_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, VECTORS_SCHEMA)
    ).coalesce(1)
    result_df = neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.filter("vec_id IN (1, 3) OR vec_id >= 100"),
        4,
    )
    expected = [
        (1, 1, 2, 2.0**100),
        (1, 2, 2, 2.0**100),
        (1, 3, 10, 0.5),
        (1, 4, 11, 0.5),
        (3, 1, 4, -2.0),
    ]
    assert_same_rows(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_small_dataframe(spark, [], VECTORS_SCHEMA)
    assert neighbours.search(neighbours.build_index(empty_df), empty_df).collect() == []
