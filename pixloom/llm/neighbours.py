"""Inner-product search over blocks of clustered vectors with one-bit quantization (``bit_codes``).

Each query first searches its home block, the one with the highest-scoring centroid, and uses the k-th score there as
its pruning threshold (the ``bar`` column). It then scans the other blocks, skipping any whose upper bound, derived
from the centroid and radius, is below the threshold. In the rest, a vector is scored exactly only if its estimate plus
error bound reaches the threshold, and shuffled only if its exact score does.

Queries are not broadcast: each task reads them from shared storage in bounded batches. If the vectors do not cluster,
no block can be pruned and the number of estimates grows with rows times queries.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    greatest,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pixloom.kernels.arrow import to_matrix
from pixloom.llm.arrays import Grouping, run_start_mask
from pixloom.llm.bit_codes import (
    INDEX_BLOCK_SCHEMA,
    QuantizedBlock,
    top_k_per_query,
    encode,
)
from pixloom.llm.tasks import QuerySet, prepare_session
from pixloom.llm.vectors import by_length
from pixloom.runtime import broadcast_model
from pixloom.storage import materialize, make_scratch_path

_BLOCK_ROWS = 1 << 13
_BLOCK_VALUES = 1 << 19
_PASS_VALUES = 1 << 23
_QUERIES_PER_READ, _QUERIES_PER_STEP = 4096, 256
_SAMPLE_ROWS_PER_CELL, _LLOYD_STEPS = 32, 5
# Keep row groups small: Spark reads thousands of rows at a time, up to one row group, and each block is megabytes.
_INDEX_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 23),
    "parquet.page.size.row.check.min": "1",
}
_EMPTY_RESULTS = pa.record_batch(
    {"query": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)}
)


def build_index(
    vectors: DataFrame,
    min_bits: int = 256,
    cell_rows: int = 2048,
    sample_values: int = 1 << 23,
    seed: int = 42,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    path: str | None = None,
) -> DataFrame:
    """Quantize the vectors and write a new table of index blocks to ``path`` or to scratch space.

    Vectors are first partitioned into cells of about ``cell_rows`` rows, and large cells are split into multiple
    blocks. Cell centroids are fitted on a sample of vectors with the most common dimension, capped at
    ``sample_values`` components in total. Cells only affect how much a search can prune. Each code has one bit per
    component, and at least ``min_bits`` bits: more bits give tighter bounds. Rows with a null id are dropped, as are
    vectors that are null, empty, all zero or contain a null or non-finite component.
    """

    def encode_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in itertools.chain.from_iterable(map(by_length, batches)):
            ids = rows["id"].to_numpy()
            max_rows = min(_BLOCK_ROWS, max(_BLOCK_VALUES // matrix.shape[1], 1))
            for start, end in itertools.pairwise(
                [*np.flatnonzero(run_start_mask(rows["cell"].to_numpy())), len(rows)]
            ):
                for indices in np.array_split(
                    np.arange(start, end), -((start - end) // max_rows)
                ):
                    yield encode(ids[indices], matrix[indices], min_bits, seed)

    spark = vectors.sparkSession
    prepare_session(spark)
    partitioned = _partition_by_cell(
        _filter_valid_vectors(vectors, vec_id, vector), cell_rows, sample_values
    )
    blocks = partitioned.mapInArrow(encode_cells, from_arrow_schema(INDEX_BLOCK_SCHEMA))
    blocks = blocks.withColumn("block", xxhash64("ids", "centroid"))
    path = path or make_scratch_path(spark, "index")
    blocks.write.options(**_INDEX_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(blocks.schema).parquet(path)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 2.5,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are exact, in double precision, and ties go to the smaller id. Error bounds are ``confidence``
    standard deviations wide. A query never matches its own id or a vector of a different dimension, and queries
    that ``build_index`` would drop return no results. Duplicate indexed rows are separate candidates, identical
    queries are deduplicated, and different queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    prepare_session(index.sparkSession)
    query_df = _filter_valid_vectors(queries, vec_id, vector).distinct()
    query_df = materialize(
        query_df.join(_assign_home_blocks(index, query_df), "id"), "queries"
    )

    def scan(queries_with_thresholds: DataFrame, at_home: bool) -> DataFrame:
        query_set = QuerySet(queries_with_thresholds, _QUERIES_PER_READ)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for blocks in _passes(batches, confidence):
                for rows, matrix in itertools.chain.from_iterable(
                    map(by_length, query_set)
                ):
                    yield search_blocks(blocks, rows, matrix, k, at_home)

        return index.mapInArrow(
            search_partition, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )

    home_hits = materialize(
        _rank_top_k(scan(query_df.withColumn("bar", lit(-np.inf)), at_home=True), k),
        "found",
    )
    thresholds = home_hits.filter(col("rank") == k).select(
        col("query_id").alias("id"), col("score").alias("bar")
    )
    other_hits = scan(
        query_df.join(thresholds, "id", "left").fillna({"bar": -np.inf}), at_home=False
    )
    return _rank_top_k(home_hits.drop("rank").union(other_hits), k)


def search_blocks(
    blocks: list[tuple[int, QuantizedBlock]],
    query_batch: pa.RecordBatch,
    queries: np.ndarray,
    k: int,
    at_home: bool,
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches in ``blocks`` that reach its score threshold (``bar``).

    If ``at_home`` is true, search only the query's ``home`` block; otherwise search only the other blocks.
    """
    ids, home_ids, thresholds = (
        query_batch[name].to_numpy().copy() for name in ("id", "home", "bar")
    )
    top_k = _EMPTY_RESULTS
    for block_id, block in blocks:
        if queries.shape[1] == len(block.centroid):
            active = np.flatnonzero(
                ((home_ids == block_id) == at_home)
                & (block.ceilings(queries) >= thresholds)
            )
            hits = []
            for start in range(0, len(active), _QUERIES_PER_STEP):
                chunk = active[start : start + _QUERIES_PER_STEP]
                neighbours = block.nearest(
                    ids[chunk], queries[chunk], k, thresholds[chunk]
                )
                hits.append(
                    neighbours.set_column(
                        0, "query", pa.array(chunk).take(neighbours["query"])
                    )
                )
            if any(map(len, hits)):
                top_k = top_k_per_query(pa.concat_batches([top_k, *hits]), k)
                query_idx = top_k["query"].to_numpy()
                scores = top_k["score"].to_numpy()
                kth_idx = np.flatnonzero(
                    np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                    == k - 1
                )
                thresholds[query_idx[kth_idx]] = scores[kth_idx]
    return pa.record_batch(
        {
            "query_id": ids[top_k["query"].to_numpy()],
            "vec_id": top_k["id"],
            "score": top_k["score"],
        }
    )


def _passes(
    batches: Iterator[pa.RecordBatch], confidence: float
) -> Iterator[list[tuple[int, QuantizedBlock]]]:
    """Yield groups of blocks that fit in task memory.

    Within a group, the top matches from each block raise the pruning threshold for the next.
    """
    blocks, n_values = [], 0
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        blocks.append((row["block"][0].as_py(), QuantizedBlock(row, confidence)))
        n_values += row.nbytes // 8
        if n_values >= _PASS_VALUES:
            yield blocks
            blocks, n_values = [], 0
    if blocks:
        yield blocks


def _assign_home_blocks(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Assign each query ``id`` the block with the highest-scoring centroid, as ``home``.

    Queries with no block of the same dimension are omitted.
    """
    query_set = QuerySet(queries, _QUERIES_PER_STEP)

    def score_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks, centroids in itertools.chain.from_iterable(map(by_length, batches)):
            for rows, matrix in itertools.chain.from_iterable(
                map(by_length, query_set)
            ):
                if matrix.shape[1] == centroids.shape[1]:
                    scores = matrix @ centroids.T
                    home_ids = blocks["block"].take(scores.argmax(axis=1))
                    yield pa.record_batch(
                        {
                            "id": rows["id"],
                            "score": scores.max(axis=1),
                            "home": home_ids,
                        }
                    )

    centroid_df = index.select("block", col("centroid").alias("vector"))
    candidates = centroid_df.mapInArrow(
        score_centroids, "id BIGINT, score DOUBLE, home BIGINT"
    )
    return candidates.groupBy("id").agg(
        F.max(struct("score", "home"))["home"].alias("home")
    )


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _partition_by_cell(
    rows: DataFrame, cell_rows: int, sample_values: int
) -> DataFrame:
    most_common = (
        rows.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dim, n_rows = most_common or (1, 0)
    n_cells = min(n_rows // cell_rows, sample_values // dim // _SAMPLE_ROWS_PER_CELL)
    if n_cells < 2:
        return rows.withColumn("cell", lit(0))
    sample = rows.filter(size("vector") == dim).orderBy(xxhash64("id", "vector"))
    sample = sample.limit(n_cells * _SAMPLE_ROWS_PER_CELL).toArrow()["vector"]
    centroids_bc = broadcast_model(
        rows.sparkSession, _fit_cell_centroids(to_matrix(sample, dim), n_cells)
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in itertools.chain.from_iterable(map(by_length, batches)):
            cells = (
                _find_nearest_cells(matrix, centroids_bc.value)
                if matrix.shape[1] == dim
                else np.full(len(batch), -1)
            )
            yield batch.append_column("cell", pa.array(cells))

    # Unlike repartition, the rebalance hint splits skewed cells that are too large for one task.
    assigned = rows.mapInArrow(
        assign_cells, "id BIGINT, vector ARRAY<DOUBLE>, cell BIGINT"
    )
    return assigned.hint("rebalance", "cell").sortWithinPartitions("cell")


def _fit_cell_centroids(sample: np.ndarray, n_cells: int) -> np.ndarray:
    centroids = sample[:n_cells].copy()
    for _ in range(_LLOYD_STEPS):
        cells = Grouping([_find_nearest_cells(sample, centroids)])
        centroids[cells.keys[0]] = cells.reduce(np.add, sample) / cells.reduce(
            np.add, np.ones((len(sample), 1))
        )
    return centroids


def _find_nearest_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    splits = range(_QUERIES_PER_STEP, len(vectors), _QUERIES_PER_STEP)
    return np.concatenate(
        [
            (chunk @ centroids.T - half_sq_norms).argmax(axis=1)
            for chunk in np.split(vectors, splits)
        ]
    )


def _filter_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed = rows.select(
        col(vec_id).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    # Spark sorts NaN above every number, so checking the maximum also catches NaN components.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = size(array_compact("vector")) == size("vector")
    return typed.filter(
        col("id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))
    )
