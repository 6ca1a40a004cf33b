"""Hard negative mining for contrastive training, pruned by score bounds propagated along a spanning tree of anchors.

If anchor b is at distance d from anchor a, a candidate c's scores against them differ by at most ``d * |c|``. Each
anchor therefore inherits score bounds for every candidate from its parent in a minimum spanning tree, and scores
only the candidates whose bounds overlap one of its target score windows. Those bounds are reset to the exact
scores, and a window narrows once it holds enough candidates. The result is exact.

Each task reads the trees from shared storage one at a time, and emits only the top candidates of each window.
Candidates are randomly split into rounds of growing size, each starting from the windows narrowed by all earlier
rounds. Shuffle volume per window thus grows with the logarithm of the table size, not with the number of tasks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    map_from_entries,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from pixloom.llm.arrays import to_list_array
from pixloom.llm.tasks import QuerySet, prepare_session
from pixloom.llm.vectors import SCALE, TOLERANCE, quantize_vectors
from pixloom.runtime import create_small_dataframe, ensure_min_partitions
from pixloom.storage import materialize

ANCHORS_PER_TREE = 256
FIRST_WAVE_ROWS = 1 << 13
WAVE_GROWTH = 16

_BLOCK_ROWS, _BLOCK_VALUES = 1 << 13, 1 << 19
_PASS_VALUES = 1 << 23
_SORT_SIGN_BITS = 24
_ANCHORS_PER_TASK = 1 << 16
_INT64_MAX = (1 << 63) - 1
_ANCHOR_COLUMNS = ["anchor_id", "anchor"]
_MATCH_SCHEMA = (
    "anchor_id BIGINT, anchor BIGINT, window BIGINT, id BIGINT, score BIGINT"
)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = SCALE,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return ``(anchor_id, positive_id, negative_id)`` triplets, with the negative's ``rank`` and both scores.

    Each component x is quantized to ``floor(scale * x)``, and a row's score is its inner product with the anchor.
    Rows are ranked by descending score, then ascending ID. An anchor's positives are the top ``n_positives`` other
    rows with the same integer label. A positive's negatives are the top ``n_negatives`` rows with a different label
    that score between ``percent[0]`` and ``percent[1]`` percent of its score, so a positive scoring below 0 has none.

    Rows are skipped if they have a null ID, label or vector, have a null or non-finite component, or are too large
    for 64-bit scores. Shorter vectors are treated as zero-padded. Duplicate rows count as separate candidates but
    as a single anchor, and a row is never a candidate for an anchor with the same ID. ``rows`` is read up to five times.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= percent[0] <= percent[1] <= 100:
        raise ValueError(
            "n_positives and n_negatives must be positive, and percent a range within 0 to 100"
        )
    columns = col(vec_id).cast("long").alias("id"), col(label).cast("long").alias(
        "label"
    )
    candidates, anchors = (
        df.select(*columns, col(vector).alias("vector")).dropna()
        for df in (rows, rows.filter(is_anchor))
    )
    anchors = anchors.distinct().withColumnRenamed("id", "anchor_id")
    anchors = materialize(
        anchors.withColumn("anchor", xxhash64("label", "vector")), "anchors"
    )
    search = functools.partial(
        _top_k_per_window, _split_into_rounds(candidates), scale=scale
    )

    unbounded_window = {"lows": lit([-_INT64_MAX]), "highs": lit([_INT64_MAX])}
    positives = search(
        anchors.withColumns(unbounded_window), same_label=True, k=n_positives
    )
    positives = positives.select(
        *_ANCHOR_COLUMNS, (col("rank") - 1).alias("window"), "id", "score"
    )
    positives = positives.withColumnsRenamed(
        {"id": "positive_id", "score": "positive_score"}
    )

    score = col("positive_score").cast("decimal(19, 0)")
    low = ceil(score * percent[0] / 100).cast("long")
    high = floor(score * percent[1] / 100).cast("long")
    sorted_bounds = sort_array(
        collect_list(struct("window", low.alias("low"), high.alias("high")))
    )
    windows = positives.groupBy(*_ANCHOR_COLUMNS).agg(
        sorted_bounds["low"].alias("lows"), sorted_bounds["high"].alias("highs")
    )
    negatives = search(
        anchors.join(windows, _ANCHOR_COLUMNS), same_label=False, k=n_negatives
    )
    return negatives.join(positives, [*_ANCHOR_COLUMNS, "window"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def minimum_spanning_tree(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a minimum spanning tree with Prim's algorithm, returning the insertion order, parents and edge lengths.

    Each parent is an index into the insertion order. The root's parent is -1.
    """
    points = vectors.astype(np.float64)
    gram_matrix = points @ points.T
    sq_distances = (
        gram_matrix.diagonal()[:, None] + gram_matrix.diagonal() - 2 * gram_matrix
    )
    order = np.zeros(len(points), np.int64)
    parents = np.full(len(points), -1)
    min_sq_distances = sq_distances[0].copy()
    nearest = np.zeros(len(points), np.int64)
    unvisited = np.arange(len(points)) > 0
    for position in range(1, len(points)):
        next_node = order[position] = np.where(
            unvisited, min_sq_distances, np.inf
        ).argmin()
        parents[position], unvisited[next_node] = nearest[next_node], False
        is_closer = sq_distances[next_node] < min_sq_distances
        min_sq_distances[is_closer], nearest[is_closer] = (
            sq_distances[next_node, is_closer],
            position,
        )
    return (
        order,
        parents,
        np.linalg.norm(points[order] - points[order[parents]], axis=1),
    )


class CandidateBlock:
    """A block of candidates whose vectors have the same dimension."""

    def __init__(self, rows: pa.RecordBatch, vectors: np.ndarray):
        self.ids = rows["id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.norms = np.linalg.norm(vectors, axis=1) * (1 + TOLERANCE)
        self._largest = self.norms.max()
        self._vectors = vectors.astype(_select_exact_dtype(self._largest))

    def scores(self, anchor: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Compute the exact inner products between an anchor and the candidates at ``indices``."""
        n_dims = min(len(anchor), self._vectors.shape[1])
        dtype = _select_exact_dtype(
            max(self._largest, 1) * max(np.linalg.norm(anchor), 1)
        )
        selected = self._vectors.take(indices, axis=0)[:, :n_dims]
        return (
            selected.astype(dtype, copy=False) @ anchor[:n_dims].astype(dtype)
        ).astype(np.int64)


class TreeSearch:
    """Tracks the top ``k`` candidates per score window for the anchors of one tree. Parents must precede children.

    Each window spans the scores from its ``lows`` entry to its ``highs`` entry, inclusive. A candidate tied with
    the lower bound qualifies only if its ID is at most the window's ``last_ids`` entry.
    """

    def __init__(
        self, anchors: pa.RecordBatch, vectors: np.ndarray, same_label: bool, k: int
    ):
        self._anchors = anchors
        self._vectors = vectors
        self._same_label = same_label
        self._k = k
        self._nodes = list(
            zip(
                *anchors.select(["anchor_id", "label", "parent", "edge"])
                .to_pydict()
                .values()
            )
        )
        self._last_child = {
            parent: node for node, (_, _, parent, _) in enumerate(self._nodes)
        }
        self._lows, self._highs, self._last_ids = (
            anchors.select(["lows", "highs", "last_ids"]).to_pydict().values()
        )
        self._best = [[np.zeros((2, 0), np.int64) for _ in lows] for lows in self._lows]

    def visit(self, block: CandidateBlock) -> None:
        """Traverse the tree with a block of candidates, updating the top ``k`` of each window."""
        bounds = {-1: (-np.inf, np.inf)}
        for node, (anchor_id, label, parent, edge_length) in enumerate(self._nodes):
            lower, upper = (
                bounds.pop(parent)
                if self._last_child[parent] == node
                else bounds[parent]
            )
            max_abs_score = np.linalg.norm(self._vectors[node]) * block.norms
            max_delta = edge_length * block.norms + TOLERANCE * max_abs_score
            lower = np.maximum(lower - max_delta, -max_abs_score)
            upper = np.minimum(upper + max_delta, max_abs_score)

            overlapping = np.zeros(len(max_abs_score), bool)
            for low, high in zip(self._lows[node], self._highs[node], strict=True):
                if low <= high:
                    overlapping |= (lower <= high) & (upper >= low)
            eligible = ((block.labels == label) == self._same_label) & (
                block.ids != anchor_id
            )
            rescore_indices = np.flatnonzero(overlapping & eligible)
            lower[rescore_indices] = upper[rescore_indices] = scores = block.scores(
                self._vectors[node], rescore_indices
            )
            self._admit(node, block.ids[rescore_indices], scores)
            if node in self._last_child:
                bounds[node] = lower, upper

    def found(self) -> pa.RecordBatch:
        """Return each anchor's top candidates with their ``window`` index."""
        window_keys = [
            (node, window)
            for node, windows in enumerate(self._best)
            for window in range(len(windows))
        ]
        top_k = [self._best[node][window] for node, window in window_keys]
        nodes, windows = np.repeat(
            window_keys, [matches.shape[1] for matches in top_k], axis=0
        ).T
        ids, scores = np.hstack(top_k)
        anchors = self._anchors.select(_ANCHOR_COLUMNS).take(nodes)
        return pa.record_batch(
            [*anchors.columns, windows, ids, scores],
            [*_ANCHOR_COLUMNS, "window", "id", "score"],
        )

    def _admit(self, node: int, ids: np.ndarray, scores: np.ndarray) -> None:
        lows = self._lows[node]
        last_ids = self._last_ids[node]
        top_k = self._best[node]
        for window, high in enumerate(self._highs[node]):
            in_window = np.flatnonzero((scores >= lows[window]) & (scores <= high))
            in_window = in_window[
                (scores[in_window] > lows[window])
                | (ids[in_window] <= last_ids[window])
            ]
            if len(in_window) > self._k:
                in_window = in_window[
                    scores[in_window]
                    >= np.partition(scores[in_window], -self._k)[-self._k]
                ]
            if len(in_window):
                merged = np.hstack([top_k[window], [ids[in_window], scores[in_window]]])
                top_k[window] = merged[
                    :, np.lexsort((merged[0], -merged[1]))[: self._k]
                ]
                if top_k[window].shape[1] == self._k:
                    last_ids[window], lows[window] = top_k[window][:, -1]


def _split_into_rounds(candidates: DataFrame) -> list[DataFrame]:
    """Split candidates by ID hash into geometrically growing rounds. The last round reads directly from the source."""
    n_rows = candidates.count()
    modulus = 1
    later_rounds = []
    while n_rows > FIRST_WAVE_ROWS * modulus:
        modulus *= WAVE_GROWTH
        in_earlier_round = pmod(xxhash64("id"), lit(modulus)) == 0
        later_rounds.append(ensure_min_partitions(candidates.filter(~in_earlier_round)))
        candidates = materialize(
            candidates.filter(in_earlier_round).hint("rebalance"), "wave"
        )
    return [candidates, *reversed(later_rounds)]


def _top_k_per_window(
    waves: list[DataFrame], anchors: DataFrame, same_label: bool, k: int, scale: int
) -> DataFrame:
    """Return the top ``k`` candidates and their ``rank`` for each anchor's score windows (``lows`` to ``highs``)."""
    rank = row_number().over(
        Window.partitionBy(*_ANCHOR_COLUMNS, "window").orderBy(desc("score"), "id")
    )
    top_k = create_small_dataframe(
        anchors.sparkSession, [], f"{_MATCH_SCHEMA}, rank INT"
    )
    for round_candidates in waves:
        narrowed_anchors = materialize(
            _narrow_score_windows(anchors, top_k.filter(col("rank") == k)), "anchors"
        )
        matches = _scan(round_candidates, narrowed_anchors, same_label, k, scale).union(
            top_k.drop("rank")
        )
        top_k = materialize(
            matches.withColumn("rank", rank).filter(col("rank") <= k), "best"
        )
    return top_k


def _narrow_score_windows(anchors: DataFrame, kth_matches: DataFrame) -> DataFrame:
    """Raise each full window's lower bound to the score of its k-th match, recording that match's ID to break ties."""
    kth_by_window = map_from_entries(
        collect_list(struct("window", struct("id", "score")))
    )

    def get_kth_match(window: Column) -> Column:
        return try_element_at("lasts", window.cast("long"))

    cutoff_columns = {
        "lows": transform(
            "lows", lambda low, window: coalesce(get_kth_match(window)["score"], low)
        ),
        "last_ids": transform(
            "lows",
            lambda _, window: coalesce(get_kth_match(window)["id"], lit(_INT64_MAX)),
        ),
    }
    joined = anchors.join(
        kth_matches.groupBy(*_ANCHOR_COLUMNS).agg(kth_by_window.alias("lasts")),
        _ANCHOR_COLUMNS,
        "left",
    )
    return joined.withColumns(cutoff_columns).drop("lasts")


def _scan(
    candidates: DataFrame, anchors: DataFrame, same_label: bool, k: int, scale: int
) -> DataFrame:
    """Return the local top ``k`` candidates per window for each pass of each task."""
    prepare_session(candidates.sparkSession)
    trees = QuerySet(_build_anchor_trees(anchors, scale), 1)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _passes(batches, scale):
            for tree in trees:
                (quantized_anchors,) = quantize_vectors(
                    pa.RecordBatch.from_struct_array(tree["anchors"].flatten()), scale
                )
                search = TreeSearch(*quantized_anchors, same_label, k)
                for block in blocks:
                    search.visit(block)
                yield search.found()

    return candidates.mapInArrow(scan_partition, _MATCH_SCHEMA)


def _build_anchor_trees(anchors: DataFrame, scale: int) -> DataFrame:
    """Build spanning trees over the anchors, returning one row per tree.

    Anchors are first sorted by label and the signs of their leading components, to group nearby vectors together.
    """

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _blocks(batches, scale, ANCHORS_PER_TREE):
            order, parents, edge_lengths = minimum_spanning_tree(vectors)
            tree = (
                rows.take(order)
                .append_column("parent", pa.array(parents))
                .append_column("edge", pa.array(edge_lengths))
            )
            yield pa.record_batch(
                {"anchors": to_list_array([0, len(tree)], tree.to_struct_array())}
            )

    signs = transform(
        F.slice("vector", 1, _SORT_SIGN_BITS), lambda component: component >= 0
    )
    fields = f"{anchors.schema.toNullable().toDDL()}, parent BIGINT, edge DOUBLE"
    sorted_anchors = anchors.orderBy(size("vector"), "label", signs).coalesce(
        1 + anchors.count() // _ANCHORS_PER_TASK
    )
    return sorted_anchors.mapInArrow(build_trees, f"anchors ARRAY<STRUCT<{fields}>>")


def _blocks(
    batches: Iterable[pa.RecordBatch], scale: int, n_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for rows, vectors in quantize_vectors(batch, scale):
            n_blocks = max(-(-len(rows) // n_rows), -(-vectors.size // _BLOCK_VALUES))
            step = -(-len(rows) // n_blocks)
            yield from (
                (rows[start : start + step], vectors[start : start + step])
                for start in range(0, len(rows), step)
            )


def _passes(
    batches: Iterable[pa.RecordBatch], scale: int
) -> Iterator[list[CandidateBlock]]:
    """Group blocks into passes that fit in task memory. Within a pass, narrowed windows carry over between blocks."""
    blocks, n_values = [], 0
    for rows, vectors in _blocks(batches, scale, _BLOCK_ROWS):
        blocks.append(CandidateBlock(rows, vectors))
        n_values += vectors.size + len(rows) * rows.num_columns
        if n_values >= _PASS_VALUES:
            yield blocks
            blocks, n_values = [], 0
    if blocks:
        yield blocks


def _select_exact_dtype(bound: float) -> type:
    """Return the fastest dtype that represents all integers up to ``bound`` exactly."""
    return (
        np.float32 if bound < 1 << 23 else np.float64 if bound < 1 << 52 else np.int64
    )
