"""Verify candidate links between texts using exact Jaccard similarity on their full shingle sets.

Each text is shuffled once per task that compares it, not once per pair. A task returns only a
spanning forest of the links that it finds, so its output is never larger than its input.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pixloom.llm.arrays import to_list_array, run_start_mask
from pixloom.llm.shingles import ShingleSets
from pixloom.llm.tasks import prepare_session, make_text_udf, rebatch_by_key
from pixloom.operators.joins import lookup_join
from pixloom.runtime import estimated_bytes, parallelism
from pixloom.storage import materialize

_BLOCK_BYTES = 1 << 21
_TASK_BYTES = 1 << 26
# Cross-block comparisons allow this many times more texts per block, since a text is shuffled once per block pair.
_BLOCK_PAIR_FACTOR = 16
_PARTNERS = 32
_LINK_SCHEMA = "node BIGINT, root BIGINT"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    def links(self, intersection, union):
        """Check ``intersection / union >= threshold`` in integer arithmetic. Accepts scalars, arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection * ratio.denominator >= union * ratio.numerator


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a spanning set of links for the candidate pairs that meet the similarity threshold.

    ``pairs`` has ``node`` and a smaller ``other``, and ``texts`` has the ``text`` of each ``node``. A node's candidates
    are split into chunks, each assigned to the job of its smallest candidate, which tends to colocate related pairs.
    Job size is therefore bounded by the number of candidates that a node can have.
    """
    candidates = pairs.groupBy("node").agg(
        sort_array(collect_list("other")).alias("partners")
    )
    candidates = candidates.withColumn(
        "first", explode(sequence(lit(1), size("partners"), lit(_PARTNERS)))
    )
    job_id = element_at("partners", col("first"))
    chunk = F.slice("partners", "first", _PARTNERS)
    queries = candidates.select("node", job_id.alias("job"), chunk.alias("partners"))
    targets = queries.select(
        explode("partners").alias("node"), "job", lit(None).alias("partners")
    )
    assignments = (
        queries.union(targets)
        .groupBy("node", "job")
        .agg(first("partners", ignorenulls=True).alias("partners"))
    )

    def verify_batch(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(rows["text"].combine_chunks(), similarity.shingle_words)
        jobs = rows["job"].to_pylist()
        nodes = rows["node"].to_numpy()
        parents = list(range(len(rows)))
        index_by_key = {
            key: index
            for index, key in enumerate(zip(jobs, nodes.tolist(), strict=True))
        }

        def find_root(index: int) -> int:
            while parents[index] != index:
                parents[index] = index = parents[parents[index]]
            return index

        for index, partners in enumerate(rows["partners"].to_pylist()):
            for other in (
                index_by_key[jobs[index], partner] for partner in partners or ()
            ):
                if find_root(index) != find_root(other):
                    intersection = sets.overlap(index, other)
                    if similarity.links(
                        intersection,
                        sets.sizes[index] + sets.sizes[other] - intersection,
                    ):
                        parents[find_root(index)] = find_root(other)
        yield pa.record_batch(
            {"node": nodes, "root": nodes[list(map(find_root, range(len(rows))))]}
        )

    return _run_comparison_jobs(
        assignments.join(texts.select("node", "text"), "node"),
        ["node"],
        verify_batch,
        estimated_bytes(texts),
    )


def verify_candidate_groups(
    members: DataFrame, similarity: SimilarityConfig, texts_per_block: int
) -> DataFrame:
    """Return links spanning the connected components of each candidate group, without listing all matching pairs.

    ``members`` has ``crowd`` (the group id), ``node``, ``text``, ``size`` (the shingle count) and ``typical`` (how
    representative the text is of its group). Groups are hash-partitioned into blocks of about ``texts_per_block``.
    Each block is compared exhaustively together with the pivot, the group's most representative text. Members
    connected to the pivot form one component and need no further comparison with each other. Only unmatched members
    are compared with the other blocks, unless they have too many exclusive shingles to reach the threshold.
    """
    pivot = max_by("node", struct("typical", "node"))
    n_blocks = ceil(F.sum(_block_fraction(texts_per_block)))
    aggregates = (
        pivot.alias("pivot"),
        n_blocks.alias("n_blocks"),
        F.min("size").alias("smallest"),
    )
    group_stats = materialize(members.groupBy("crowd").agg(*aggregates), "crowds")
    joined = lookup_join(members, group_stats, ["crowd"], ["node"], "inner")

    is_pivot = col("node") == col("pivot")
    blocks = when(is_pivot, _index_sequence(col("n_blocks"))).otherwise(
        array(_assign_block(col("n_blocks")))
    )
    assignments = joined.withColumn("block", explode(blocks)).select(
        xxhash64("crowd", "block").alias("job"),
        (~is_pivot).alias("later"),
        lit(True).alias("asks"),
        "node",
        "text",
    )
    n_bytes = _BLOCK_BYTES * (group_stats.agg(F.sum("n_blocks")).first()[0] or 0)
    links = materialize(_compare_blocks(assignments, similarity, n_bytes), "links")
    if group_stats.filter("n_blocks > 1").isEmpty():
        return links
    with_roots = joined.filter("n_blocks > 1").join(links.distinct(), "node")
    extra_columns = {
        "stray": col("root") != col("pivot"),
        "load": _block_fraction(_BLOCK_PAIR_FACTOR * texts_per_block),
    }
    return links.union(
        _link_unmatched_members(with_roots.withColumns(extra_columns), similarity)
    )


def _link_unmatched_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each block of a group's unmatched members with itself, earlier such blocks, and all matched blocks."""
    members = materialize(
        members.select("crowd", "node", "text", "size", "smallest", "load", "stray"),
        "members",
    )
    n_exclusive = col("n_own")
    pruned = members.join(
        _count_exclusive_shingles(members, similarity), "node"
    ).filter(
        ~similarity.links(
            col("size") - n_exclusive, greatest("size", n_exclusive + col("smallest"))
        )
    )
    candidates = members.join(
        materialize(pruned.select("node"), "hopeless"), "node", "anti"
    )

    is_unmatched = col("stray")
    unmatched_load, matched_load = (
        zeroifnull(F.sum(when(condition, col("load"))))
        for condition in (is_unmatched, ~is_unmatched)
    )
    # A small unmatched set is cheap to replicate, so the matched members are then split into smaller blocks.
    fill_factor = least(greatest(unmatched_load, lit(1 / _BLOCK_PAIR_FACTOR)), lit(1))
    block_counts = candidates.groupBy("crowd").agg(
        ceil(unmatched_load).alias("n_stray"),
        ceil(matched_load / fill_factor).alias("n_core"),
    )
    block_counts = materialize(block_counts.filter("n_stray > 0"), "crowds")
    n_unmatched = col("n_stray")
    n_matched = col("n_core")
    block = col("block")
    joined = lookup_join(candidates, block_counts, ["crowd"], ["node"], "inner")
    joined = joined.withColumn(
        "block",
        when(is_unmatched, n_matched + _assign_block(n_unmatched)).otherwise(
            _assign_block(n_matched)
        ),
    )
    other_blocks = sequence(
        when(is_unmatched, 0).otherwise(n_matched), n_matched + n_unmatched - 1
    )
    assignments = joined.withColumn("other", explode(other_blocks)).select(
        xxhash64("crowd", greatest(block, "other"), least(block, "other")).alias("job"),
        (block < col("other")).alias("later"),
        (block >= col("other")).alias("asks"),
        "node",
        "text",
    )
    n_shuffled_blocks = (
        block_counts.agg(F.sum(n_unmatched * (n_unmatched + 2 * n_matched))).first()[0]
        or 0
    )
    return _compare_blocks(assignments, similarity, _BLOCK_BYTES * n_shuffled_blocks)


def _count_exclusive_shingles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the shingles unique to each ``node`` within its group. Hash collisions can only lower ``n_own``."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = ShingleSets(texts, similarity.shingle_words)
        return to_list_array(sets.offsets, sets.hashes[0].view(np.int64))

    shingle = explode(
        make_text_udf(members.sparkSession, hash_shingles, "ARRAY<BIGINT>")("text")
    ).alias("shingle")
    by_shingle = members.select("crowd", "node", shingle).groupBy("crowd", "shingle")
    exclusive = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    ).filter("n = 1")
    return exclusive.groupBy("node").agg(F.count("*").alias("n_own"))


def _compare_blocks(
    assignments: DataFrame, similarity: SimilarityConfig, n_bytes: int
) -> DataFrame:
    """Compare each job's query texts (``asks``) with all its texts. ``root`` is the first node of each component."""

    def compare_batch(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for start, end in itertools.pairwise(
            [*np.flatnonzero(run_start_mask(rows["job"].to_numpy())), len(rows)]
        ):
            job = rows[start:end]
            sets = ShingleSets(job["text"].combine_chunks(), similarity.shingle_words)
            nodes = job["node"].to_numpy()
            intersections = sets.overlaps(np.count_nonzero(job["asks"]))
            linked = similarity.links(
                intersections,
                sets.sizes[: len(intersections), None] + sets.sizes - intersections,
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[_find_local_roots(*np.nonzero(linked), len(nodes))],
                }
            )

    return _run_comparison_jobs(assignments, ["later", "node"], compare_batch, n_bytes)


def _find_local_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _run_comparison_jobs(
    assignments: DataFrame,
    sort_columns: list[str],
    compare: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    n_bytes: int,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return itertools.chain.from_iterable(
            map(compare, rebatch_by_key(batches, "job"))
        )

    prepare_session(assignments.sparkSession)
    n_tasks = max(parallelism(assignments.sparkSession), n_bytes // _TASK_BYTES)
    return (
        assignments.repartition(n_tasks, "job")
        .sortWithinPartitions("job", *sort_columns)
        .mapInArrow(process_partition, _LINK_SCHEMA)
    )


def _block_fraction(texts_per_block: int) -> Column:
    """Return the fraction of a block's capacity that a text uses."""
    return greatest(octet_length("text") / _BLOCK_BYTES, lit(1 / texts_per_block))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0), count - 1)
