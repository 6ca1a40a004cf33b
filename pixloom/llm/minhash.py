"""Near-duplicate detection using MinHash signatures and an LSH forest.

Documents with identical shingle sets are first deduplicated into one node. A node's candidates are its neighbours
by longest common prefix in each tree (``lsh_forest``), and each match is verified on the full sets (``jaccard``).
Oversized leaves, where too many nodes share a full label (as in large groups of near-duplicates), are not truncated:
their nodes form a candidate group (the ``crowd`` column), whose connected components are computed exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from pixloom.llm.arrays import to_list_array, to_struct_array
from pixloom.llm.components import connected_components
from pixloom.llm.jaccard import (
    SimilarityConfig,
    verify_candidate_groups,
    verify_candidate_pairs,
)
from pixloom.llm.lsh_forest import MAX_DEPTH, build_lsh_forest, signatures_to_labels
from pixloom.llm.shingles import ShingleSets
from pixloom.llm.tasks import make_text_udf
from pixloom.operators.joins import lookup_join
from pixloom.storage import materialize

_SKETCH_SCHEMA = "STRUCT<size BIGINT, low BIGINT, high BIGINT, labels ARRAY<BIGINT>>"
_SET_KEY_COLUMNS = ["size", "low", "high"]
_BATCH_BYTES = 1 << 20
# Upper bound on the probability that the signature filter drops a true match before verification.
_MAX_MISS_PROBABILITY = 1e-9
_MAX_FILTER_WORDS = 1 << 21


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    n_trees: int = 32,
    region_size: int = 16,
    block_texts: int = 64,
    seed: int = 42,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each document's id, ``n_shingles``, ``component_id`` and ``kept``.

    There are no false positives. Two texts with similarity s are missed with probability ``(1 - s**4)**n_trees``
    where the forest is sparse, and at most ``(1 - s**8)**n_trees`` where it is dense: 6e-11 and 4e-5 at s = 0.85.
    Shingle sets are treated as equal if their sizes and 128-bit digests match.

    Null and blank texts have no shingles and never match. Each text is read in full by one task, whatever its length.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its ids are null.
    Every input row, including duplicates, produces one output row, with ``kept`` set if its id equals
    ``component_id``. ``docs`` is read twice.
    """
    if min(n_trees, region_size, block_texts) < 1:
        raise ValueError("n_trees, region_size and block_texts must be positive")
    rows = docs.select(col(doc_id).alias("id"), col(text).cast("binary").alias("text"))
    rows = rows.withColumn("origin", struct("id", xxhash64("text").alias("hash")))
    sketches = materialize(
        _compute_sketches(rows, similarity.shingle_words, n_trees, seed), "sketches"
    )
    unique = sketches.filter("size > 0").groupBy(*_SET_KEY_COLUMNS)
    unique = unique.agg(
        *(F.min(name).alias(name) for name in ("id", "origin", "labels")),
        count("*").alias("n_rows"),
    )
    nodes = materialize(
        unique.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    forest = build_lsh_forest(nodes, region_size)
    groups = materialize(_group_oversized_leaves(forest.crowded), "crowds")
    pairs = materialize(
        _filter_candidate_pairs(forest.neighbours, nodes, groups, similarity, n_trees),
        "pairs",
    )
    candidate_nodes = pairs.select(explode(array("node", "other")).alias("node")).union(
        groups.select("node")
    )
    origins = materialize(
        nodes.join(candidate_nodes, "node", "semi").select("origin", "node", "size"),
        "origins",
    )
    texts = lookup_join(
        _prefilter_by_origin(rows, origins),
        origins,
        ["origin"],
        ["id"],
        "inner",
        sketches,
    )
    texts = materialize(
        texts.drop("origin", "id")
        .dropDuplicates(["node"])
        .join(groups, "node", "left"),
        "texts",
    )

    group_edges = verify_candidate_groups(
        texts.filter("crowd IS NOT NULL"), similarity, block_texts
    )
    roots = connected_components(
        verify_candidate_pairs(pairs, texts, similarity).union(group_edges)
    )
    labelled = lookup_join(
        sketches.select("id", *_SET_KEY_COLUMNS),
        _find_canonical_ids(nodes, roots),
        _SET_KEY_COLUMNS,
        ["id"],
    )
    component_id = coalesce("leader", "id")
    return labelled.select(
        col("id").alias(doc_id),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _compute_sketches(
    rows: DataFrame, shingle_words: int, n_trees: int, seed: int
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = ShingleSets(texts, shingle_words)
        labels, (low, high) = (
            signatures_to_labels(sets.signatures(n_trees * MAX_DEPTH, seed)),
            sets.digests(),
        )
        offsets = n_trees * np.arange(len(texts) + 1)
        return to_struct_array(
            size=sets.sizes,
            low=low,
            high=high,
            labels=to_list_array(offsets, labels.ravel()),
        )

    sketch_col = make_text_udf(
        rows.sparkSession, sketch_batch, _SKETCH_SCHEMA, _BATCH_BYTES
    )("text")
    return rows.select("id", "origin", sketch_col.alias("sketch")).select(
        "id", "origin", "sketch.*"
    )


def _prefilter_by_origin(rows: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the rows matching ``origins``, plus a few false positives.

    A size-capped, single-hash Bloom filter keeps most texts out of the shuffle.
    """
    n_words = min(1 + origins.count() // 2, _MAX_FILTER_WORDS)
    origin_hash = xxhash64("origin")
    word_idx = pmod(shiftright(origin_hash, 6), lit(n_words))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), origin_hash.bitwiseAND(63).cast("int")
    )
    bitmap = origins.groupBy(word_idx.alias("word")).agg(bit_or(mask).alias("bits"))
    return rows.join(
        broadcast(bitmap),
        (word_idx == col("word")) & (mask.bitwiseAND(col("bits")) != 0),
        "semi",
    )


def _group_oversized_leaves(oversized: DataFrame) -> DataFrame:
    """Merge oversized leaves that share nodes into groups, and return each node with its group id as ``crowd``.

    ``typical`` is the total size of a node's oversized leaves; higher values mean a more representative node.
    """
    leaves = oversized.groupBy("tree", "label").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    entries = lookup_join(
        oversized, materialize(leaves, "leaves"), ["tree", "label"], ["node"], "inner"
    )
    members = entries.groupBy("node").agg(
        collect_set("first").alias("firsts"), F.sum("n").alias("typical")
    )
    members = materialize(members.withColumn("first", array_min("firsts")), "members")
    roots = connected_components(members.select("first", explode("firsts"))).toDF(
        "first", "root"
    )
    joined = lookup_join(members, roots, ["first"], ["node"])
    return joined.select("node", coalesce("root", "first").alias("crowd"), "typical")


def _filter_candidate_pairs(
    pairs: DataFrame,
    nodes: DataFrame,
    groups: DataFrame,
    similarity: SimilarityConfig,
    n_trees: int,
) -> DataFrame:
    """Drop pairs within the same candidate group, and pairs whose set sizes or full signatures rule out a match."""
    sketches = nodes.select("node", "size", "labels")
    cross_group = pairs.join(groups.select("node", "crowd"), "node", "left")
    cross_group = cross_group.join(
        groups.select(col("node").alias("other"), "crowd"), ["other", "crowd"], "anti"
    )
    joined = cross_group.join(sketches, "node").join(
        sketches.toDF("other", "other_size", "other_labels"), "other"
    )

    # Unequal MinHash values differ in their lowest bit half of the time. Bernstein's inequality bounds the count.
    low_bit_mask = int.from_bytes(b"\1" * MAX_DEPTH)
    hamming_sql = " + ".join(
        f"bit_count((labels[{n}] ^ other_labels[{n}]) & {low_bit_mask})"
        for n in range(n_trees)
    )
    expected = n_trees * MAX_DEPTH * (1 - similarity.threshold) / 2
    neg_log_p = -math.log(_MAX_MISS_PROBABILITY)
    max_distance = (
        expected
        + neg_log_p / 3
        + math.sqrt(neg_log_p**2 / 9 + 2 * neg_log_p * expected)
    )
    size_cols = "size", "other_size"
    can_match = similarity.links(least(*size_cols), greatest(*size_cols)) & (
        expr(hamming_sql) <= max_distance
    )
    return joined.filter(can_match).select("node", "other")


def _find_canonical_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each shingle set in a multi-row component to the component's smallest id, as ``leader``."""
    node_roots = roots.union(roots.select("root").distinct().select("root", "root"))
    members = nodes.join(node_roots, "node", "left").filter(
        "root IS NOT NULL OR n_rows > 1"
    )
    members = materialize(
        members.select(*_SET_KEY_COLUMNS, "id", coalesce("root", "node").alias("root")),
        "members",
    )
    min_ids = materialize(
        members.groupBy("root").agg(F.min("id").alias("leader")), "leaders"
    )
    return materialize(
        lookup_join(members, min_ids, ["root"], _SET_KEY_COLUMNS, "inner").select(
            *_SET_KEY_COLUMNS, "leader"
        ),
        "groups",
    )
