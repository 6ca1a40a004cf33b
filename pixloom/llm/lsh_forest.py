"""An LSH forest over a table of signatures (Bawa, Condie and Ganesan, 2005).

Each tree sorts the signatures by one of their labels, where a label is eight one-byte digits of MinHash values.
The sorted entries are partitioned into regions, each defined by the shortest prefix that meets the size limit. Sparse
parts of a tree are thus searched near the root and dense parts at greater depth, and no region grows with the table.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
)

from pixloom.operators.joins import lookup_join
from pixloom.storage import materialize

MIN_DEPTH, MAX_DEPTH = 4, 8

_REGION_COLUMNS = ["tree", "depth", "prefix"]


class LSHForest(NamedTuple):
    """Candidate pairs and overflow entries of an LSH forest.

    ``neighbours`` pairs each ``node`` with every smaller ``other`` that shares a region with it in any tree.
    ``crowded`` has the ``tree``, ``label`` and ``node`` of entries whose region is oversized even at maximum depth.
    """

    neighbours: DataFrame
    crowded: DataFrame


def signatures_to_labels(signatures: np.ndarray) -> np.ndarray:
    """Hash each group of ``MAX_DEPTH`` signature values into one label, with the first digit in the highest byte."""
    digits = (signatures ^ signatures >> np.uint32(15)) * np.uint32(
        0x9E3779B1
    ) >> np.uint32(24)
    return digits.astype(np.uint8).view(">i8").astype(np.int64)


def build_lsh_forest(signatures: DataFrame, region_size: int) -> LSHForest:
    """Build a forest from rows with a unique ``node`` and its ``labels``, in regions of at most ``region_size``."""
    entries = signatures.select("node", posexplode("labels").alias("tree", "label"))

    def flag_oversized_regions(df: DataFrame) -> DataFrame:
        """Flag the entries whose region exceeds ``region_size``."""
        regions = (
            df.groupBy(*_REGION_COLUMNS)
            .count()
            .filter(col("count") > region_size)
            .select(*_REGION_COLUMNS)
        )
        return lookup_join(
            df,
            materialize(regions, "regions").withColumn("overfull", lit(True)),
            _REGION_COLUMNS,
            ["node"],
        )

    top_level = flag_oversized_regions(_explode_depths(entries, MIN_DEPTH, MIN_DEPTH))
    dense = materialize(top_level.filter("overfull").select(entries.columns), "dense")
    deeper_levels = flag_oversized_regions(
        _explode_depths(dense, MIN_DEPTH + 1, MAX_DEPTH)
    )
    depth = (count("overfull") + MIN_DEPTH + 1).cast("int").alias("depth")
    dense_depths = materialize(
        deeper_levels.groupBy(entries.columns).agg(depth), "deep"
    )

    assigned = (
        top_level.filter("overfull IS NULL")
        .select(dense_depths.columns)
        .union(dense_depths.filter(col("depth") <= MAX_DEPTH))
    )
    preceding_window = (
        Window.partitionBy(*_REGION_COLUMNS)
        .orderBy("label", "node")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs = _with_prefix(assigned).select(
        "node", collect_list("node").over(preceding_window).alias("others")
    )
    pairs = pairs.select("node", explode("others").alias("other"))
    neighbours = pairs.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return LSHForest(
        neighbours.distinct(),
        dense_depths.filter(col("depth") > MAX_DEPTH).drop("depth"),
    )


def _explode_depths(entries: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    return _with_prefix(
        entries.withColumn("depth", explode(lit(list(range(min_depth, max_depth + 1)))))
    )


def _with_prefix(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "prefix", expr(f"shiftrightunsigned(label, 8 * ({MAX_DEPTH} - depth))")
    )
