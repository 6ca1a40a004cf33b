"""Exact positions and running totals in groups of any size.

A plain window sends a whole group to one task. Here the order is first cut into slices. Windows run inside
a slice, and what the earlier slices add up to comes from a summary with one row per group and slice. The
summary is joined on the window's own keys, so the rows are shuffled once.

``slices`` is any expression that never decreases along the order within a group. Its choice affects the
balance of the tasks, never the result. By default it is sampled from the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from pixloom.runtime import parallelism

_SLICES_PER_TASK = 16
_MAX_SLICES = 1 << 16
_PARTITION_KEY = ["_slice", "_group"]

# For each kind of total: its aggregate, and how two partial results, either of them null, combine.
_AGGREGATES = {
    "sum": (F.sum, lambda earlier, own: coalesce(earlier + own, earlier, own, lit(0))),
    "max": (F.max, greatest),
    "min": (F.min, least),
}


def slice_count(rows: DataFrame) -> int:
    """How many slices keep the tasks of the session evenly loaded."""
    return min(_SLICES_PER_TASK * parallelism(rows.sparkSession), _MAX_SLICES)


def with_sampled_slices(
    rows: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    """Add the number of each row's slice in the order of ``columns``. Slices hold similar shares of the rows.

    Starts one job, which picks one key from each of ``slice_count`` hash classes as the boundaries.
    """
    n_slices = slice_count(rows)
    key = struct(*columns)
    key_hash = xxhash64(*columns)
    classes = rows.groupBy(pmod(key_hash, lit(n_slices - 1)))
    picked = classes.agg(F.min(struct(key_hash, key.alias("key")))["key"].alias("key"))
    boundaries = [
        text for (text,) in picked.orderBy("key").select(to_json("key")).take(n_slices)
    ]

    # A binary search with one projection per level, which unlike a lambda runs as generated code.
    sliced = rows.withColumn(name, lit(0))
    number = col(name)
    key_list = ArrayType(picked.schema["key"].dataType)
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = from_json(
            lit(f"[{','.join(boundaries[(1 << bit) - 1 :: 2 << bit])}]"), key_list
        )
        sliced = sliced.withColumn(
            name, 2 * number + when(get(pivots, number) <= key, 1).otherwise(0)
        )
    return sliced


def with_position(
    rows: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group, and the group's size as ``group_rows``.

    ``order_by`` must be unique within a group.
    """
    sliced = _assign_slices(rows, order_by, by, slices)
    group = Window.partitionBy("_group").orderBy("_slice")
    summary = sliced.groupBy(*_PARTITION_KEY).agg(count("*").alias("_rows"))
    offsets = summary.select(
        *_PARTITION_KEY,
        (F.sum("_rows").over(group) - col("_rows")).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy("_group")).alias("group_rows"),
    )
    numbered = sliced.withColumn(
        "_number",
        row_number().over(Window.partitionBy(_PARTITION_KEY).orderBy(*order_by)),
    )
    position = col("_offset") + col("_number") - 1
    return _join_slice_summary(numbered, offsets).select(
        *rows.columns, position.alias("position"), "group_rows"
    )


def with_preceding_totals(
    rows: DataFrame,
    totals: Mapping[str, tuple[Literal["sum", "max", "min"], str]],
    order_by: Sequence[str],
    by: Sequence[str] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Add totals over the rows that come before each row in its group.

    ``totals`` maps each new column to its kind and the column it is taken of. Before the first row a sum
    is 0 and an extreme is null. ``order_by`` must be unique within a group.
    """
    sliced = _assign_slices(rows, order_by, by, slices)
    before = (Window.unboundedPreceding, -1)
    earlier_slices = Window.partitionBy("_group").orderBy("_slice").rowsBetween(*before)
    earlier_rows = (
        Window.partitionBy(_PARTITION_KEY).orderBy(*order_by).rowsBetween(*before)
    )

    per_slice, carried, own, combined = [], [], [], []
    for name, (kind, column) in totals.items():
        aggregate, combine = _AGGREGATES[kind]
        per_slice.append(aggregate(column).alias(name))
        carried.append(aggregate(name).over(earlier_slices).alias(f"_carried_{name}"))
        own.append(aggregate(column).over(earlier_rows).alias(name))
        combined.append(combine(col(f"_carried_{name}"), col(name)).alias(name))

    summary = (
        sliced.groupBy(*_PARTITION_KEY)
        .agg(*per_slice)
        .select(*_PARTITION_KEY, *carried)
    )
    return _join_slice_summary(sliced.select("*", *own), summary).select(
        *rows.columns, *combined
    )


def _assign_slices(
    rows: DataFrame, order_by: Sequence[str], by: Sequence[str], slices: Column | None
) -> DataFrame:
    if slices is None:
        sliced = with_sampled_slices(rows, [*by, *order_by], "_slice")
    else:
        sliced = rows.withColumn("_slice", slices)
    # Structs compare null fields as equal, so a group with a null key finds its summary too.
    return sliced.withColumn("_group", struct(*by) if by else lit(0))


def _join_slice_summary(windowed: DataFrame, summary: DataFrame) -> DataFrame:
    # The window leaves its rows partitioned and sorted on these keys, so a merge join moves none of them.
    return windowed.join(summary.hint("merge"), _PARTITION_KEY, "left")
