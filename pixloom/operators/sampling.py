"""Exact, deterministic splitting, sampling, shuffling and batching.

Every operator takes the ``key`` columns that identify a row. Together they must form a unique key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    least,
    lit,
    row_number,
    shiftright,
    when,
)

from pixloom import defaults
from pixloom.functions import draws
from pixloom.operators.joins import lookup_join
from pixloom.operators.ordering import slice_count, with_position

_BITS_PER_PASS = 10
_MAX_LISTED_TICKETS = 50_000
# Up to this rank Spark applies the per-group limit map-side (spark.sql.optimizer.windowGroupLimitThreshold).
_MAX_TRIMMED_RANK = 1000


class Cutoff(NamedTuple):
    """Inclusive upper bound on the random sort keys of the selected rows."""

    draw: int
    tie: int

    def takes(self, ticket: Column) -> Column:
        """Return whether the sort key ``ticket`` is at or below this cutoff."""
        return (ticket["draw"] < self.draw) | (
            (ticket["draw"] == self.draw) & (ticket["tie"] <= self.tie)
        )


_SELECT_NONE = Cutoff(-1, 0)
_SELECT_ALL = Cutoff(2**63 - 1, 2**63 - 1)


def find_cutoff(
    rows: DataFrame, ticket: Column, size_fn: Callable[[int], int]
) -> Cutoff:
    """Find the cutoff that selects exactly ``size_fn(n)`` of the n rows, without sorting or shuffling them.

    Uses radix selection on the sort key ``ticket``. Each pass builds a histogram of the next ten bits and
    keeps the bucket containing the cutoff, until that bucket is small enough to collect. Two passes handle
    fifty million rows, and three handle fifty billion.
    """
    sort_keys = rows.select(ticket.alias("ticket"))
    shift = draws.RANDOM_KEY_BITS - _BITS_PER_PASS
    histogram = _histogram(sort_keys, shiftright("ticket.draw", shift))
    total = sum(count for _, count in histogram)
    rank = size_fn(total)
    if not 0 < rank < total:
        return _SELECT_ALL if rank > 0 else _SELECT_NONE
    while True:
        prefix, count, rank = _find_rank_bucket(histogram, rank)
        sort_keys = sort_keys.filter(shiftright("ticket.draw", shift) == prefix)
        if count <= _MAX_LISTED_TICKETS or shift < _BITS_PER_PASS:
            cutoff_key, _, _ = _find_rank_bucket(
                _histogram(sort_keys, col("ticket")), rank
            )
            return Cutoff(*cutoff_key)
        shift -= _BITS_PER_PASS
        histogram = _histogram(sort_keys, shiftright("ticket.draw", shift))


def split_sort_key(key: Sequence[str], seed: int) -> Column:
    """Return the random sort key for splitting. The lowest keys form the training set."""
    return draws.random_sort_key("split", seed, *key)


def sample_sort_key(key: Sequence[str], seed: int) -> Column:
    """Return the random sort key for sampling. The lowest keys form the sample."""
    return draws.random_sort_key("sample", seed, *key)


def find_split_cutoff(
    rows: DataFrame,
    key: Sequence[str],
    ratio: float = defaults.TRAIN_RATIO,
    seed: int = defaults.SEED,
) -> Cutoff:
    """Find the cutoff that assigns exactly ``floor(ratio * n)`` of the n rows to the training set."""
    if not 0 <= ratio <= 1:
        raise ValueError(f"ratio must lie between 0 and 1, not {ratio}")
    return find_cutoff(rows, split_sort_key(key, seed), lambda n: int(ratio * n))


def split_exact(
    rows: DataFrame,
    key: Sequence[str],
    ratio: float = defaults.TRAIN_RATIO,
    seed: int = defaults.SEED,
    cut: Cutoff | None = None,
) -> DataFrame:
    """Add ``split``: ``train`` for exactly ``floor(ratio * n)`` random rows and ``valid`` for the rest.

    The assignment is an expression over the key, so it needs no shuffle. Pass an earlier split's cutoff as
    ``cut`` to keep assignments stable even if rows have since been added or removed.
    """
    cut = cut or find_split_cutoff(rows, key, ratio, seed)
    return rows.withColumn(
        "split", when(cut.takes(split_sort_key(key, seed)), "train").otherwise("valid")
    )


def sample_exact(
    rows: DataFrame, key: Sequence[str], size: int, seed: int = defaults.SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``min(size, n)`` of the n rows, without replacement."""
    sort_key = sample_sort_key(key, seed)
    return rows.filter(find_cutoff(rows, sort_key, lambda _: size).takes(sort_key))


def sample_per_group(
    rows: DataFrame,
    key: Sequence[str],
    by: Sequence[str],
    size: int | Column,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Sample each group as in ``sample_exact``. ``size`` may be a column that is constant within a group."""
    sort_key = sample_sort_key(key, seed)
    if isinstance(size, int) and size <= _MAX_TRIMMED_RANK:
        rank = row_number().over(
            Window.partitionBy(*by).orderBy(sort_key["draw"], sort_key["tie"])
        )
        sampled = rows.withColumn("_rank", rank).filter(col("_rank") <= size)
    else:
        sampled = _with_random_position(rows, sort_key, by).filter(
            col("position") < size
        )
    return sampled.select(*rows.columns)


def explode_epochs(rows: DataFrame, epochs: Sequence[int]) -> DataFrame:
    """Repeat every row once for each ``epoch``."""
    return rows.withColumn("epoch", explode(lit(list(epochs)).cast("array<int>")))


def shuffle_epoch(
    rows: DataFrame,
    key: Sequence[str],
    epochs: Sequence[int],
    seed: int = defaults.SEED,
) -> DataFrame:
    """Repeat each row per ``epoch`` and add its ``position`` in that epoch's random permutation."""
    return _with_random_position(
        explode_epochs(rows, epochs), _epoch_sort_key(key, seed), ["epoch"]
    ).drop("group_rows")


def assign_batches(
    rows: DataFrame,
    order_by: Sequence[str],
    batch_size: int | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Split each group into consecutive batches, adding ``position``, ``batch_no`` and ``batch_rows``.

    The final partial batch is kept. ``batch_size`` may be a column that is constant within a group.
    """
    return _with_batch_columns(with_position(rows, order_by, by), batch_size)


def plan_epoch_batches(
    split_df: DataFrame,
    key: Sequence[str],
    epochs: Sequence[int],
    batch_size: int = defaults.BATCH_SIZE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Batch both splits for each ``epoch``, reshuffling training rows and keeping the validation order fixed."""
    sort_key = when(col("split") == "train", _epoch_sort_key(key, seed))
    sort_key = sort_key.otherwise(draws.random_sort_key("validation", seed, *key))
    return _with_batch_columns(
        _with_random_position(
            explode_epochs(split_df, epochs), sort_key, ["epoch", "split"]
        ),
        batch_size,
    )


def take_by_index(
    rows: DataFrame, requests: DataFrame, order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Look up the row at position ``idx`` in each request's group. Negative indices count from the end.

    Adds ``found``, plus ``position`` and the matched row's columns, which are null if there is no match.
    """
    sizes = rows.groupBy(*by).agg(F.count("*").alias("_size"))
    position = when(col("idx") < 0, col("idx") + col("_size")).otherwise(col("idx"))
    resolved = (
        lookup_join(requests, sizes, by, requests.columns)
        .withColumn("position", position)
        .drop("_size")
    )
    joined = lookup_join(
        resolved, with_position(rows, order_by, by), [*by, "position"], requests.columns
    )
    found = col("group_rows").isNotNull()
    return joined.withColumns(
        {"found": found, "position": when(found, col("position"))}
    ).drop("group_rows")


def _histogram(sort_keys: DataFrame, bucket_expr: Column) -> list[tuple]:
    return sorted(map(tuple, sort_keys.groupBy(bucket_expr).count().collect()))


def _find_rank_bucket(histogram: list[tuple], rank: int) -> tuple:
    """Find the bucket containing the 1-based ``rank`` and return its value, its count and the rank within it."""
    for value, count in histogram:
        if rank <= count:
            return value, count, rank
        rank -= count
    raise RuntimeError("the rows changed between two passes over them")


def _epoch_sort_key(key: Sequence[str], seed: int) -> Column:
    return draws.random_sort_key("shuffle", seed, "epoch", *key)


def _with_random_position(
    rows: DataFrame, ticket: Column, by: Sequence[str]
) -> DataFrame:
    # The random keys are uniform, so their high-order bits give balanced slices without a sampling pass.
    slice_expr = shiftright(
        "_draw", draws.RANDOM_KEY_BITS - (slice_count(rows) - 1).bit_length()
    )
    keyed = rows.withColumns({"_draw": ticket["draw"], "_tie": ticket["tie"]})
    return with_position(keyed, ["_draw", "_tie"], by, slice_expr).drop("_draw", "_tie")


def _with_batch_columns(ranked: DataFrame, batch_size: int | Column) -> DataFrame:
    if isinstance(batch_size, int) and batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    size = lit(batch_size)
    batch_no = call_function("div", col("position"), size)
    batch_rows = least(size, col("group_rows") - batch_no * size).cast("int")
    return ranked.withColumns({"batch_no": batch_no, "batch_rows": batch_rows}).drop(
        "group_rows"
    )
