"""Ordered folds over groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pixloom.storage import make_scratch_path


def fold_blocks(
    initial_states: DataFrame,
    step_fn: Callable[[DataFrame, int], DataFrame],
    max_iterations: int,
) -> DataFrame:
    """Compute each group's final state, processing one bounded block per group in each iteration.

    ``initial_states`` holds the states after iteration 0, with a boolean ``done`` column.
    ``step_fn(states, iteration)`` updates the unfinished states, for at most ``max_iterations`` in total.
    States are checkpointed to Parquet between iterations, so losing an executor only requires recomputing
    one block and the query plan does not grow. Nothing is written if there is only one iteration.
    """
    if max_iterations <= 1:
        return initial_states.drop("done")
    spark = initial_states.sparkSession
    schema = initial_states.schema
    state_dir = make_scratch_path(spark, "turns")
    states = initial_states
    for iteration in range(max_iterations):
        states.write.parquet(f"{state_dir}/{iteration}")
        pending = (
            spark.read.schema(schema)
            .parquet(f"{state_dir}/{iteration}")
            .filter(~col("done"))
        )
        if pending.isEmpty():
            break
        states = step_fn(pending, iteration + 1)
    all_states = (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(state_dir)
    )
    return all_states.filter("done").drop("done")
