"""Cogroup many small models with the rows of their datasets, without joining every model to every row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixloom.operators.joins import lookup_join
from pixloom.runtime import parallelism, ship_library

MODELS_PER_GROUP = 256


class GroupPartitioner:
    """Split each group of ``table`` into buckets of about ``size`` rows, with the bucket id in column ``name``."""

    def __init__(self, table: DataFrame, by: str, size: int, name: str):
        self.counts = table.groupBy(by).agg(ceil(count("*") / size).alias(name))
        self.by, self.name = by, name

    def deal(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Assign each row to one bucket of its group by hashing its key."""
        bucket_id = pmod(xxhash64(lit(self.name), *key), col(self.name))
        return lookup_join(df, self.counts, [self.by], key, "inner").withColumn(
            self.name, bucket_id
        )

    def repeat(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Replicate each row across all buckets of its group."""
        bucket_id = explode(sequence(lit(0), col(self.name) - 1))
        return lookup_join(df, self.counts, [self.by], key, "inner").withColumn(
            self.name, bucket_id
        )


def apply_cogrouped(
    df: DataFrame,
    models: DataFrame,
    on: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call ``func(rows, models)`` once per ``on`` key present in both inputs. Groups must be bounded in size."""
    n_partitions = parallelism(df.sparkSession)
    arrow_schema = to_arrow_schema(schema.toNullable())

    def apply_if_nonempty(group_rows, group_models):
        if not (group_rows.num_rows and group_models.num_rows):
            return arrow_schema.empty_table()
        return (
            func(group_rows, group_models).select(arrow_schema.names).cast(arrow_schema)
        )

    ship_library(df.sparkSession)
    # This stage is compute-heavy relative to its input, so fix the partition count to prevent AQE coalescing.
    left, right = (
        side.repartition(n_partitions, *on).groupBy(*on) for side in (df, models)
    )
    return left.cogroup(right).applyInArrow(apply_if_nonempty, schema.toNullable())
