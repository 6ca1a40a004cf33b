"""A many-to-one join that handles data skew by salting hot keys."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from pixloom.runtime import estimated_bytes, parallelism, temp_column_name

_SALT_BUCKETS_PER_TASK = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on the join key; ``how`` is ``left`` or ``inner``.

    A lookup table within the session's broadcast threshold is broadcast. If both sides exceed it, the join keys
    of ``df`` are counted, and each hot key is spread by a hash of ``salt_by`` over a number of salts proportional
    to its row count. Only the lookup rows for hot keys are replicated.

    If ``df`` is expensive to compute, pass ``keys``: a cheaper DataFrame with the same join keys and a similar
    distribution, such as the upstream scan. It is counted instead of ``df``.

    Every join strategy returns the same columns, regardless of the input column names.
    """
    spark, on = df.sparkSession, list(on)
    broadcast_threshold = spark._jconf.autoBroadcastJoinThreshold()
    if estimated_bytes(lookup_df) <= broadcast_threshold:
        return df.join(broadcast(lookup_df), on, how)
    if estimated_bytes(df) <= broadcast_threshold:
        return df.join(lookup_df, on, how)

    keys = (df if keys is None else keys).select(*on)
    n_buckets = _SALT_BUCKETS_PER_TASK * parallelism(spark)
    salt_col, n_salts_col = (
        temp_column_name(prefix, df, lookup_df) for prefix in ("_salt", "_salts")
    )
    key_counts = keys.groupBy(*on).agg(count("*").alias(n_salts_col))
    total_rows = key_counts.agg(F.sum(n_salts_col)).scalar()
    salts_per_key = key_counts.withColumn(
        n_salts_col, ceil(col(n_salts_col) / total_rows * n_buckets)
    )
    # Fewer than `n_buckets` keys can each hold more than 1 / n_buckets of the rows, which bounds this broadcast.
    hot_keys = broadcast(salts_per_key.filter(col(n_salts_col) > 1))

    n_salts = coalesce(n_salts_col, lit(1))
    # Rows with a null join key never match, so they can take any salt. Hashing the partition ID spreads out
    # exact duplicate rows and, unlike a random number, is deterministic across task retries.
    has_null_key = functools.reduce(operator.or_, map(isnull, on))
    salt = pmod(
        xxhash64(*salt_by, spark_partition_id()),
        when(has_null_key, n_buckets).otherwise(n_salts),
    )
    left = df.join(hot_keys, on, "left").withColumn(salt_col, salt)
    right = lookup_df.join(hot_keys, on, "left").withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return (
        left.drop(n_salts_col)
        .join(right.drop(n_salts_col), [*on, salt_col], how)
        .drop(salt_col)
    )
