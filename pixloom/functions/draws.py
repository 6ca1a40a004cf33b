"""Deterministic pseudo-random column expressions.

Each value is a hash of a namespace, a seed and the row key. Unlike ``rand()``, it does not depend on row order
or partitioning, so results are reproducible across task retries, job restarts and cluster sizes.
Values from different namespaces are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, struct, xxhash64

RANDOM_KEY_BITS = 63


def random_bits(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{namespace}:{seed}"), *key_cols)


def uniform(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_bits(namespace, seed, *key_cols), 11) * 2.0**-53


def random_sort_key(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a ``(draw, tie)`` struct that sorts distinct keys into a uniformly random order.

    ``draw`` has ``RANDOM_KEY_BITS`` bits and can collide across billions of rows, so ``tie`` acts as a tiebreaker.
    """
    random_key = shiftrightunsigned(
        random_bits(namespace, seed, *key_cols), 64 - RANDOM_KEY_BITS
    )
    return struct(
        random_key.alias("draw"),
        random_bits(f"{namespace}/tie", seed, *key_cols).alias("tie"),
    )
