"""Cutover for splitting the input to stored tables into a backfill and an incremental load."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

CUTOVER = "2025-03-15"


def is_before_cutover(timestamp_col: str, cutover: str) -> Column:
    """Return whether the timestamp is non-null and before the cutover. The result is never null."""
    return (col(timestamp_col) < lit(cutover).cast("timestamp_ntz")) & col(
        timestamp_col
    ).isNotNull()
