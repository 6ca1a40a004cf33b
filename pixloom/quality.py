"""Data quality handling: report invalid rows, quarantine them, or fail in strict mode."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json

from pixloom.storage import write_table

log = logging.getLogger(__name__)


class DataQualityError(ValueError):
    """Raised when the data violates a constraint that the job depends on."""


def report(invalid_df: DataFrame, reason: str, strict: bool = False) -> int:
    """Return the number of invalid rows. If there are any, log a warning with one example, or raise in strict mode."""
    count, example = invalid_df.agg(F.count("*"), F.min(to_json(struct("*")))).first()
    if count:
        message = f"{reason}: {count}, for example {example}"
        if strict:
            raise DataQualityError(message)
        log.warning(message)
    return count


def quarantine(
    invalid_df: DataFrame, reason: str, quarantine_dir: str | None, strict: bool = False
) -> int:
    """Append invalid rows to the Parquet table at ``quarantine_dir``, if given, and report them."""
    if quarantine_dir is not None:
        invalid_df = write_table(
            invalid_df,
            f"{quarantine_dir}/found_at={datetime.now(UTC):%Y%m%dT%H%M%S%fZ}",
        )
    return report(invalid_df, reason, strict)
