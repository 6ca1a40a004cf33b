"""Helpers for passing rows to Python tasks in size-bounded batches while avoiding column name collisions."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from pixloom.llm.arrays import TextBuffer, run_start_mask
from pixloom.runtime import set_if_unset, ship_library
from pixloom.storage import list_names, resolve_uri, make_scratch_path

BATCH_BYTES = 1 << 22


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size unless one is already configured."""
    ship_library(spark)
    set_if_unset(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})


def split_by_text_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split rows into balanced slices of up to roughly ``max_bytes`` of text. A single text is never split."""
    offsets = TextBuffer.of(texts).offsets
    total_bytes = int(offsets[-1]) + 1
    batch_ids = offsets[:-1] * max(round(total_bytes / max_bytes), 1) // total_bytes
    return itertools.starmap(
        slice,
        itertools.pairwise([*np.flatnonzero(run_start_mask(batch_ids)), len(texts)]),
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF, marked nondeterministic so Spark does not re-evaluate it for each reference."""
    prepare_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        return func(values).cast(arrow_type)

    return arrow_udf(apply, return_type).asNondeterministic()


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Like ``make_arrow_udf``, but pass whole texts to ``func`` in batches of about ``max_bytes``."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in split_by_text_size(texts, max_bytes)
            ]
        )

    return make_arrow_udf(spark, apply_in_batches, return_type)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the rows of ``batches`` as dictionaries."""
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into similarly sized tables, splitting only at key boundaries."""
    buffered = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        if last_group_start or (buffered and buffered[-1][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def unique_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    return "_" * (max(map(len, rows.columns)) + 1)


def pack_row(payload_col: str) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions, replacing ``payload_col`` with a placeholder."""
    return struct("*").withField(payload_col, lit(False)).alias("row")


def packed_row_schema(rows: DataFrame, extra_ddl: str) -> StructType:
    """Return a nullable schema with the ``pack_row`` struct of ``rows`` followed by the columns in ``extra_ddl``."""
    return StructType([rows.schema["row"], *StructType.fromDDL(extra_ddl)]).toNullable()


def unpack_row(rows: DataFrame) -> DataFrame:
    """Flatten the ``pack_row`` struct. Other columns are appended, or overwrite fields of the same name."""
    row = col("row")
    for name in rows.drop("row").columns:
        row = row.withField(name, col(name))
    return rows.select(row.alias("row")).select("row.*")


class QuerySet:
    """Query rows that each task streams from shared storage in batches, so they need not fit in memory."""

    def __init__(self, rows: DataFrame, block_rows: int):
        scratch_dir = make_scratch_path(rows.sparkSession, "queries")
        rows.hint("rebalance").write.parquet(scratch_dir)
        self._files = [
            f"{scratch_dir}/{name}"
            for name in list_names(scratch_dir)
            if name.endswith(".parquet")
        ]
        self._block_rows = block_rows

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        for uri in self._files:
            file_system, path = resolve_uri(uri)
            with pq.ParquetFile(path, filesystem=file_system) as file:
                yield from file.iter_batches(self._block_rows, use_threads=False)
