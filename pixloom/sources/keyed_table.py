"""Upserts and deletes on a plain partitioned Parquet table, using Spark's dynamic partition overwrite.

Each batch is merged with the existing rows of the affected buckets. The result is staged in scratch space before it
overwrites those buckets. Cost therefore scales with the affected buckets, the table retains no old row versions, and
a failed write leaves it unchanged, unless the application crashes while Spark is swapping the partition directories.
Concurrent writers are not supported. A write fails rather than overwrite a bucket that contains unexpected files.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from pixloom.operators.joins import lookup_join
from pixloom.runtime import parallelism, create_small_dataframe, temp_column_name
from pixloom.storage import list_names, qualify_path, temporary_table

_PARTITION_DIR_PATTERN = re.compile(r"bucket_of_(\d+)=(\d+)")
_TABLE_FILE_PATTERN = re.compile(r"\.?(part-.*\.parquet|_SUCCESS)(\.crc)?")


class KeyedTable:
    """A Parquet table with one row per ``key``. The key columns must not be null.

    Rows are hash-partitioned on the ``bucket_by`` key columns (the full key by default), so that a large group of
    keys is distributed evenly. A new table has ``n_buckets`` buckets, by default one per shuffle partition. Aim for
    a few hundred megabytes per bucket. The bucket count is encoded in the partition column name, as in
    ``bucket_of_64=17``, so an existing table keeps its count. Any Parquet reader can read the table. As with any
    plain Parquet table, a DataFrame returned by ``read`` is only valid until the next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        n_buckets: int | None = None,
        bucket_by: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.key = list(key)
        self.bucket_by = list(bucket_by or key)
        if not set(self.bucket_by) <= set(self.key) or (
            n_buckets is not None and n_buckets < 1
        ):
            raise ValueError(
                "bucket_by must be part of the key, and n_buckets positive"
            )
        self._new_buckets = n_buckets or parallelism(spark)

    @property
    def n_buckets(self) -> int:
        return next(
            (int(partition[1]) for partition in self._partitions()), self._new_buckets
        )

    def is_new(self) -> bool:
        """Return whether the table has no partitions yet."""
        return not self._partitions()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those that join to ``matching``, which must include the ``bucket_by`` columns."""
        if matching is None:
            return self._scan()
        existing_df = self._scan(self._touched_by(matching))
        return lookup_join(
            existing_df, matching.distinct(), matching.columns, self.key, "inner"
        ).select(*self.schema.names)

    def upsert(self, df: DataFrame, delete_when: Column | bool = False) -> None:
        """Upsert ``df``, which must have unique keys. Where ``delete_when`` is true, delete the key instead."""
        typed_cols = [col(field.name).cast(field.dataType) for field in self.schema]
        deleted_col = temp_column_name("_deleted", df)
        changes_df = df.select(
            *typed_cols, lit(delete_when).eqNullSafe(True).alias(deleted_col)
        )
        with temporary_table(self.spark, changes_df) as staged_df:
            if affected_buckets := self._touched_by(staged_df):
                unchanged_df = self._scan(affected_buckets).join(
                    staged_df.select(self.key), self.key, "left_anti"
                )
                merged_df = unchanged_df.unionByName(
                    staged_df.filter(~col(deleted_col)).drop(deleted_col)
                )
                self._replace(affected_buckets, merged_df.select(*self.schema.names))

    def upsert_newest(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Keep the row with the greatest ``order_by`` value for each key, across ``df`` and the existing rows.

        The operation is idempotent, and batches may arrive in any order.
        """
        version = struct(*order_by)
        existing_version_col = temp_column_name("_stored", df)
        latest_df = df.groupBy(self.key).agg(
            max_by(struct(*self.schema.names), version).alias("row")
        )
        existing_df = self._scan(() if self.is_new() else self._touched_by(df)).select(
            *self.key, version.alias(existing_version_col)
        )
        joined_df = latest_df.select("row.*").join(existing_df, self.key, "left")
        self.upsert(
            joined_df.filter(
                col(existing_version_col).isNull()
                | (version > col(existing_version_col))
            )
        )

    def _partitions(self) -> list[re.Match]:
        return list(
            filter(None, map(_PARTITION_DIR_PATTERN.fullmatch, list_names(self.path)))
        )

    def _bucket(self) -> Column:
        typed_cols = (
            col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        )
        return pmod(xxhash64(*typed_cols), lit(self.n_buckets))

    def _touched_by(self, df: DataFrame) -> set[int]:
        return {bucket for (bucket,) in df.select(self._bucket()).distinct().collect()}

    def _folders(self, buckets: Collection[int] | None) -> list[str]:
        return [
            f"{self.path}/{partition[0]}"
            for partition in self._partitions()
            if buckets is None or int(partition[2]) in buckets
        ]

    def _scan(self, buckets: Collection[int] | None = None) -> DataFrame:
        """List and read only the partition directories of ``buckets``, or all of them by default."""
        partition_dirs = self._folders(buckets)
        if not partition_dirs:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*partition_dirs)

    def _replace(self, buckets: set[int], df: DataFrame) -> None:
        partition_col = f"bucket_of_{self.n_buckets}"
        for partition_dir in self._folders(buckets):
            if unexpected_files := [
                name
                for name in list_names(partition_dir)
                if not _TABLE_FILE_PATTERN.fullmatch(name)
            ]:
                raise FileExistsError(
                    f"{partition_dir} holds {unexpected_files}, which replacing the bucket would remove"
                )
        with temporary_table(self.spark, df) as staged_df:
            bucketed_df = staged_df.withColumn(partition_col, self._bucket()).hint(
                "rebalance", partition_col
            )
            writer = bucketed_df.sortWithinPartitions(
                partition_col, *self.key
            ).write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, mode="overwrite", partitionBy=partition_col)
            # Dynamic partition overwrite skips buckets with no remaining rows, so clear them explicitly.
            emptied_buckets = buckets.intersection(
                int(partition[2]) for partition in self._partitions()
            ) - self._touched_by(staged_df)
            for bucket in emptied_buckets:
                staged_df.limit(0).write.parquet(
                    f"{self.path}/{partition_col}={bucket}", mode="overwrite"
                )
