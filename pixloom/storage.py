"""Utilities for shared storage paths and for the scratch space that holds intermediate tables."""

from __future__ import annotations

import functools
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

_URI_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3"}
_scratch_roots: dict[tuple[str, str], str] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that tasks resolve it to the same location as Spark."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_uri(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for ``uri``. A path without a scheme is treated as locally mounted."""
    match = _URI_PATTERN.fullmatch(uri)
    scheme, authority, path = match.groups("") if match else ("file", "", uri)
    file_system, base_path = _get_filesystem(
        _ARROW_SCHEMES.get(scheme, scheme), authority
    )
    return file_system, base_path.rstrip("/") + path


def is_mounted(uri: str) -> bool:
    """Return whether ``uri`` is on a mounted file system, such as a local disk or a network share."""
    match = _URI_PATTERN.fullmatch(uri)
    return not match or match[1] == "file"


def read_bytes(uri: str) -> bytes:
    """Read the entire file at ``uri``."""
    file_system, path = resolve_uri(uri)
    with file_system.open_input_file(path) as stream:
        return stream.read()


def list_names(directory: str) -> list[str]:
    """Return the sorted names of a small directory's direct children, or an empty list if it does not exist."""
    file_system, path = resolve_uri(directory)
    entries = file_system.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True)
    )
    return sorted(entry.base_name for entry in entries)


@contextmanager
def atomic_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` only once the write succeeds."""
    file_system, path = resolve_uri(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that is cleaned up when the application exits."""
    shared_dir = _get_shared_dir(spark)
    cache_key = spark.sparkContext.applicationId, shared_dir
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = _make_scratch_root(spark, shared_dir)
    return f"{_scratch_roots[cache_key]}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(
    rows: DataFrame, path: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back. Fails if the path exists."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, name: str = "rows", partition_by: str | list[str] | None = None
) -> DataFrame:
    """Materialize ``rows`` to a scratch table, which truncates the lineage and survives executor loss."""
    return write_table(rows, make_scratch_path(rows.sparkSession, name), partition_by)


@contextmanager
def temporary_path(spark: SparkSession, within: str | None = None) -> Iterator[str]:
    """Yield a unique scratch path, or a hidden path under ``within`` if given, and delete it on exit."""
    uri = (
        f"{within}/.drafts-{uuid.uuid4().hex}"
        if within
        else make_scratch_path(spark, "temporary")
    )
    try:
        yield uri
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, uri)
        file_system.delete(hadoop_path, True)


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but for long-running jobs: read the table back with ``spark`` and delete it on exit."""
    with temporary_path(spark) as uri:
        rows.write.parquet(uri)
        yield spark.read.schema(rows.schema).parquet(uri)


def _get_shared_dir(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return shared_dir or f"file:{tempfile.gettempdir()}"


def _make_scratch_root(spark: SparkSession, shared_dir: str) -> str:
    """Create this application's scratch directory under ``shared_dir``. Only that subdirectory is deleted on exit."""
    root = qualify_path(spark, f"{shared_dir}/pixloom-{uuid.uuid4().hex}")
    file_system, hadoop_path = resolve_hadoop_path(spark, root)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return root


@functools.cache
def _get_filesystem(scheme: str, authority: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}/")
