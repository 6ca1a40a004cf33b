"""Spark session setup and runtime utilities."""

from __future__ import annotations

import io
import pickle
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixloom.storage import atomic_file, is_local, make_scratch_path

MAX_MODEL_BYTES = 1 << 30

_TASKS_PER_CORE = 4
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # At the default of 4,096 rows, a batch of decoded images would exceed the 2 GB column vector limit.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Epochs and micro-batches rerun the same plans. These two settings let them hit the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_shipped_to: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works in any other classic session."""
    builder = SparkSession.builder.appName("pixloom").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not explicitly set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def parallelism(spark: SparkSession) -> int:
    """Return the target task count per stage: the number of shuffle partitions, but at least one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based only on file sizes. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition a compute-heavy scan into several even partitions per core, unless it already has that many.

    Spark packs small files into about one split per core, so one extra split is a straggler that idles the other cores.
    """
    n_tasks = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_tasks) if df.rdd.getNumPartitions() < n_tasks else df


def temp_column_name(prefix: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while prefix.lower() in existing_names:
        prefix += "_"
    return prefix


def for_each_row(df: DataFrame, func: Callable[[dict], None]) -> None:
    """Call ``func`` on each row, like ``foreach``, but transfer rows through Arrow instead of pickling each one."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                func(row)
        yield from ()

    ship_library(df.sparkSession)
    df.mapInArrow(process_batches, "nothing INT").write.format("noop").mode(
        "append"
    ).save()


def run_on_executor(spark: SparkSession, func: Callable[[], None]) -> None:
    """Run a bounded unit of work on an executor, so that its I/O stays on the cluster."""
    for_each_row(spark.range(1, numPartitions=1), lambda _: func())


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow, so reading it does not need a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Check a model's serialized size and broadcast it. The model may be, or contain, an arbitrary function."""
    if isinstance(model, Broadcast):
        return model
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(payload)} bytes is too large to copy to every executor"
        )
    ship_library(spark)
    return spark.sparkContext.broadcast(_PickledPayload(payload))


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on Python workers, once per application."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive that --py-files already distributes.
        if app_id not in _shipped_to and package_dir.is_dir():
            sources = {
                path.relative_to(package_dir.parent).as_posix(): path.read_bytes()
                for path in package_dir.rglob("*.py")
            }
            spark.sparkContext.addPyFile(
                write_archive(spark, "pixloom-tasks.zip", sources)
            )
            _shipped_to.add(app_id)


def write_archive(spark: SparkSession, name: str, members: Mapping[str, bytes]) -> str:
    """Write a zip or jar archive where executors can fetch it, and return its URI."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member, content in members.items():
            archive.writestr(member, content)
    archive_dir = (
        f"file:{SparkFiles.getRootDirectory()}/code"
        if is_local(spark)
        else make_scratch_path(spark, "code")
    )
    uri = f"{archive_dir}/{name}"
    with atomic_file(uri) as stream:
        stream.write(buffer.getvalue())
    return uri


class _PickledPayload:
    """Wrapper that unpickles to the object in its payload, which standard pickle may be unable to serialize."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return pickle.loads, (self.payload,)
