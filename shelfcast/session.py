"""SparkSession defaults and utilities for configuration, intermediate storage and concurrent jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SMALL_SPLIT_BYTES = 16 * 2**20
_LIBRARY_ARCHIVE = "shelfcast-library.zip"
_ship_library_lock = threading.Lock()
_settings_override_lock = threading.RLock()
_intermediate_tables: ContextVar[list[str]] = ContextVar("intermediate_tables")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One store can account for a large share of all rows, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid a sort when AQE finds that every build-side partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # CSV parsing is CPU-bound, so smaller splits than the default keep more cores busy.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "2m",
    "spark.sql.debug.maxToStringFields": "200",
    "spark.driver.maxResultSize": "2g",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `settings`.

    Master, memory and shuffle partitions depend on the cluster and are left to `spark-submit`.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def apply_defaults(spark: SparkSession) -> dict[str, str]:
    """Apply the library's defaults to an existing session and return those that were applied.

    Settings that are already set or can't be modified at runtime are skipped.
    """
    applied = {
        key: value
        for key, value in SESSION_DEFAULTS.items()
        if spark.conf.isModifiable(key) and spark.conf.get(key, None) is None
    }
    for key, value in applied.items():
        spark.conf.set(key, value)
    return applied


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting.

    A lock is held until the context exits, so waiting on another thread that also overrides a setting would deadlock.
    """
    with _settings_override_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap input and shuffle partition sizes, for tasks that buffer most of a partition to count or sort.

    Spark sizes partitions by compressed bytes, and a row can be 20 times larger in memory.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for key in _SPLIT_SETTINGS:
            stack.enter_context(
                setting(
                    spark,
                    key,
                    str(min(parse_bytes(spark.conf.get(key)), _SMALL_SPLIT_BYTES)),
                )
            )
        yield


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so that Python tasks can import it where it isn't installed."""
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        zip_path = Path(SparkFiles.getRootDirectory(), "outgoing", _LIBRARY_ARCHIVE)
        zip_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(zip_path, "w") as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(zip_path))


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, with `purpose` as its name prefix."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a `scratch_folder` path and delete it on exit."""
    temp_dir = scratch_folder(spark, purpose)
    try:
        yield temp_dir
    finally:
        _remove_scratch(spark, [temp_dir])


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query built and run in this context as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stored(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    Prefer this to `materialize` for large results, as Parquet provides column pruning and size statistics for joins.
    Shuffle files are cleaned up immediately, and the table is deleted when the application exits.
    """
    spark = rows.sparkSession
    table_dir = scratch_folder(spark, "table")
    with releasing_shuffles(spark):
        rows.write.parquet(table_dir, compression=compression)
    file_system, path = _resolve_hadoop_path(spark, table_dir)
    file_system.deleteOnExit(path)
    _intermediate_tables.get([]).append(table_dir)
    return spark.read.schema(rows.schema).parquet(table_dir)


def stored_result(
    build_df: Callable[[], DataFrame], compression: str | None = None
) -> DataFrame:
    """Return `stored(build_df())` and delete the intermediate tables that `build_df` stored on this thread.

    This bounds a long job's disk usage by its largest step. Only the returned DataFrame remains valid afterwards.
    """
    table_dirs: list[str] = []
    token = _intermediate_tables.set(table_dirs)
    try:
        rows = build_df()
    finally:
        _intermediate_tables.reset(token)
    result = stored(rows, compression)
    _remove_scratch(rows.sparkSession, table_dirs)
    return result


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables that this thread writes with `stored` in this context, and delete them on exit."""
    table_dirs: list[str] = []
    token = _intermediate_tables.set(table_dirs)
    try:
        yield
    finally:
        _intermediate_tables.reset(token)
        _remove_scratch(spark, table_dirs)


def _remove_scratch(spark: SparkSession, scratch_dirs: Iterable[str]) -> None:
    """Recursively delete directories that this module allocated with `scratch_folder`."""
    for scratch_dir in scratch_dirs:
        file_system, path = _resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, on any file system that Spark can read."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def empty_files(spark: SparkSession, directory: str) -> list[tuple[str, str, int]]:
    """Return the path, name and modification time in milliseconds of each non-hidden zero-byte file in `directory`."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    empty_statuses = [
        status
        for status in file_system.listStatus(path)
        if not status.getLen() and status.isFile()
    ]
    files = [
        (s.getPath().toString(), s.getPath().getName(), s.getModificationTime())
        for s in empty_statuses
    ]
    return [file for file in files if not file[1].startswith(("_", "."))]


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition `rows` to the default parallelism, unless it already has at least that many partitions.

    Intended for stored or checkpointed DataFrames, ahead of expensive per-row work.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse in this context and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job(item)` for all items in a thread pool and return the results in input order.

    All jobs finish before the first failure, if any, is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_together(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables with `run_concurrently` and return their results."""
    return run_concurrently(spark, lambda job: job(), jobs)
