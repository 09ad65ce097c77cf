"""Spark session setup and helpers for caching and materializing intermediate results."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Store(Protocol):
    """A callable that writes rows, partitioned by any `partition_by` columns, and reads them back."""

    def __call__(self, rows: DataFrame, *partition_by: str) -> DataFrame: ...


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for the library's jobs. Master and resources are left to `spark-submit`."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Optimize skewed joins even if a downstream aggregation then needs an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # An inventory micro-batch has more stages than the default codegen cache can hold.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Spark renders the whole plan for its listeners after every stage.
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file://{_get_local_folder().name}"


@functools.cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="stockflow-", ignore_cleanup_errors=True)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs without an explicit target."""
    return f"{get_shared_folder(spark)}/stockflow/{prefix}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any file system that Spark can read."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under a folder recursively."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getFileCount()


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def rename(spark: SparkSession, folder: str, destination: str) -> None:
    """Rename a folder to `destination`, which must not already exist."""
    (fs, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, folder
    ), _resolve_hadoop_path(spark, destination)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot rename {folder} to {destination}")


def _write_and_read_back(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for join planning. The files are not cleaned up: use `scratch` for
    temporary data that no result depends on.
    """
    return _write_and_read_back(rows, new_temp_path(rows.sparkSession, "intermediate"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a temporary folder, deleted on exit."""
    folder = new_temp_path(spark, "scratch")
    try:
        yield lambda rows, *partition_by: _write_and_read_back(
            rows, f"{folder}/{uuid.uuid4().hex}", *partition_by
        )
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist them on exit. Lost partitions are recomputed."""
    # Let AQE coalesce the partitions of a small result, as it would without caching.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with default_settings(rows.sparkSession, coalesce_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently. A failure is raised only after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
