"""SparkSession setup, and the limits that operators read from the session config."""

import contextlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SLICE_ROWS_SETTING = "spark.meterline.sliceRows"
BROADCAST_ROWS_SETTING = "spark.meterline.broadcastRows"
MERGED_TASKS_SETTING = "spark.meterline.mergedTasks"
KEEP_SUPERSEDED_SETTING = "spark.meterline.keepSupersededSeconds"
WRITE_SPLIT_SETTING = "spark.meterline.writeSplitBytes"
OPEN_FILES_SETTING = "spark.meterline.openFiles"

# An open Parquet file has buffers that cannot be spilled, and most of the heap is needed elsewhere.
_HEAP_MB_PER_OPEN_FILE = 64
_MOST_OPEN_FILES = 16


def session_builder(
    app_name: str = "meterline", web_ui: bool = False
) -> SparkSession.Builder:
    """Return a session builder with the CLI's settings. Jobs also run in any other session."""
    return (
        SparkSession.builder.appName(app_name).config("spark.ui.enabled", web_ui)
        # Recording the Python call site of every column expression slows plan building fourfold.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextlib.contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to use cores that would otherwise be idle.

    Waits for all steps to finish, then raises the first exception in step order, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of frequency table rows that one task may sort."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, "500000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcasting a narrow lookup table instead of shuffling a join."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "1000000"))


def get_max_merge_tasks(spark: SparkSession) -> int:
    """Return the maximum number of tasks whose sketches or top-k lists one reducer may merge."""
    default = max(8192, 4 * spark.sparkContext.defaultParallelism)
    return int(spark.conf.get(MERGED_TASKS_SETTING, str(default)))


def get_superseded_retention_seconds(spark: SparkSession) -> float:
    """Return how long a job rewriting a table retains superseded data for in-flight readers."""
    return float(spark.conf.get(KEEP_SUPERSEDED_SETTING, "3600"))


def get_write_split_bytes(spark: SparkSession) -> int:
    """Return the input split size, in bytes, for each task of a partitioned write."""
    limit = int(spark.conf.get(WRITE_SPLIT_SETTING, str(32 * 2**20)))
    return min(limit, spark._jconf.filesMaxPartitionBytes())


def get_max_open_files(spark: SparkSession) -> int:
    """Return how many files a partitioned write task can keep open before it must sort its rows."""
    default = min(_MOST_OPEN_FILES, int(task_heap_mb(spark) / _HEAP_MB_PER_OPEN_FILE))
    return int(spark.conf.get(OPEN_FILES_SETTING, str(default)))


def task_heap_mb(spark: SparkSession) -> float:
    """Return the executor heap size per core, in MB."""
    context = spark._jsc.sc()
    if context.isLocal():
        return (
            spark._jvm.Runtime.getRuntime().maxMemory()
            / 2**20
            / context.defaultParallelism()
        )
    num_executors = max(1, context.getExecutorMemoryStatus().size() - 1)
    executor_cores = (
        spark.conf.get("spark.executor.cores", None)
        or context.defaultParallelism() / num_executors
    )
    return context.executorMemory() / float(executor_cores)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
