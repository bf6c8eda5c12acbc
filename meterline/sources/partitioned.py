"""Partitioned Parquet writes with bounded memory usage.

By default, each task sorts all its rows by partition before writing, and rows are many times larger
in memory than in Parquet. This module enables concurrent output writers instead, so a task keeps
one file open per partition and streams rows to it. A task only sorts its remaining rows if it
exceeds the open-file limit. Small input splits bound both that sort and the writers' buffers.
"""

import contextlib
import threading
from collections import Counter
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from meterline.session import configured, get_max_open_files, get_write_split_bytes

_lock = threading.Lock()
_running_writes: Counter[JavaObject] = Counter()
_applied_settings: dict[JavaObject, contextlib.ExitStack] = {}


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` as partitioned Parquet to ``path``, which must not exist yet."""
    with _apply_write_settings(df.sparkSession):
        df.write.partitionBy(*partition_by).parquet(path)


def _get_sort_threshold(spark: SparkSession) -> int:
    """Return the open-file count at which a task falls back to sorting, or zero to always sort.

    Spark sorts as soon as it reaches this count, even if no other partition follows, so the
    threshold must be one more than the per-task open-file limit.
    """
    max_open_files = get_max_open_files(spark)
    return max_open_files + 1 if max_open_files else 0


@contextlib.contextmanager
def _apply_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the write settings until the session's last concurrent write finishes.

    Spark reads them at both planning and execution time, and the values must match.
    """
    java_session = spark._jsparkSession
    with _lock:
        if java_session not in _running_writes:
            settings = {
                "spark.sql.maxConcurrentOutputFileWriters": str(
                    _get_sort_threshold(spark)
                ),
                "spark.sql.files.maxPartitionBytes": str(get_write_split_bytes(spark)),
            }
            _applied_settings[java_session] = contextlib.ExitStack()
            _applied_settings[java_session].enter_context(configured(spark, settings))
        _running_writes[java_session] += 1
    try:
        yield
    finally:
        with _lock:
            _running_writes[java_session] -= 1
            if not _running_writes[java_session]:
                del _running_writes[java_session]
                _applied_settings.pop(java_session).close()
