"""Helpers for comparing results with DuckDB and inspecting query plans."""

import contextlib
import importlib
import importlib.util
import json
import math
import re
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from meterline.catalog import Job, jobs
from meterline.session import (
    BROADCAST_ROWS_SETTING,
    OPEN_FILES_SETTING,
    SLICE_ROWS_SETTING,
    configured,
)
from meterline.sources.files import Journal

# Low thresholds force small test inputs through the code paths meant for large datasets.
LARGE_DATA_CONF = {
    SLICE_ROWS_SETTING: "10",
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Use the open file limit of a task with 1 GB of heap, however many cores share the test heap.
MANY_OPEN_FILES_CONF = {OPEN_FILES_SETTING: "16"}

TableLike = DataFrame | pa.Table


def run_jobs_concurrently(
    spark: SparkSession, sources: dict[Job, str], conf: dict[str, str] | None = None
) -> dict[Job, Future[pa.Table]]:
    """Run each job on its source in a thread pool, with one SparkSession per thread."""
    thread_local = threading.local()

    def init_session() -> None:
        thread_local.session = spark.newSession()

    def run_job(job: Job) -> pa.Table:
        with configured(thread_local.session, conf or {}):
            return job(thread_local.session, sources[job]).toArrow()

    with ThreadPoolExecutor(6, initializer=init_session) as pool:
        return {job: pool.submit(run_job, job) for job in sources}


def load_reference_sql(job: Job) -> str | None:
    """Return the reference SQL for ``job`` from its sibling ``_sql`` module, or None."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def jobs_with_sql() -> list[Job]:
    """Return the jobs that have reference SQL."""
    return [job for job in jobs().values() if load_reference_sql(job)]


def run_sql(sql: str, source: str) -> pa.Table:
    """Run DuckDB SQL over the tables of ``source``."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = [
                str(file) for file in (path, *path.glob("*.parquet")) if file.is_file()
            ]
            if files and path.stem in sql:
                connection.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet({files})"
                )
        return connection.sql(sql).to_arrow_table()


def query_arrays(sql: str, source: str) -> list[np.ndarray]:
    """Run a SQL query and return its columns as NumPy arrays."""
    return [column.to_numpy() for column in run_sql(sql, source).columns]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0,) if value is None else (1, value)

    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: TableLike, expected: TableLike) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table), strict=True
    ):
        assert all(map(_same, row, expected_row)), f"{row} != {expected_row}"


def assert_matches_sql(actual: TableLike, job: Job, source: str) -> None:
    """Assert that ``actual`` matches the result of the job's reference SQL on ``source``."""
    assert_same_rows(actual, run_sql(load_reference_sql(job), source))


def column(df: DataFrame, name: str) -> list:
    """Collect one column as a list, preserving row order."""
    return df.toArrow()[name].to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextlib.contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every collect, count or write action in the block."""
    plans: list[str] = []

    def patch_action(
        target_cls: type, action: str, get_df: Callable[..., DataFrame]
    ) -> None:
        original = getattr(target_cls, action)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        patch.setattr(target_cls, action, wrapper)

    with pytest.MonkeyPatch.context() as patch:
        for action in ("collect", "toArrow"):
            patch_action(ClassicDataFrame, action, lambda df: df)
        patch_action(ClassicDataFrame, "count", lambda df: df.groupBy().count())
        for action in ("parquet", "csv"):
            patch_action(DataFrameWriter, action, lambda writer: writer._df)
        yield plans


class WritingTask(NamedTuple):
    """A task's output row count and peak execution memory (sorts, joins, aggregations) in bytes."""

    rows: int
    memory: int


@contextlib.contextmanager
def recorded_writing_tasks(
    spark: SparkSession, folder: Path
) -> Iterator[list[WritingTask]]:
    """Capture the block's write task metrics, read on exit from an event log in ``folder``."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    write_tasks: list[WritingTask] = []
    try:
        yield write_tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "log").read_text().splitlines():
        metrics = json.loads(line).get("Task Metrics")
        if metrics and (row_count := metrics["Output Metrics"]["Records Written"]):
            write_tasks.append(
                WritingTask(row_count, metrics["Peak On Heap Execution Memory"])
            )


def find_table_scans(table: str, plans: list[str]) -> list[str]:
    """Return the filters and read schema of each scan in ``plans`` whose path matches ``table``."""
    return re.findall(
        rf"Location: .*/{table}.*\n((?:.+\n)*?ReadSchema: .*)", "\n".join(plans)
    )


def count_parquet_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under ``folder``, including superseded files."""
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


@contextlib.contextmanager
def stopped_at_commit_of(table: str) -> Iterator[None]:
    """Fail the job in the block after the table's files are written but before the commit."""
    original_append = Journal.append

    def fail_or_append(journal: Journal, entry: dict) -> None:
        if journal.folder.removesuffix("/_journal").endswith(f"/{table}"):
            raise RuntimeError("stopped by the test")
        original_append(journal, entry)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Journal, "append", fail_or_append)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
