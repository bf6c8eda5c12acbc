"""Check that partitioned writes preserve all rows and use bounded memory as the input grows."""

import threading
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from meterline import session
from meterline.plans import loading
from meterline.session import (
    OPEN_FILES_SETTING,
    WRITE_SPLIT_SETTING,
    run_concurrently,
    configured,
)
from meterline.sources.stored_table import StoredTable, read_stored
from tests.samples import NOON, trip, write_tables
from tests.support import (
    MANY_OPEN_FILES_CONF,
    assert_matches_sql,
    assert_same_rows,
    recorded_writing_tasks,
)

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def make_trips_across_months(count, num_months):
    """Build valid trips spread round-robin over ``num_months`` pickup months and delivery days."""
    timestamps = [NOON + timedelta(days=31 * (i % num_months)) for i in range(count)]
    return [
        trip(trip_id, tpep_pickup_datetime=timestamp, received_at=timestamp)
        for trip_id, timestamp in enumerate(timestamps)
    ]


def make_round_robin_df(spark):
    return spark.range(0, 30, numPartitions=1).withColumn("part", col("id") % 3)


@pytest.mark.parametrize(
    ("job", "deliveries"),
    [(loading.combine_trip_layouts, 3), (loading.load_feed_by_day, 1)],
)
def test_load_jobs_write_without_buffering(spark, tmp_path, job, deliveries):
    tables = dict.fromkeys(
        ("raw_trips", "trip_feed", "later_trips"), make_trips_across_months(120, 12)
    )
    source = write_tables(tmp_path / "source", **tables)
    with configured(spark, MANY_OPEN_FILES_CONF), recorded_writing_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        result_df = job(spark, source, f"{tmp_path}/output")
    assert [task.memory for task in tasks if task.rows == 120] == [0] * deliveries
    assert_matches_sql(result_df, job, source)


def test_rows_per_task_are_bounded_with_many_month_partitions(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", raw_trips=make_trips_across_months(2000, 40)
    )
    raw_path = tmp_path / "source/raw_trips.parquet"
    pq.write_table(pq.read_table(raw_path), raw_path, row_group_size=100)
    small_split_conf = {
        WRITE_SPLIT_SETTING: str(raw_path.stat().st_size // 10),
        MAX_PARTITION_BYTES_SETTING: "1g",
    }
    job = loading.combine_trip_layouts
    with configured(spark, small_split_conf), recorded_writing_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        summary_df = job(spark, source, f"{tmp_path}/output")
    assert sum(task.rows for task in tasks) == 2000
    assert max(task.rows for task in tasks) <= 500
    assert_matches_sql(summary_df, job, source)


@pytest.mark.parametrize(
    ("configured_split", "used"), [("1g", 32 * 2**20), ("1m", 2**20)]
)
def test_write_split_size_never_exceeds_max_partition_bytes(
    spark, configured_split, used
):
    with configured(spark, {MAX_PARTITION_BYTES_SETTING: configured_split}):
        assert session.get_write_split_bytes(spark) == used


@pytest.mark.parametrize(
    ("heap_mb", "files"), [(32, 0), (128, 2), (1024, 16), (8192, 16)]
)
def test_max_open_files_is_limited_by_heap_size(spark, monkeypatch, heap_mb, files):
    monkeypatch.setattr(session, "task_heap_mb", lambda _: heap_mb)
    assert session.get_max_open_files(spark) == files


@pytest.mark.parametrize("files", ["0", "1", "2", "3"])
def test_writes_all_rows_regardless_of_open_file_limit(spark, tmp_path, files):
    with configured(spark, {OPEN_FILES_SETTING: files}):
        StoredTable(spark, str(tmp_path), ["part"]).replace(make_round_robin_df(spark))
    assert_same_rows(read_stored(spark, str(tmp_path)), make_round_robin_df(spark))


@pytest.mark.parametrize(("files", "sorts"), [("0", True), ("2", True), ("3", False)])
def test_task_sorts_only_when_partitions_exceed_open_file_limit(
    spark, tmp_path, files, sorts
):
    conf = {OPEN_FILES_SETTING: files}
    with configured(spark, conf), recorded_writing_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        StoredTable(spark, f"{tmp_path}/table", ["part"]).replace(
            make_round_robin_df(spark)
        )
    assert [(task.rows, task.memory > 0) for task in tasks] == [(30, sorts)]


def test_failed_write_restores_session_conf(spark, tmp_path):
    failing_df = make_round_robin_df(spark).withColumn("inverse", 1 / col("id"))
    with configured(spark, {MAX_PARTITION_BYTES_SETTING: "1g"}):
        original_conf = spark.conf.getAll
        with pytest.raises((PySparkException, Py4JJavaError)):
            StoredTable(spark, str(tmp_path), ["part"]).replace(failing_df)
        assert spark.conf.getAll == original_conf


def test_write_keeps_its_conf_after_concurrent_write_finishes(
    spark, tmp_path, monkeypatch
):
    df = make_round_robin_df(spark)
    original_conf = spark.conf.getAll
    original_parquet = DataFrameWriter.parquet
    first_started, second_started, first_finished = (
        threading.Event() for _ in range(3)
    )

    def write_with_overlap(writer, path):
        is_first = path.startswith(f"{tmp_path}/first")
        (first_started if is_first else second_started).set()
        assert (second_started if is_first else first_finished).wait(60)
        original_parquet(writer, path)

    def write_first():
        StoredTable(spark, f"{tmp_path}/first", ["part"]).replace(df)
        first_finished.set()

    def write_second():
        assert first_started.wait(60)
        StoredTable(spark, f"{tmp_path}/second", ["part"]).replace(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_overlap)
    with configured(spark, MANY_OPEN_FILES_CONF), recorded_writing_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        run_concurrently(spark, write_first, write_second)
    assert tasks == [(30, 0), (30, 0)]
    assert spark.conf.getAll == original_conf
    assert_same_rows(read_stored(spark, f"{tmp_path}/second"), df)
