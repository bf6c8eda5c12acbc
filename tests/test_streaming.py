"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterline.errors import InputError
from meterline.sources.stored_table import StoredTable
from meterline.sources.streams import Pace
from meterline.streaming import demand, models, quotes, trips
from meterline.streaming.demand_sql import UNTIMELY_TRIPS
from tests import samples
from tests.samples import NOON, trip
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    recorded_plans,
    count_parquet_rows,
    run_sql,
    find_table_scans,
    stopped_at_commit_of,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

FEED_JOBS = [
    trips.stream_clean_trips,
    trips.stream_latest_trips,
    demand.stream_hourly_demand,
    demand.stream_zone_windows,
    demand.stream_fare_center,
    models.stream_score_trips,
    models.stream_model_monitor,
    models.stream_model_refresh,
]


class StreamingSourceDir:
    """A source directory that receives trip feed and fare quote files one at a time."""

    def __init__(self, source_dir: Path) -> None:
        self.source = str(source_dir)
        self.output = f"{source_dir}/out"
        self.tables = samples.make_edge_case_tables()
        self._folder = source_dir
        self._clock = int(time.time()) - 1000
        self.replace("raw_trips", self.tables["raw_trips"])
        self.replace("zones", self.tables["zones"])
        for name in ("trip_feed", "fare_quotes"):
            (source_dir / f"{name}.parquet").mkdir()

    def replace(self, name: str, rows: list[dict]) -> None:
        table = pa.Table.from_pylist(rows, samples.SCHEMAS[name])
        pq.write_table(table, self._folder / f"{name}.parquet")

    def deliver(self, name: str, *batches: list[dict], days_old: int = 0) -> None:
        for rows in batches:
            self._clock += 1
            staging_path = self._folder / f"{self._clock}.parquet"
            pq.write_table(
                pa.Table.from_pylist(rows, samples.SCHEMAS[name]), staging_path
            )
            os.utime(staging_path, (self._clock, self._clock - days_old * 86_400))
            staging_path.rename(self._folder / f"{name}.parquet" / staging_path.name)

    def run(self, spark, job):
        return job(spark, self.source, self.output, ONE_FILE_PER_BATCH)

    def forget_last_batch(self) -> None:
        """Delete each checkpoint's last commit to simulate a crash between write and commit."""
        for commits_dir in Path(self.output).glob("*_checkpoint/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()


def split_into_three_batches(
    rows: list[dict], timestamp_col: str | None = None
) -> list[list[dict]]:
    """Split rows into three batches, round-robin by default.

    If ``timestamp_col`` is given, sort by it and split so that duplicates span batch boundaries.
    """
    if timestamp_col is None:
        return [rows[start::3] for start in range(3)]
    rows = sorted(rows, key=lambda row: row[timestamp_col])
    duplicate_indices = [i for i in range(1, len(rows)) if rows[i] is rows[i - 1]]
    first_split, second_split = (
        duplicate_indices[len(duplicate_indices) * part // 3] for part in (1, 2)
    )
    return [rows[:first_split], rows[first_split:second_split], rows[second_split:]]


@pytest.fixture
def inbox(tmp_path):
    return StreamingSourceDir(tmp_path)


@pytest.mark.parametrize(
    ("job", "stamp"),
    [*((job, None) for job in FEED_JOBS), (demand.stream_zone_windows, "received_at")],
)
def test_results_are_unaffected_by_batching_restart_and_replay(
    spark, inbox, job, stamp
):
    first, *rest = split_into_three_batches(inbox.tables["trip_feed"], stamp)
    inbox.deliver("trip_feed", first)
    assert_matches_sql(inbox.run(spark, job), job, inbox.source)

    inbox.forget_last_batch()
    inbox.deliver("trip_feed", *rest)
    assert_matches_sql(inbox.run(spark, job), job, inbox.source)


@pytest.mark.parametrize("job", [*FEED_JOBS, quotes.stream_quote_errors])
def test_file_with_old_modification_time_is_ingested(spark, inbox, job):
    for start, days_old in enumerate([0, 30]):
        for name in ("trip_feed", "fare_quotes"):
            inbox.deliver(name, inbox.tables[name][start::2], days_old=days_old)
        actual_df = inbox.run(spark, job)
    assert_matches_sql(actual_df, job, inbox.source)


@pytest.mark.parametrize("stored", [100, 1000])
def test_upsert_cost_is_independent_of_table_size(spark, inbox, stored):
    inbox.deliver("trip_feed", [trip(i) for i in range(stored)])
    inbox.run(spark, trips.stream_latest_trips)
    inbox.deliver("trip_feed", [trip(1, received_at=NOON + timedelta(days=1))])
    with recorded_plans() as plans:
        inbox.run(spark, trips.stream_latest_trips)
    assert count_parquet_rows(Path(inbox.output, "current_trips")) == stored + 1
    assert not find_table_scans("out", plans)


@pytest.mark.parametrize(
    ("job", "history"),
    [
        (demand.stream_zone_windows, "timely_trips"),
        (quotes.stream_quote_errors, "quotes_and_trips"),
    ],
)
def test_batch_pushes_down_range_filters_to_history_scans(spark, inbox, job, history):
    for i in (1, 2):
        quote = {"quote_id": i, "trip_id": i, "quoted_at": NOON, "quoted_fare": 7.0}
        inbox.deliver("trip_feed", [trip(i)])
        inbox.deliver("fare_quotes", [quote])
        with recorded_plans() as plans:
            inbox.run(spark, job)
    scans = find_table_scans(history, plans)
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(trip_id,2)" in scan
        assert re.search(r"GreaterThanOrEqual\(\w*minute,", scan)


@pytest.mark.parametrize("ahead", ["fare_quotes", "trip_feed"])
def test_quote_join_is_independent_of_stream_arrival_order(spark, inbox, ahead):
    job = quotes.stream_quote_errors
    batches = {
        "fare_quotes": split_into_three_batches(
            inbox.tables["fare_quotes"], "quoted_at"
        ),
        "trip_feed": split_into_three_batches(inbox.tables["trip_feed"], "received_at"),
    }
    inbox.deliver(ahead, *batches.pop(ahead))
    [(lagging_stream, (first, *rest))] = batches.items()
    inbox.deliver(lagging_stream, first)
    assert_matches_sql(inbox.run(spark, job), job, inbox.source)

    inbox.forget_last_batch()
    inbox.deliver(lagging_stream, *rest)
    assert_matches_sql(inbox.run(spark, job), job, inbox.source)


@pytest.mark.parametrize(
    ("job", "second_table"),
    [
        (quotes.stream_quote_errors, "quotes_and_trips"),
        (demand.stream_zone_windows, "zone_windows"),
        (trips.stream_latest_trips, "trip_versions"),
    ],
)
def test_batch_recovers_from_failure_between_table_commits(
    spark, inbox, job, second_table
):
    feed_batches, quote_batches = (
        split_into_three_batches(inbox.tables[name])
        for name in ("trip_feed", "fare_quotes")
    )
    inbox.deliver("trip_feed", feed_batches[0])
    inbox.deliver("fare_quotes", quote_batches[0])
    inbox.run(spark, job)

    inbox.deliver("trip_feed", *feed_batches[1:])
    inbox.deliver("fare_quotes", *quote_batches[1:])
    with stopped_at_commit_of(second_table):
        inbox.run(spark, job)
    assert_matches_sql(inbox.run(spark, job), job, inbox.source)


def test_future_and_late_trips_are_quarantined_without_dropping_on_time_rows(
    spark, inbox
):
    def make_batch(trip_id, pickup):
        return [trip(trip_id, received_at=NOON, tpep_pickup_datetime=pickup)]

    day_old = NOON - timedelta(hours=24)
    far_future = NOON.replace(year=2041)
    too_old = day_old - timedelta(microseconds=1)
    pickups = [far_future, NOON, NOON, day_old, too_old]
    inbox.deliver(
        "trip_feed",
        *(make_batch(*id_and_pickup) for id_and_pickup in enumerate(pickups)),
    )

    windows_df = inbox.run(spark, demand.stream_zone_windows)
    assert sorted(windows_df.collect()) == [(day_old, 1, 1, 8.0), (NOON, 1, 2, 8.0)]
    inbox.deliver("trip_feed", make_batch(0, far_future) * 2)
    inbox.run(spark, demand.stream_zone_windows)
    quarantined_df = (
        StoredTable(spark, f"{inbox.output}/untimely_trips")
        .read()
        .drop("received_date")
    )
    assert sorted(column(quarantined_df, "trip_id")) == [0, 4]
    assert_same_rows(quarantined_df, run_sql(UNTIMELY_TRIPS, inbox.source))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (models.stream_score_trips, "prediction"),
        (trips.stream_clean_trips, "tip_amount"),
    ],
)
def test_restart_reuses_parameters_fitted_on_history(spark, inbox, job, name):
    inbox.deliver("trip_feed", [trip(1)])
    inbox.run(spark, job)
    inbox.replace("raw_trips", samples.make_priced_trips([(1.0, 50.0), (2.0, 90.0)]))
    inbox.deliver("trip_feed", [trip(2)])
    first, second = column(inbox.run(spark, job), name)
    assert first == second


@pytest.mark.parametrize("job", [*FEED_JOBS, quotes.stream_quote_errors])
def test_result_is_empty_before_the_first_file(spark, inbox, job):
    initial_conf = spark.conf.getAll
    assert inbox.run(spark, job).collect() == []
    assert spark.conf.getAll == initial_conf
    assert not spark.streams.active


def test_processing_time_trigger_publishes_each_file_until_stopped(spark, inbox):
    def count_published_trips() -> int:
        table = StoredTable(spark, f"{inbox.output}/feed_hourly_demand")
        return sum(column(table.read(), "trip_count")) if table.exists else 0

    job = demand.stream_hourly_demand
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, inbox.source, inbox.output, Pace(every="1 second")
        )
        try:
            for count in (1, 2):
                inbox.deliver("trip_feed", [trip(count)])
                while count_published_trips() < count:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().collect() == [(12, 2, 8.0)]


def test_missing_feed_error_includes_path(spark, tmp_path):
    with pytest.raises(InputError, match="trip_feed.parquet does not exist"):
        demand.stream_hourly_demand(spark, str(tmp_path))


def test_feed_missing_fare_column_is_rejected(spark, small, tmp_path):
    feed = pq.read_table(f"{small}/trip_feed.parquet").drop_columns("fare_amount")
    pq.write_table(feed, tmp_path / "trip_feed.parquet")
    with pytest.raises(InputError, match="lacks required columns: fare_amount"):
        demand.stream_hourly_demand(spark, str(tmp_path))
