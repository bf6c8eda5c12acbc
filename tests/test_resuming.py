"""Tests that incremental, repeated and interrupted runs produce the same stored results."""

import os
import random
import re
from datetime import timedelta

import pytest

from meterline.errors import InputError, OutputError
from meterline.operators.amendments import AmendableTrips, DemandSummary
from meterline.operators.billing import BilledTrips
from meterline.operators.deliveries import CombinedTrips
from meterline.plans import full_analysis, loading
from meterline.plans.auditing_sql import BILLED_TRIPS
from meterline.plans.shared_sql import IS_VALID
from meterline.session import configured
from meterline.sources import csv_export
from meterline.sources.stored_table import StoredTable
from tests import samples
from tests.samples import NOON, create_table_df, trip
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    column,
    jobs_with_sql,
    get_physical_plan,
    recorded_plans,
    count_parquet_rows,
    run_sql,
    find_table_scans,
    stopped_at_commit_of,
)


def make_amendment(amendment_id, trip_id, is_void=False, **overrides):
    metadata = {"amendment_id": amendment_id, "amended_at": NOON, "is_void": is_void}
    return trip(trip_id, **metadata | overrides)


def test_daily_load_resumes_after_interruptions(spark, awkward, tmp_path):
    output = f"{tmp_path}/out"
    feed = samples.make_edge_case_tables()["trip_feed"]
    odd_day_rows = [record for record in feed if record["received_at"].day % 2]
    loading.load_feed_by_day(
        spark, samples.write_tables(tmp_path, trip_feed=odd_day_rows), output
    )
    initial_files = set(
        StoredTable(spark, f"{output}/loaded_trips").read().inputFiles()
    )

    for table in ("loaded_trips", "load_ledger"):
        with stopped_at_commit_of(table):
            loading.load_feed_by_day(spark, awkward, output)
    for _ in range(2):
        ledger_df = loading.load_feed_by_day(spark, awkward, output)
        assert_matches_sql(ledger_df, loading.load_feed_by_day, awkward)

    stored_df = (
        StoredTable(spark, f"{output}/loaded_trips").read().drop("received_date")
    )
    assert_same_rows(
        stored_df, run_sql(f"SELECT * FROM trip_feed WHERE {IS_VALID}", awkward)
    )
    assert initial_files < set(stored_df.inputFiles())


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.merge_amendments, "amended_trips/amendments/versions"),
        (loading.refresh_demand_after_amendments, "demand_by_date/amendments/versions"),
        (loading.refresh_demand_after_amendments, "demand_by_date"),
    ],
)
def test_amendment_jobs_resume_after_interruption(spark, awkward, tmp_path, job, table):
    output = f"{tmp_path}/out"
    tables = samples.make_edge_case_tables()
    del tables["trip_amendments"][90:]
    partial_source = samples.write_tables(tmp_path, **tables)
    assert_matches_sql(job(spark, partial_source, output), job, partial_source)
    before_df = StoredTable(spark, f"{output}/{table}").read()

    with stopped_at_commit_of(table):
        job(spark, awkward, output)
    assert_same_rows(StoredTable(spark, f"{output}/{table}").read(), before_df)
    for _ in range(2):
        assert_matches_sql(job(spark, awkward, output), job, awkward)


def test_amendments_can_be_merged_in_any_order(spark, awkward, tmp_path):
    tables = samples.make_edge_case_tables()
    amendments = tables["trip_amendments"]
    random.Random(2).shuffle(amendments)
    trips = AmendableTrips(spark, str(tmp_path))
    trips.create(create_table_df(spark, tables["raw_trips"]))
    for start in range(3):
        trips.merge(create_table_df(spark, amendments[start::3], "trip_amendments"))
    assert_matches_sql(trips.read(), loading.merge_amendments, awkward)


def test_incremental_load_reads_full_records_only_from_new_files(spark, tmp_path):
    def append_feed_day(day):
        records = [trip(day, received_at=NOON + timedelta(days=day))]
        create_table_df(spark, records, "trip_feed").write.mode("append").parquet(
            str(feed_path)
        )

    feed_path = tmp_path / "trip_feed.parquet"
    append_feed_day(0)
    for file in feed_path.iterdir():
        os.utime(file, (1000, 1000))
    loading.load_feed_by_day(spark, str(tmp_path), f"{tmp_path}/out")
    append_feed_day(1)
    with recorded_plans() as plans:
        ledger_df = loading.load_feed_by_day(spark, str(tmp_path), f"{tmp_path}/out")

    assert column(ledger_df, "rows_loaded") == [1, 1]
    discovery_scan, *load_scans = find_table_scans("trip_feed", plans)
    assert discovery_scan.endswith("struct<received_at:timestamp_ntz>")
    assert load_scans and all(
        "GreaterThanOrEqual(received_at,2022-03-02" in scan for scan in load_scans
    )
    assert sum("file_modification_time" in plan for plan in plans) == 1 + len(
        load_scans
    )


@pytest.mark.parametrize("stored", [100, 1000])
def test_merge_writes_only_new_latest_versions(spark, tmp_path, stored):
    trips = AmendableTrips(spark, str(tmp_path))
    trips.create(create_table_df(spark, [trip(i) for i in range(stored)]))
    amendments = [make_amendment(i, i, fare_amount=9.0) for i in range(0, stored, 2)]
    trips.merge(create_table_df(spark, amendments, "trip_amendments"))
    initial_row_count = count_parquet_rows(tmp_path)
    for _ in range(2):
        trips.merge(
            create_table_df(
                spark, [*amendments, make_amendment(-1, 1, True)], "trip_amendments"
            )
        )
        assert count_parquet_rows(tmp_path) == initial_row_count + 1
    assert trips.read().count() == stored - 1


def test_original_trips_are_shuffled_at_most_once(spark, awkward, tmp_path):
    with configured(spark, LARGE_DATA_CONF), recorded_plans() as plans:
        read_plan = get_physical_plan(
            loading.merge_amendments(spark, awkward, str(tmp_path))
        )
    assert not find_table_scans("originals", plans)
    assert not [plan for plan in plans if "raw_trips" in plan and "Exchange" in plan]
    exchanges = re.findall(r"\) Exchange\nInput.*", read_plan)
    assert (
        sum("fare_amount" in node and "is_void" not in node for node in exchanges) == 1
    )


def test_refresh_applies_batches_and_skips_no_op_amendments(spark, tmp_path):
    tomorrow = NOON + timedelta(days=1)
    trips_df = create_table_df(
        spark, [trip(1), trip(2), trip(3), trip(4, tpep_pickup_datetime=tomorrow)]
    )
    summary = DemandSummary(spark, str(tmp_path))
    summary.create(trips_df)
    [unchanged_file] = summary.table.read({str(tomorrow.date())}).inputFiles()
    superseded = make_amendment(1, 1, tpep_pickup_datetime=tomorrow)
    batches = [
        [superseded, make_amendment(2, 1, is_void=True)],
        [make_amendment(3, 2, is_void=True)],
    ]
    for batch in batches:
        summary.refresh(trips_df, create_table_df(spark, batch, "trip_amendments"))
    assert sorted(summary.read().collect())[0] == (NOON.date(), 12, 1, 8.0, -2)
    assert unchanged_file in summary.read().inputFiles()

    written_paths = set(tmp_path.rglob("*"))
    for batch in (*batches, [superseded]):
        DemandSummary(spark, str(tmp_path)).refresh(
            trips_df, create_table_df(spark, batch, "trip_amendments")
        )
    assert set(tmp_path.rglob("*")) == written_paths


def test_interrupted_refresh_is_completed_before_next_amendment(spark, tmp_path):
    def refresh(amendment_id):
        amendment = make_amendment(
            amendment_id, 1, tpep_pickup_datetime=NOON.replace(day=amendment_id)
        )
        DemandSummary(spark, path).refresh(
            trips_df, create_table_df(spark, [amendment], "trip_amendments")
        )

    path = f"{tmp_path}/summary"
    trips_df = create_table_df(spark, [trip(1)])
    DemandSummary(spark, path).create(trips_df)
    with stopped_at_commit_of("summary"):
        refresh(2)
    refresh(3)
    actual = sorted(DemandSummary(spark, path).read().collect())
    assert [(row.pickup_date.day, row.trip_count) for row in actual] == [(1, 0), (3, 1)]


def test_refresh_pushes_down_range_filters_to_trip_scans(spark, tmp_path):
    source = samples.write_tables(tmp_path, raw_trips=[trip(1), trip(2)])
    trips_df = spark.read.parquet(f"{source}/raw_trips.parquet")
    summary = DemandSummary(spark, f"{tmp_path}/summary")
    summary.create(trips_df)
    with recorded_plans() as plans:
        summary.refresh(
            trips_df,
            create_table_df(
                spark, [make_amendment(1, 2, is_void=True)], "trip_amendments"
            ),
        )
    lookup_scan, recompute_scan = find_table_scans("raw_trips", plans)
    assert (
        "GreaterThanOrEqual(trip_id,2)" in lookup_scan
        and "fare_amount" not in lookup_scan
    )
    assert "LessThan(tpep_pickup_datetime,2022-03-02" in recompute_scan


def test_refresh_rewrites_only_affected_date_partitions(spark, tmp_path):
    days = [NOON + timedelta(days=offset) for offset in range(3)]
    trips_df = create_table_df(spark, [trip(1), trip(2, tpep_pickup_datetime=days[1])])
    summary = DemandSummary(spark, str(tmp_path))
    summary.create(trips_df)
    initial_files = set(summary.read().inputFiles())
    amendment = make_amendment(1, 2, tpep_pickup_datetime=days[2], fare_amount=9.0)
    summary.refresh(trips_df, create_table_df(spark, [amendment], "trip_amendments"))

    assert sorted(summary.read().collect()) == [
        (days[0].date(), 12, 1, 8.0, 0),
        (days[1].date(), 12, 0, None, -1),
        (days[2].date(), 12, 1, 9.0, 1),
    ]
    [unchanged_file] = initial_files & set(summary.read().inputFiles())
    assert str(days[0].date()) in unchanged_file


def test_voiding_extreme_fare_keeps_average_exact(spark, tmp_path):
    trips_df = create_table_df(
        spark, [trip(1, fare_amount=7.3), trip(2, fare_amount=1e18)]
    )
    summary = DemandSummary(spark, str(tmp_path))
    summary.create(trips_df)
    summary.refresh(
        trips_df,
        create_table_df(spark, [make_amendment(1, 2, is_void=True)], "trip_amendments"),
    )
    assert summary.read().collect() == [(NOON.date(), 12, 1, 7.3, -1)]


def test_billing_is_idempotent_and_preserves_billed_records(spark, lopsided, tmp_path):
    for _ in range(2):
        billing = BilledTrips(spark, str(tmp_path))
        billing.resolve(spark.read.parquet(f"{lopsided}/raw_trips.parquet"))
    assert_same_rows(billing.billed(), run_sql(BILLED_TRIPS, lopsided))


def test_reloading_source_overwrites_only_its_rows(spark, tmp_path):
    combined = CombinedTrips(spark, str(tmp_path))
    misdated_trip = trip(2, tpep_pickup_datetime=NOON.replace(year=2003))
    combined.load(
        {
            "old": create_table_df(spark, [trip(1), misdated_trip]),
            "new": create_table_df(spark, [trip(3)]),
        }
    )
    unchanged_files = set(combined.table.read({"new"}).inputFiles())
    combined.load({"old": create_table_df(spark, [trip(4)])})
    assert sorted(column(combined.read(), "trip_id")) == [3, 4]
    assert unchanged_files < set(combined.read().inputFiles())


def test_separate_source_loads_widen_schema_losslessly(spark, tmp_path):
    combined = CombinedTrips(spark, str(tmp_path))
    later_df = create_table_df(
        spark, [trip(1, ratecodeid=2**53 + 1, bag_count=2)], "later_trips"
    )
    combined.load({"later": later_df})
    for sources in (
        {"raw": create_table_df(spark, [trip(2, ratecodeid=1.5)])},
        {"later": later_df},
    ):
        combined.load(sources)
        actual_df = combined.read().select(
            "trip_id", "ratecodeid", "ratecodeid_exact", "bag_count"
        )
        assert sorted(actual_df.collect()) == [
            (1, 2.0**53, 2**53 + 1, 2),
            (2, 1.5, None, None),
        ]


def test_load_rejects_string_and_numeric_type_conflict(spark, tmp_path):
    trips_df = create_table_df(spark, [trip()])
    sources = {
        "a": trips_df,
        "b": trips_df.withColumn("extra", trips_df.extra.cast("string")),
    }
    with pytest.raises(InputError, match="extra"):
        CombinedTrips(spark, str(tmp_path)).load(sources)


def test_full_analysis_skips_completed_stages_and_reruns_incomplete_ones(
    spark, small, tmp_path
):
    job = full_analysis.full_analysis_run
    output = str(tmp_path)
    for stage in ("hourly_demand", "train_fare_model"):
        if not StoredTable(spark, f"{output}/{stage}").exists:
            with stopped_at_commit_of(stage):
                job(spark, small, output)
    cleaned_df = StoredTable(spark, f"{output}/clean_trips").read()

    stages_df = job(spark, small, output)
    assert_matches_sql(stages_df, job, small)
    assert len(list(tmp_path.glob("clean_trips/commit-*"))) == 1
    exported_df = csv_export.read_csv(
        spark, f"{output}/cleaned_trips_csv", cleaned_df.schema
    )
    assert_same_rows(exported_df, cleaned_df)
    for stage_job in jobs_with_sql():
        if stage_job.__name__ in column(stages_df, "stage"):
            stored_df = StoredTable(spark, f"{output}/{stage_job.__name__}").read()
            assert_matches_sql(stored_df, stage_job, small)
    [model] = StoredTable(spark, f"{output}/train_fare_model").read().collect()
    assert (
        spark.read.csv(f"{output}/predictions_csv", header=True).count()
        == model.test_rows
    )

    written_paths = set(tmp_path.rglob("*"))
    assert_matches_sql(job(spark, small, output), job, small)
    assert set(tmp_path.rglob("*")) == written_paths


def test_full_analysis_does_not_resume_with_different_input(
    spark, small, awkward, tmp_path
):
    with stopped_at_commit_of("clean_trips"):
        full_analysis.full_analysis_run(spark, small, str(tmp_path))
    assert not (tmp_path / "fare_histogram").exists()
    with pytest.raises(OutputError, match="holds the analysis of"):
        full_analysis.full_analysis_run(spark, awkward, str(tmp_path))
