"""Tests for the individual cleaning rules."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, least, lit, when

from meterline.errors import InputError
from meterline.models.fare_line import StandardRateSet
from meterline.operators.cleaning import (
    clean,
    get_default_rate_code,
    filter_standard_rate_trips,
)
from meterline.operators.imputation import FillValues
from meterline.plans import cleaning, demand, inspection
from meterline.session import OPEN_FILES_SETTING, configured
from meterline.sources.stored_table import StoredTable
from meterline.sources.tables import read_trips
from tests.samples import NAN, NOON, create_table_df, trip
from tests.support import (
    MANY_OPEN_FILES_CONF,
    assert_matches_sql,
    assert_same_rows,
    column,
    recorded_writing_tasks,
)


def cleaned_column(spark, name, values):
    return column(
        clean(create_table_df(spark, [trip(**{name: value}) for value in values])), name
    )


def test_fill_values_include_rejected_rows(spark):
    trips = [
        trip(fare_amount=-1, tip_amount=10),
        trip(tip_amount=2),
        trip(tip_amount=None),
    ]
    assert column(clean(create_table_df(spark, trips)), "tip_amount") == [2, 6]


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    codes = [2, 2, 1, 1, None, None, None]
    assert cleaned_column(spark, "ratecodeid", codes) == [2, 2, 1, 1, 1, 1, 1]


def test_column_without_values_stays_null(spark):
    assert cleaned_column(spark, "tip_amount", [None, NAN]) == [None, None]


def test_passenger_count_is_imputed_before_truncation(spark):
    counts = [1.2, 1.5, 1.9, 2.5, 2.5, -0.5, NAN, 3e9, 3e9, 3e9]
    assert cleaned_column(spark, "passenger_count", counts) == [
        1,
        1,
        1,
        2,
        2,
        0,
        2,
        2,
        2,
        2,
    ]


@pytest.mark.parametrize(
    ("pickup", "dropoff", "minutes"),
    [
        (NOON + timedelta(seconds=0.9), NOON + timedelta(seconds=1.1), 1 / 60),
        (NOON, NOON - timedelta(seconds=90), -1.5),
        (datetime(2022, 3, 13, 1, 50), datetime(2022, 3, 13, 3, 10), 80),
        (datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1970, 1, 1, 0, 0, 59), 1),
    ],
    ids=["fractions cut first", "backwards", "across a clock change", "across 1970"],
)
def test_duration_uses_wall_clock_time(spark, pickup, dropoff, minutes):
    trips_df = create_table_df(
        spark, [trip(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff)]
    )
    assert column(clean(trips_df), "duration_minutes") == [minutes]


def test_duration_uses_elapsed_time_for_timezone_aware_timestamps(spark):
    timestamps = {
        "tpep_pickup_datetime": lit("2022-03-13 01:50:00").cast("timestamp"),
        "tpep_dropoff_datetime": lit("2022-03-13 03:10:00").cast("timestamp"),
    }
    [row] = clean(create_table_df(spark, [trip()]).withColumns(timestamps)).collect()
    assert (row.duration_minutes, row.pickup_hour, row.pickup_day_of_week) == (20, 1, 1)


def test_unknown_columns_keep_their_names_and_types(spark):
    has_value = col("trip_id") < 4
    extra_columns = {
        "bags.checked": when(has_value, least(col("trip_id") + 1, lit(3))).cast(
            "smallint"
        ),
        "Booking Fee": when(has_value, col("trip_id")).cast("decimal(5,2)"),
        "weight": when(has_value, lit("heavy")),
    }
    trips_df = create_table_df(spark, [trip(i) for i in range(1, 5)]).withColumns(
        extra_columns
    )
    cleaned_df = clean(trips_df)
    assert set(trips_df.dtypes[-3:]) <= set(cleaned_df.dtypes)
    assert [cleaned_df.collect()[-1][name] for name in extra_columns] == [
        2,
        Decimal("2.00"),
        None,
    ]


def test_column_names_are_case_insensitive(spark):
    renames = {
        "vendorid": "VendorID",
        "ratecodeid": "RatecodeID",
        "pulocationid": "PULocationID",
    }
    trips_df = create_table_df(
        spark, [trip(ratecodeid=code) for code in (1, 1, 5, None)]
    )
    cleaned_df = clean(trips_df.withColumnsRenamed(renames))
    assert "VendorID" not in cleaned_df.columns
    assert column(cleaned_df, "RatecodeID") == [1, 1, 5, 1]


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(InputError, match="pulocationid, fare_amount"):
        clean(create_table_df(spark, [trip()]).drop("fare_amount", "pulocationid"))


@pytest.mark.parametrize(
    ("codes", "standard"), [([1, 1, 2, None], 3), ([1, 2, 2, None], 1), ([None], 0)]
)
def test_missing_rate_codes_default_to_mode(spark, codes, standard):
    trips_df = create_table_df(spark, [trip(ratecodeid=code) for code in codes])
    assert (
        filter_standard_rate_trips(trips_df, get_default_rate_code(trips_df)).count()
        == standard
    )
    single_scan_set = StandardRateSet.of(trips_df)
    assert single_scan_set.rows.count() == standard
    assert sum(column(single_scan_set.tally.entries, "weight")) == standard


def test_rate_code_mode_includes_rejected_trips(spark):
    rejected = [
        trip(ratecodeid=2, fare_amount=0),
        trip(ratecodeid=2, pulocationid=None),
    ]
    standard = StandardRateSet.of(
        create_table_df(spark, [trip(1), trip(2, ratecodeid=None), *rejected])
    )
    assert (standard.default_rate, column(standard.rows, "trip_id")) == (2, [1])


def test_cleaning_with_stored_fill_values_matches_recomputed_values(
    spark, awkward, tmp_path
):
    cleaning.fill_values(spark, awkward, str(tmp_path))
    stored = FillValues.load(spark, f"{tmp_path}/fill_values")
    assert_matches_sql(
        clean(read_trips(spark, awkward), stored), cleaning.clean_trips, awkward
    )


def test_cleaned_table_serves_as_a_source_and_previews_are_stored(
    spark, small, tmp_path
):
    inspection.inspect_trips(spark, small, str(tmp_path))
    cleaning.clean_trips(spark, small, str(tmp_path))
    hourly_df = demand.hourly_demand(spark, f"{tmp_path}/cleaned_trips")
    assert_matches_sql(hourly_df, demand.hourly_demand, small)
    assert column(hourly_df, "pickup_hour") == list(range(24))
    previews = {
        "raw": inspection.preview_trips,
        "cleaned": cleaning.preview_cleaned_trips,
    }
    for name, job in previews.items():
        assert_matches_sql(
            StoredTable(spark, f"{tmp_path}/{name}_preview").read(), job, small
        )


def test_union_of_quarantined_and_accepted_trips_equals_input(spark, awkward, tmp_path):
    cleaning.quarantine_rejected_trips(spark, awkward, str(tmp_path))
    screened_table = StoredTable(spark, f"{tmp_path}/screened_trips")
    assert screened_table.read({"accepted"}).where("reason IS NOT NULL").isEmpty()
    combined_df = screened_table.read({"accepted", "quarantined"}).drop(
        "reason", "outcome"
    )
    assert_same_rows(combined_df, read_trips(spark, awkward))


def test_quarantine_writes_trips_without_buffering(spark, awkward, tmp_path):
    with configured(spark, MANY_OPEN_FILES_CONF), recorded_writing_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        rejected_df = cleaning.quarantine_rejected_trips(
            spark, awkward, f"{tmp_path}/output"
        )
    assert sum(task.rows for task in tasks) == read_trips(spark, awkward).count()
    assert {task.memory for task in tasks} == {0}
    assert_matches_sql(rejected_df, cleaning.quarantine_rejected_trips, awkward)


def test_quarantine_avoids_sorting_with_two_open_files(spark, awkward, tmp_path):
    two_files_conf = {OPEN_FILES_SETTING: "2"}
    with configured(spark, two_files_conf), recorded_writing_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        rejected_df = cleaning.quarantine_rejected_trips(
            spark, awkward, f"{tmp_path}/output"
        )
    assert sum(task.rows for task in tasks) == read_trips(spark, awkward).count()
    assert {task.memory for task in tasks} == {0}
    assert_matches_sql(rejected_df, cleaning.quarantine_rejected_trips, awkward)
