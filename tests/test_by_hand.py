"""Check ties, boundaries and fallbacks against hand-computed results on small synthetic inputs."""

import math
from datetime import date, datetime, timedelta

import pytest

from meterline.operators.billing import BilledTrips
from meterline.plans import (
    auditing,
    cleaning,
    demand,
    distributions,
    evaluation,
    richer_models,
)
from tests import samples
from tests.samples import NAN, NOON, make_priced_trips, trip

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on given tables and sorts rows by the first two columns."""

    def run_job(job, **tables):
        rows = job(spark, samples.write_tables(tmp_path, **tables)).collect()
        return sorted(map(tuple, rows), key=lambda row: row[:2])

    return run_job


def close(*rows):
    def approx_if_float(value):
        return pytest.approx(value, abs=1e-6) if isinstance(value, float) else value

    return [tuple(map(approx_if_float, row)) for row in rows]


def make_linear_fare_trips(count, base=3.0, **overrides):
    """Build trips alternating between 1 and 2 miles, priced at ``base`` plus $2 per mile."""
    distances = [1.0 + i % 2 for i in range(count)]
    return [
        trip(trip_distance=miles, fare_amount=base + 2 * miles, **overrides)
        for miles in distances
    ]


def test_backtest_requires_100_prior_trips_and_starts_weeks_on_monday(run):
    monday = datetime(2022, 3, 7)
    trips = [
        *make_linear_fare_trips(99, tpep_pickup_datetime=monday - ONE_MICROSECOND),
        *make_linear_fare_trips(1, tpep_pickup_datetime=monday),
        *make_linear_fare_trips(
            2, base=6.0, tpep_pickup_datetime=monday + timedelta(days=7)
        ),
    ]
    expected = (date(2022, 3, 14), 100, 2, 2.0, 3.0, 3.0, 1 - 9.0)
    assert run(evaluation.weekly_backtest, raw_trips=trips) == close(expected)


def test_prediction_interval_uses_5th_and_95th_percentile_residuals(run):
    residuals = [-1.0, *[-0.25] * 9, *[0.25] * 9, 1.0]
    history = make_priced_trips(
        [(miles, 3 + 2 * miles + r) for miles in (1.0, 2.0) for r in residuals]
    )
    feed = make_priced_trips(
        [(1.0, 5 + r) for r in (-1.01, -1.0, 0.25, 0.26, 0.0, 90.0)]
    )
    assert run(
        evaluation.prediction_interval_coverage, raw_trips=history, trip_feed=feed
    ) == close((1, 20, -1.0, 0.25, 5, 3 / 5), (2, 20, -1.0, 0.25, 0, None))


def test_zone_imputation_breaks_ties_by_min_includes_invalid_rows_and_falls_back_to_global(
    run,
):
    missing_values = {"ratecodeid": None, "passenger_count": NAN}
    trips = [
        trip(1, ratecodeid=5, passenger_count=2.5, congestion_surcharge=1.0),
        trip(
            2,
            ratecodeid=2,
            passenger_count=4,
            congestion_surcharge=2.0,
            fare_amount=0.0,
        ),
        trip(3, **missing_values),
        *[
            trip(
                4,
                pulocationid=2,
                ratecodeid=6,
                congestion_surcharge=4.5,
                trip_distance=0.0,
            )
        ]
        * 2,
        trip(5, pulocationid=3, **missing_values),
    ]
    assert run(cleaning.impute_by_zone, raw_trips=trips) == [
        (1, 1, 5.0, 2.5, 1.0, None),
        (3, 1, 2.0, 2.5, 1.5, None),
        (5, 3, 6.0, 1.0, 3.0, None),
    ]


def test_distribution_shift_compares_cdfs_after_ties_and_is_null_for_empty_dataset(run):
    baseline = make_priced_trips([(1.0, fare) for fare in (4.0, 6.0, 8.0, 14.0)])
    feed = make_priced_trips([(1.0, fare) for fare in (6.0, 8.0, 8.0, 8.0, 20.0)])
    assert run(
        distributions.fare_distribution_shift, raw_trips=baseline, trip_feed=feed
    ) == close(
        ("later_trips", "fare_amount", 4, 0, 8.0, None, 7.0, None, None),
        ("later_trips", "trip_distance", 4, 0, 1.0, None, 1.0, None, None),
        ("trip_feed", "fare_amount", 4, 5, 8.0, 10.0, 7.0, 8.0, 2 / 4 - 1 / 5),
        ("trip_feed", "trip_distance", 4, 5, 1.0, 1.0, 1.0, 1.0, 0.0),
    )


def test_zone_model_requires_30_trips_and_two_distinct_distances(run):
    trips = [
        *make_linear_fare_trips(30, base=3 + 0.7, pulocationid=1),
        *make_linear_fare_trips(28, base=3 - 0.75, pulocationid=2),
        trip(pulocationid=2, trip_distance=1.5, fare_amount=6.0),
        *[trip(pulocationid=3, trip_distance=1.0, fare_amount=5.0)] * 30,
    ]
    rmse = 0.75 * math.sqrt(28 / 29)
    assert run(richer_models.zone_fare_models, raw_trips=trips) == close(
        (1, 30, True, 2.0, 3.7, 0.0, 0.7),
        (2, 29, False, 2.0, 3.0, rmse, rmse),
        (3, 30, False, 2.0, 3.0, 0.0, 0.0),
    )


def test_top_routes_break_ties_by_lowest_zone_id_and_keep_same_name_zones_separate(run):
    trips = [
        trip(pulocationid=start, dolocationid=end)
        for start in (2, 1)
        for end in range(1, 7)
    ]
    trips.append(
        trip(pulocationid=2, dolocationid=6, fare_amount=10.0, trip_distance=3.0)
    )
    zones = [{"locationid": zone_id, "zone_name": "Mill"} for zone_id in (1, 2)]
    busiest, *others = run(demand.top_routes_by_hour, raw_trips=trips, zones=zones)
    assert busiest == (12, 1, 2, 6, "Mill", None, 2, 9.0, 2.5)
    assert others[0] == (12, 2, 1, 1, "Mill", "Mill", 1, 8.0, 2.0)
    assert [route[2:4] for route in others[4:]] == [
        (1, 5),
        (1, 6),
        (2, 1),
        (2, 2),
        (2, 3),
    ]


def test_disruption_spans_midnight_and_ends_when_direction_changes(run):
    hours = [datetime(2022, 3, 1) + timedelta(hours=i) for i in range(5 * 168)]
    outage_hours = hours[359:362]
    spike_hour = hours[362]
    pickups = [hour for hour in hours if hour not in outage_hours] + [spike_hour] * 4
    trips = [trip(tpep_pickup_datetime=pickup) for pickup in pickups]
    assert run(demand.demand_disruptions, raw_trips=trips) == [
        (datetime(2022, 3, 15, 23), 3, "low", 0, 3.0),
        (datetime(2022, 3, 16, 2), 1, "high", 5, 1.0),
    ]


def test_back_to_back_trips_do_not_overlap(run):
    def at(minutes):
        return NOON + timedelta(minutes=minutes)

    intervals = [
        (at(10), at(30)),
        (at(30), at(60)),
        (at(50), at(180)),
        (at(0), at(180) + ONE_MICROSECOND),
    ]
    trips = [
        trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=end)
        for start, end in intervals
    ]
    assert run(demand.trips_in_progress, raw_trips=trips) == [
        (at(0), 3, 60.0, 2, at(50)),
        (at(60), 1, 60.0, 1, at(60)),
        (at(120), 1, 60.0, 1, at(120)),
    ]


def test_meter_unit_fault_requires_ten_trips_after_deduplication(run):
    in_km = {"trip_distance": 5 * 1.609344, "fare_amount": 13.0}
    feed = [trip(trip_id, vendorid=1 + trip_id // 10, **in_km) for trip_id in range(20)]
    feed.append(
        trip(19, vendorid=2, received_at=NOON + timedelta(days=1), fare_amount=0.0)
    )
    assert run(
        auditing.meter_unit_faults, raw_trips=make_linear_fare_trips(4), trip_feed=feed
    ) == close(
        (1, NOON.date(), 10, 6.09344, 0.0, True),
        (2, NOON.date(), 9, 6.09344, 0.0, False),
    )


def test_net_trips_assigns_reason_to_each_unbilled_record(spark, tmp_path):
    fares = {
        1: [8, 8, 8],
        2: [8, 8, -8],
        3: [9, -9, 7],
        4: [6, 12],
        5: [0],
        6: [5],
        7: [-5],
    }
    trips = [
        trip(trip_id, fare_amount=fare) for trip_id in fares for fare in fares[trip_id]
    ]
    trips += [trip(8, vendorid=1), trip(8, vendorid=None)]
    auditing.net_trips(
        spark, samples.write_tables(tmp_path, raw_trips=trips), f"{tmp_path}/out"
    )

    stored = BilledTrips(spark, f"{tmp_path}/out/net_trips")
    billed_rows = sorted(
        stored.billed().select("trip_id", "fare_amount", "vendorid").collect()
    )
    assert billed_rows == [(1, 8, 1), (3, 7, 1), (4, 12, 1), (6, 5, 1), (8, 8, None)]
    unbilled_df = stored.unbilled().select("trip_id", "reason")
    assert sorted(unbilled_df.collect()) == [
        *[(1, "repeat")] * 2,
        *[(2, "cancelled")] * 2,
        (2, "refund"),
        (3, "cancelled"),
        (3, "refund"),
        (4, "rebilled"),
        (5, "bad_fare"),
        (7, "refund"),
        (8, "repeat"),
    ]
