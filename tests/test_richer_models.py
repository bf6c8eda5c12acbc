"""Tests for ``richer_models`` against brute-force solutions and on held-out trips."""

import itertools
import json
import math

import numpy as np
import pytest

from meterline.errors import ModelError
from meterline.plans import relations, richer_models, shared_sql
from meterline.plans.shared_sql import (
    DURATION,
    IN_CHART_RANGE,
    IS_STANDARD_RATE,
    MODEL_TABLES,
)
from meterline.session import configured
from tests import samples
from tests.support import LARGE_DATA_CONF, query_arrays, column, run_sql

USABLE_TRIP_FILTER = f"{IN_CHART_RANGE} AND {DURATION} > 0 AND {DURATION} <= 180"


@pytest.fixture(params=["small", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def build_design_matrix(*columns):
    return np.column_stack([np.ones(len(columns[0])), *columns])


def least_squares(label, *columns):
    return np.linalg.lstsq(build_design_matrix(*columns), label)[0]


def least_absolute_error(x, y):
    """Return the minimum mean absolute error of any line fitted to the points.

    An optimal line passes through two of the points, so checking every pair is sufficient.
    """
    errors = []
    for (x1, y1), (x2, y2) in itertools.combinations(set(zip(x, y, strict=True)), 2):
        if x1 != x2:
            errors.append(np.abs(y - y1 - (y2 - y1) / (x2 - x1) * (x - x1)).mean())
    return min(errors)


def assert_robust_line_is_optimal(spark, source):
    [line] = richer_models.robust_fare_line(spark, source).collect()
    x, y = query_arrays(
        f"SELECT trip_distance, fare_amount FROM raw_trips WHERE {IS_STANDARD_RATE} AND {IN_CHART_RANGE}",
        source,
    )
    fitted_mae = np.abs(y - line.intercept - line.slope * x).mean()
    assert line.trip_count == len(x)
    assert line.mean_abs_error == pytest.approx(fitted_mae, rel=1e-9, abs=1e-12)
    assert fitted_mae <= 1.0001 * least_absolute_error(x, y) + 1e-10


def test_robust_line_on_edge_case_trips(spark, awkward):
    assert_robust_line_is_optimal(spark, awkward)


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 5.0), (2.0, 7.5)],
        [(n / 10, 2.5 + n / 4) for n in range(1, 60)],
        [(n / 10, 2.5 + n / 4) for n in range(1, 60)]
        + [(0.1, 99.0), (49.0, 0.5), (3.0, 80.0)],
        [(1.0 + n % 2 / 100, 5.0 + n % 2 * 90 + n % 3) for n in range(40)],
        [(float(n), 7.3) for n in range(1, 9)],
    ],
    ids=["two points", "exact line", "exact line with outliers", "steep", "flat"],
)
def test_robust_line_on_degenerate_points(spark, tmp_path, points):
    source = samples.write_tables(tmp_path, raw_trips=samples.make_priced_trips(points))
    assert_robust_line_is_optimal(spark, source)


def test_robust_line_requires_two_distinct_distances(spark, tmp_path, empty):
    trips = samples.make_priced_trips([(2.0, 5.0), (2.0, 9.0)])
    source = samples.write_tables(tmp_path, raw_trips=trips)
    assert richer_models.robust_fare_line(spark, source).collect() == [
        (2, None, None, None)
    ]
    assert richer_models.robust_fare_line(spark, empty).collect() == [
        (0, None, None, None)
    ]


def test_forward_selection_matches_refitting_at_every_step(spark, source):
    passengers_sql = shared_sql.finite_sql("passenger_count")
    features_pdf = run_sql(
        f"""SELECT fare_amount, trip_distance, {shared_sql.TIME_FEATURES},
            coalesce({passengers_sql}, {shared_sql.mode_sql(passengers_sql, "raw_trips")})
                AS passenger_count
        FROM raw_trips WHERE {IS_STANDARD_RATE} AND {USABLE_TRIP_FILTER}""",
        source,
    ).to_pandas()
    fare = features_pdf.pop("fare_amount").to_numpy()
    features_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std()

    def compute_rmse(features):
        columns = [features_pdf[name] for name in features]
        return math.sqrt(
            np.mean(
                (fare - build_design_matrix(*columns) @ least_squares(fare, *columns))
                ** 2
            )
        )

    selected = []
    for step in (
        richer_models.forward_feature_selection(spark, source).orderBy("step").collect()
    ):
        selected.append(
            min(
                set(features_pdf) - set(selected),
                key=lambda name: compute_rmse([*selected, name]),
            )
        )
        assert step.feature == selected[-1]
        assert step.rmse == pytest.approx(compute_rmse(selected), rel=1e-9)
        assert step.r2 == pytest.approx(
            1 - compute_rmse(selected) ** 2 / fare.var(), rel=1e-9
        )
    assert len(selected) == 5


def test_redundant_features_are_selected_last_in_alphabetical_order(
    spark, tmp_path, empty
):
    trips = samples.make_priced_trips(
        [(1 + n / 10, 5 + n / 4 + n % 3) for n in range(30)]
    )
    for trip in trips:
        trip["passenger_count"] = 3 * trip["trip_distance"]
    source = samples.write_tables(tmp_path, raw_trips=trips)
    steps = (
        richer_models.forward_feature_selection(spark, source).orderBy("step").collect()
    )

    assert [step.feature for step in steps] == [
        "passenger_count",
        "duration_minutes",
        "pickup_day_of_week",
        "pickup_hour",
        "trip_distance",
    ]
    assert len({(step.rmse, step.r2) for step in steps}) == 1
    assert richer_models.forward_feature_selection(spark, empty).isEmpty()


def assert_zone_effects_match_ridge(actual_df, source):
    fare, distance, *zone_columns = query_arrays(
        f"""WITH {MODEL_TABLES}
        SELECT fare_amount, trip_distance, pulocationid, dolocationid FROM model_rows""",
        source,
    )
    indicators = {
        (side, zone): zones == zone
        for side, zones in zip(("pickup", "dropoff"), zone_columns, strict=True)
        for zone in set(zones)
    }
    matrix = build_design_matrix(distance, *indicators.values())
    penalty = np.diag([0, 0] + [0.001 * len(fare)] * len(indicators))
    intercept, slope, *effects = np.linalg.solve(
        matrix.T @ matrix + penalty, matrix.T @ fare
    )
    expected = dict(zip(indicators, effects, strict=True))

    rows = actual_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        assert row.trip_count == indicators[row[:2]].sum()
        assert row[3:] == pytest.approx((expected[row[:2]], slope, intercept), abs=1e-4)


def test_zone_effects(spark, source):
    actual_df = richer_models.zone_effects_fare_model(spark, source)
    assert_zone_effects_match_ridge(actual_df, source)


def test_zone_effects_with_shuffle_joins(spark, awkward):
    with configured(spark, LARGE_DATA_CONF):
        actual_df = richer_models.zone_effects_fare_model(spark, awkward)
    assert_zone_effects_match_ridge(actual_df, awkward)


@pytest.mark.parametrize("huge", [1e200, -1.7e308])
def test_feature_selection_and_correlation_handle_extreme_passenger_count(
    spark, tmp_path, huge
):
    indices = np.arange(200.0)
    distance = 1 + indices % 17
    passengers = np.append(huge, 1 + indices[1:] % 4)
    fare = 3 + 2 * distance + indices % 5
    tip = np.append(math.nan, indices[1:] % 8)
    names = ("trip_distance", "fare_amount", "passenger_count", "tip_amount")
    rows = zip(distance, fare, passengers, tip, strict=True)
    trips = [samples.trip(**dict(zip(names, values, strict=True))) for values in rows]
    source = samples.write_tables(tmp_path, raw_trips=trips)
    scaled_passengers = passengers / abs(huge)

    first, second, *_ = sorted(
        richer_models.forward_feature_selection(spark, source).collect()
    )
    for step, features in (
        (first, [distance]),
        (second, [distance, scaled_passengers]),
    ):
        residuals = fare - build_design_matrix(*features) @ least_squares(
            fare, *features
        )
        assert step.rmse == pytest.approx(residuals.std())
    assert (first.feature, second.feature) == ("trip_distance", "passenger_count")

    actual = {
        row[:2]: row[3] for row in relations.correlation_matrix(spark, source).collect()
    }
    fare_corr = np.corrcoef(scaled_passengers, fare)
    tip_corr = np.corrcoef(passengers[1:], tip[1:])
    assert actual["fare_amount", "passenger_count"] == pytest.approx(fare_corr[0, 1])
    assert actual["passenger_count", "tip_amount"] == pytest.approx(tip_corr[0, 1])


def scored_feed(scored_df, source, filter_sql):
    """Assert that exactly the feed rows matching ``filter_sql`` were scored; return residuals."""
    rows = scored_df.collect()
    sql = f"SELECT trip_id, received_at, fare_amount FROM trip_feed WHERE {filter_sql}"
    expected = [tuple(row.values()) for row in run_sql(sql, source).to_pylist()]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    residuals = np.array([row.fare_amount - row.prediction for row in rows])
    assert np.isfinite(residuals).all()
    return residuals


def baseline_errors(source, filter_sql, features_sql):
    """Fit a least-squares baseline on the raw trips and return its residuals on the feed."""
    (train_fare, *train_features), (feed_fare, *feed_features) = (
        query_arrays(
            f"SELECT fare_amount, {features_sql} FROM {table} WHERE {filter_sql}",
            source,
        )
        for table in ("raw_trips", "trip_feed")
    )
    return feed_fare - build_design_matrix(*feed_features) @ least_squares(
        train_fare, *train_features
    )


def test_multi_feature_model_is_comparable_to_distance_duration_baseline(
    spark, source, tmp_path
):
    filter_sql = f"{IS_STANDARD_RATE} AND {USABLE_TRIP_FILTER}"
    scored_df = richer_models.multi_feature_fare_model(spark, source, str(tmp_path))
    baseline = baseline_errors(source, filter_sql, f"trip_distance, {DURATION}")
    assert np.linalg.norm(
        scored_feed(scored_df, source, filter_sql)
    ) <= 1.03 * np.linalg.norm(baseline)

    [report_path] = (tmp_path / "multi_feature_model").glob("*.json")
    report = json.loads(report_path.read_text())
    assert report["reg_param"] in (0.001, 0.01, 0.1)
    assert len(report["coefficients"]) == 3 + 23 + 6
    assert report["passenger_range"][0] < report["passenger_range"][1]


def test_multi_feature_model_treats_hour_and_weekday_as_categorical(spark, tmp_path):
    trips = []
    for i in range(840):
        pickup = samples.NOON.replace(day=1 + i % 7, hour=i // 7 % 24)
        distance = 1.0 + i % 5
        surcharge = 4.0 * (pickup.hour in (0, 17)) + 3.0 * (pickup.day in (3, 5))
        trips.append(
            samples.trip(
                i,
                tpep_pickup_datetime=pickup,
                tpep_dropoff_datetime=pickup.replace(minute=10),
                trip_distance=distance,
                fare_amount=3 + 2 * distance + surcharge,
            )
        )
    source = samples.write_tables(tmp_path, raw_trips=trips, trip_feed=trips)
    residuals = scored_feed(
        richer_models.multi_feature_fare_model(spark, source), source, "true"
    )
    assert np.abs(residuals).max() < 0.05


def test_multi_feature_model_handles_extreme_passenger_count(spark, tmp_path):
    trips = samples.make_priced_trips([(float(n), 3.0 + 2 * n) for n in range(1, 30)])
    trips[0]["passenger_count"] = 1e308
    source = samples.write_tables(tmp_path, raw_trips=trips, trip_feed=trips)
    residuals = scored_feed(
        richer_models.multi_feature_fare_model(spark, source), source, "true"
    )
    assert np.abs(residuals).max() < 0.05


def test_all_rates_model_outperforms_distance_baseline(spark, source):
    residuals = scored_feed(
        richer_models.all_rates_fare_model(spark, source), source, USABLE_TRIP_FILTER
    )
    baseline = baseline_errors(source, USABLE_TRIP_FILTER, "trip_distance")
    assert np.abs(residuals).mean() <= 0.75 * np.abs(baseline).mean()


@pytest.mark.parametrize("count", [1, 9, 10])
def test_all_rates_model_learns_flat_rate_from_few_trips(spark, tmp_path, count):
    metered_trips = samples.make_priced_trips(
        [(float(n), 3.0 + 2 * n) for n in range(1, 30)]
    )
    flat_rate_trips = [
        samples.trip(ratecodeid=2, trip_distance=12.0 + n, fare_amount=70.0)
        for n in range(count)
    ]
    source = samples.write_tables(
        tmp_path, raw_trips=metered_trips + flat_rate_trips, trip_feed=flat_rate_trips
    )
    predictions = column(
        richer_models.all_rates_fare_model(spark, source), "prediction"
    )
    assert predictions == pytest.approx([70.0] * count, abs=5 / math.sqrt(count))


def test_all_rates_model_scores_unseen_rate_codes_and_zones(spark, tmp_path):
    train_trips = samples.make_priced_trips(
        [(float(n), 3.0 + 2 * n) for n in range(1, 30)]
    )
    feed = [
        samples.trip(1, ratecodeid=77, pulocationid=999),
        samples.trip(2, ratecodeid=None),
    ]
    source = samples.write_tables(tmp_path, raw_trips=train_trips, trip_feed=feed)
    predictions = column(
        richer_models.all_rates_fare_model(spark, source), "prediction"
    )
    assert predictions == pytest.approx([7.0, 7.0], abs=1e-3)


@pytest.mark.parametrize(
    "job",
    [
        richer_models.multi_feature_fare_model,
        richer_models.all_rates_fare_model,
        richer_models.zone_effects_fare_model,
    ],
)
def test_models_require_training_data(spark, empty, job):
    with pytest.raises(ModelError, match="Cannot"):
        job(spark, empty)
