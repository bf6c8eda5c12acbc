"""Tests for the main pipeline steps on in-memory DataFrames."""

import pytest

from meterline import charts, clean, train, trim
from tests import samples
from tests.support import column


@pytest.fixture(scope="module")
def cleaned(spark):
    """Return 100 cleaned trips priced at ``3 + 2 * miles``, plus one high-fare outlier."""
    points = [(1 + n / 10, 3 + 2 * (1 + n / 10)) for n in range(100)] + [(2.0, 400.0)]
    return (
        samples.create_table_df(spark, samples.make_priced_trips(points))
        .drop("trip_id")
        .transform(clean)
    )


def test_charts_accept_size_arguments(cleaned):
    all_fares_df = charts.fare_distribution(cleaned, bins=2).orderBy("bin")
    charted_fares_df = charts.charted_fare_distribution(cleaned, bins=4).orderBy("bin")
    assert column(all_fares_df, "trip_count") == [100, 1]
    assert column(charted_fares_df, "trip_count") == [25] * 4
    assert column(
        charts.compute_trend_band(cleaned, points=2), "fitted_fare"
    ) == pytest.approx([5, 24.8])
    assert charts.sample_scatter_points(cleaned, fraction=1).count() == 100


def test_trimming_chains_after_cleaning(cleaned):
    assert cleaned.transform(trim, ["fare_amount", "trip_distance"]).count() == 100


def test_trained_model_predicts_unseen_trips(spark, cleaned):
    request_df = samples.create_table_df(spark, [samples.trip(trip_distance=20.0)])
    [prediction] = column(train(cleaned).predict(request_df), "prediction")
    assert prediction == pytest.approx(43, abs=0.05)
