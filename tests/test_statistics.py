"""Tests for frequency tables, order statistics, IQR fences, histograms and moments.

Results are compared with directly computed reference values.
"""

import math
import statistics
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, sqrt

from meterline.operators.distributions import compute_histogram
from meterline.operators.moments import (
    Moments,
    collect_moments,
    collect_moments_by_group,
)
from meterline.operators.order_statistics import (
    compute_central_tendency,
    compute_quantiles,
)
from meterline.operators.outliers import compute_exact_fences, trim
from meterline.operators.tally import FrequencyTable
from meterline.plans import outliers
from meterline.plans.shared_sql import IS_STANDARD_RATE
from meterline.session import SLICE_ROWS_SETTING, configured
from meterline.sources.frames import create_small_df
from tests import samples
from tests.support import query_arrays, column

QUANTILES = {"low": Fraction(1, 20), "q1": Fraction(1, 4), "high": Fraction(19, 20)}

grouped_values = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from([-0.0, 0.0, 2.5]) | st.floats(-1e6, 1e6, allow_subnormal=False),
    ),
    min_size=1,
    max_size=40,
)


def make_numeric_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "x double")


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(rows=grouped_values, slice_rows=st.sampled_from(["3", "1000"]))
def test_order_statistics_match_sorted_reference(spark, rows, slice_rows):
    with configured(spark, {SLICE_ROWS_SETTING: slice_rows}):
        freq_table = FrequencyTable.of(
            create_small_df(spark, rows, "key string, x double"), "key", "x"
        )
        quantiles = {
            row.key: row
            for row in compute_quantiles(freq_table, "x", QUANTILES, ["key"]).collect()
        }
        central_tendency = {
            row.key: row
            for row in compute_central_tendency(freq_table, "x", ["key"]).collect()
        }

    assert quantiles.keys() == central_tendency.keys() == {key for key, _ in rows}
    for key, actual in quantiles.items():
        values = sorted(value for row_key, value in rows if row_key == key)
        for name, fraction in QUANTILES.items():
            assert actual[name] == values[math.ceil(fraction * len(values)) - 1]
        assert actual.rows == len(values)
        assert central_tendency[key].median == pytest.approx(statistics.median(values))
        assert central_tendency[key].mode == min(statistics.multimode(values))
        assert central_tendency[key].mean == pytest.approx(
            statistics.fmean(values), abs=1e-6
        )


@pytest.mark.parametrize("scale", [1e-6, 0.02, 5.0, 4e307])
def test_quantiles_of_distinct_values_are_exact(spark, scale):
    values = sorted((np.random.default_rng(4).normal(size=500) * scale).tolist())
    with configured(spark, {SLICE_ROWS_SETTING: "100"}):
        [actual] = compute_quantiles(
            FrequencyTable.of(make_numeric_df(spark, values), "x"), "x", QUANTILES
        ).collect()
    expected_quantiles = [
        values[math.ceil(fraction * 500) - 1] for fraction in QUANTILES.values()
    ]
    assert actual == (500, values[0], values[-1], *expected_quantiles)


def test_second_fence_ignores_rows_outside_the_first(spark):
    points = zip([5, 6, 7, 8, 9, 10, 100, 200], [1, 2, 2, 2, 3, 6, 20, 30], strict=True)
    df = create_small_df(spark, points, "fare double, miles double")
    fences = compute_exact_fences(
        FrequencyTable.of(df, "fare", "miles"), ["fare", "miles"]
    )
    assert [fence.bounds for fence in fences] == [(0, 16), (0.5, 4.5)]
    assert column(trim(df, ["fare", "miles"]), "fare") == [5, 6, 7, 8, 9]


@pytest.mark.parametrize("rank_error", [0, 0.01])
def test_fences_ignore_null_and_non_finite_values(spark, rank_error):
    values = [1, 2, 3, 4, 50, *[None, math.nan, math.inf] * 4]
    assert column(trim(make_numeric_df(spark, values), ["x"], rank_error), "x") == [
        1,
        2,
        3,
        4,
    ]


def test_zero_iqr_keeps_only_the_quartile_value(spark):
    assert column(trim(make_numeric_df(spark, [5, 5, 5, 5, 9]), ["x"]), "x") == [5] * 4


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_iterative_trimming_matches_numpy(spark, request, tables):
    source = request.getfixturevalue(tables)
    sql = f"SELECT fare_amount, trip_distance FROM raw_trips WHERE {IS_STANDARD_RATE}"
    rows = np.column_stack(query_arrays(sql, source))
    expected = []
    while len(rows) and not (expected and expected[-1][1] == expected[-1][-1]):
        input_count, bounds = len(rows), []
        for index in (0, 1):
            q1, q3 = np.quantile(rows[:, index], [0.25, 0.75], method="inverted_cdf")
            bounds += [q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)]
            rows = rows[(rows[:, index] >= bounds[-2]) & (rows[:, index] <= bounds[-1])]
        expected.append((len(expected) + 1, input_count, *bounds, len(rows)))
    assert sorted(outliers.trim_until_stable(spark, source).collect()) == expected


def test_outlier_detection_skips_routes_with_few_trips(spark, tmp_path):
    def make_route_trips(zone, fares):
        return [
            samples.trip(zone, pulocationid=zone, fare_amount=fare) for fare in fares
        ]

    trips = make_route_trips(1, [8.0] * 9 + [8.5]) + make_route_trips(
        2, [8.0] * 8 + [90.0]
    )
    actual_df = outliers.route_fare_outliers(
        spark, samples.write_tables(tmp_path, raw_trips=trips)
    )
    assert actual_df.collect() == [(1, 1, 2, 8.5, 8.0, 8.0)]


@pytest.mark.parametrize(
    ("values", "bins"),
    [([0, 10], 5), ([1, 1], 4), ([-3, -1, 0, 1, 1, 5], 4)],
    ids=["greatest in last bin", "widened range", "values on edges"],
)
def test_histogram_matches_numpy(spark, values, bins):
    actual_df = compute_histogram(
        FrequencyTable.of(make_numeric_df(spark, [*values, None]), "x"), "x", bins
    ).orderBy("bin")
    counts, edges = np.histogram(values, bins)
    assert actual_df.collect() == list(
        zip(range(bins), edges, edges[1:], counts, strict=False)
    )


def test_moments_are_numerically_stable_with_large_mean(spark):
    values = [1e9 + step / 4 for step in range(9)]
    moments = collect_moments(make_numeric_df(spark, values), ["x"])
    assert moments.variance("x") == pytest.approx(
        statistics.pvariance(values), rel=1e-12
    )


def test_constant_column_has_no_variance(spark):
    moments = collect_moments(
        make_numeric_df(spark, [0.1] * 1001).repartition(7), ["x"]
    )
    assert (moments.varies("x"), moments.mean("x")) == (False, 0.1)


def test_pooled_and_weighted_moments_match_full_dataset(spark):
    df = spark.range(200).select(
        (col("id") % 3).alias("part"), (col("id") % 7).alias("x"), sqrt("id").alias("y")
    )
    expected = np.cov(df.select("x", "y").toPandas().T, ddof=0)
    group_moments = collect_moments_by_group(df, ["x", "y"], ["part"])
    doubled_freq_table = FrequencyTable.of(df.union(df), "x", "y")
    for moments in (
        Moments.pool(["x", "y"], group_moments.values()),
        collect_moments(doubled_freq_table.entries, ["x", "y"], "weight"),
    ):
        assert np.allclose(moments.scatter / moments.count, expected)
