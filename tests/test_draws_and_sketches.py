"""Check that samples, splits and approximate aggregates stay within their error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from meterline.functions.draws import is_sampled
from meterline.operators.cleaning import filter_valid_trips
from meterline.operators.outliers import compute_approx_fences
from meterline.plans import distributions, inspection, outliers, relations, training
from meterline.plans.shared_sql import (
    IN_CHART_RANGE,
    IS_STANDARD_RATE,
    IS_VALID,
    PICKUP_HOUR,
)
from meterline.sources.tables import read_trips
from tests import samples
from tests.support import (
    query_arrays,
    assert_matches_sql,
    assert_same_rows,
    column,
    run_sql,
)

POINTS_SQL = "SELECT trip_id, trip_distance, fare_amount FROM raw_trips"


@pytest.fixture(params=["medium", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def count_row_occurrences(sql, source):
    return Counter(zip(*query_arrays(sql, source), strict=True))


def assert_rank_is_close(value, values, quantile):
    """Assert that ``value`` occurs in ``values`` within 1% rank error of ``quantile``."""
    min_rank = np.sum(values < value) + 1
    max_rank = np.sum(values <= value)
    tolerance = 0.01 * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def get_valid_values(source, name):
    values = run_sql(f"SELECT {name} FROM raw_trips", source)[0].drop_null().to_pylist()
    return [
        value
        for value in values
        if not isinstance(value, float) or math.isfinite(value)
    ]


def test_split_covers_every_trip_and_groups_by_trip_id(spark, source):
    rows = training.train_test_split(spark, source).collect()
    assignments = {(row.trip_id, row.side, row.fold) for row in rows}
    n = len({row.trip_id for row in rows})
    sizes = Counter(assignment[1:] for assignment in assignments)

    assert Counter(row[:3] for row in rows) == count_row_occurrences(
        f"{POINTS_SQL} WHERE {IS_VALID}", source
    )
    assert len(assignments) == n
    assert sizes.pop(("test", None)) / n == pytest.approx(0.2, abs=2 / math.sqrt(n))
    assert sizes.keys() == {("train", 0), ("train", 1), ("train", 2)}
    for size in sizes.values():
        assert size / sizes.total() == pytest.approx(1 / 3, abs=3 / math.sqrt(n))


def test_scatter_sample_is_unbiased_ten_percent_sample(spark, source):
    sample = Counter(map(tuple, relations.scatter_sample(spark, source).collect()))
    population = count_row_occurrences(f"{POINTS_SQL} WHERE {IN_CHART_RANGE}", source)
    median = np.median([fare for *_, fare in population.elements()])

    assert sample <= population
    for cutoff in (0, median):
        k, n = (
            sum(fare > cutoff for *_, fare in rows.elements())
            for rows in (sample, population)
        )
        assert k == pytest.approx(n / 10, abs=1.6 * math.sqrt(n) + 2)


def get_ids_by_month(condition, source):
    sql = f"""SELECT list(trip_id) FROM raw_trips WHERE {condition}
        GROUP BY date_trunc('month', tpep_pickup_datetime)"""
    return run_sql(sql, source)[0].to_pylist()


def test_sample_and_split_proportions_hold_for_each_month(spark, medium):
    sampled_ids = set(column(relations.scatter_sample(spark, medium), "trip_id"))
    for ids in get_ids_by_month(IN_CHART_RANGE, medium):
        count = sum(trip_id in sampled_ids for trip_id in ids)
        assert count == pytest.approx(len(ids) / 10, abs=1.6 * math.sqrt(len(ids)) + 2)

    folds = dict(
        training.train_test_split(spark, medium).select("trip_id", "fold").collect()
    )
    for ids in map(set, get_ids_by_month(IS_VALID, medium)):
        sizes, sqrt_n = Counter(folds[trip_id] for trip_id in ids), math.sqrt(len(ids))
        assert sizes.pop(None, 0) == pytest.approx(len(ids) / 5, abs=2 * sqrt_n)
        assert all(
            abs(sizes[fold] - sizes.total() / 3) <= 2.4 * sqrt_n for fold in range(3)
        )


@pytest.mark.parametrize(
    "job",
    [
        training.train_test_split,
        training.export_predictions_csv,
        relations.scatter_sample,
        distributions.sampled_fare_histogram,
        inspection.preview_trips,
    ],
)
def test_result_does_not_depend_on_file_layout(spark, awkward, tmp_path, job):
    trips = pq.read_table(f"{awkward}/raw_trips.parquet")
    permutation = np.random.default_rng(1).permutation(trips.num_rows)
    (tmp_path / "raw_trips.parquet").mkdir()
    for i, row_indices in enumerate(np.array_split(permutation, 7)):
        pq.write_table(
            trips.take(row_indices), tmp_path / f"raw_trips.parquet/{i}.parquet"
        )
    assert_same_rows(job(spark, str(tmp_path)), job(spark, awkward))


def test_sampled_histogram_approximates_full_histogram_and_is_deterministic(
    spark, source
):
    histogram_df = distributions.sampled_fare_histogram(spark, source)
    bins = histogram_df.orderBy("bin").toPandas()
    [fares] = query_arrays(
        f"SELECT fare_amount FROM raw_trips WHERE {IS_VALID} AND fare_amount <= 100",
        source,
    )
    n = len(fares)
    sample_size = bins.sample_count.sum()
    full_counts, _ = np.histogram(fares, bins=[*bins.bin_low, bins.bin_high.iloc[-1]])

    assert sample_size == pytest.approx(n / 10, abs=1.6 * math.sqrt(n) + 3)
    assert (
        abs(bins.sample_count - full_counts / 10) <= 1.6 * np.sqrt(full_counts) + 3
    ).all()
    assert bins.mean_fare[0] == pytest.approx(
        fares.mean(), abs=5 * fares.std() / math.sqrt(sample_size)
    )
    assert np.mean(fares < bins.median_fare[0]) <= 0.5 + 8 / math.sqrt(n)
    assert np.mean(fares > bins.median_fare[0]) <= 0.5 + 8 / math.sqrt(n)
    assert max(Counter(fares).values()) - np.sum(
        fares == bins.mode_fare[0]
    ) <= 8 * math.sqrt(n)
    assert_same_rows(distributions.sampled_fare_histogram(spark, source), histogram_df)


def test_sampled_all_fares_histogram_matches_numpy(spark, source):
    occurrence = (
        row_number().over(Window.partitionBy("fare_amount").orderBy("trip_id")) - 1
    )
    trips_df = filter_valid_trips(read_trips(spark, source)).withColumn(
        "copy", occurrence.cast("bigint")
    )
    fares = column(
        trips_df.where(is_sampled(["fare_amount", "copy"], seed=36)), "fare_amount"
    )
    counts, edges = np.histogram(fares, bins=50)

    bins = (
        distributions.sampled_all_fares_histogram(spark, source)
        .orderBy("bin")
        .toPandas()
    )
    assert bins.sample_count.tolist() == counts.tolist()
    assert np.allclose(bins.bin_low, edges[:-1]) and np.allclose(
        bins.bin_high, edges[1:]
    )


def test_sampled_trend_band_matches_bootstrap_interval(spark, medium):
    points = relations.scatter_sample(spark, medium).toPandas()
    x = points.trip_distance.to_numpy()
    y = points.fare_amount.to_numpy()
    grid = np.linspace(x.min(), x.max(), 100)
    resamples = np.random.default_rng(5).integers(len(x), size=(1000, len(x)))
    bootstrap_fits = [
        np.polyval(np.polyfit(x[idx], y[idx], 1), grid) for idx in resamples
    ]
    low, high = np.percentile(bootstrap_fits, [2.5, 97.5], axis=0)

    band = relations.sampled_trend_band(spark, medium).orderBy("point").toPandas()
    assert np.allclose(band.distance, grid)
    assert np.allclose(band.fitted_fare, np.polyval(np.polyfit(x, y, 1), grid))
    assert np.allclose(band.band_high - band.band_low, high - low, rtol=0.15)


def test_sampled_trend_band_matches_sql_on_sampled_edge_case_data(
    spark, awkward, tmp_path
):
    points = [row[1:] for row in relations.scatter_sample(spark, awkward).collect()]
    sample_source = samples.write_tables(
        tmp_path, raw_trips=samples.make_priced_trips(points)
    )
    band_df = relations.sampled_trend_band(spark, awkward)
    assert_matches_sql(band_df, relations.trend_confidence_band, sample_source)


def test_fences_have_approximate_quartiles_and_exact_counts(spark, source):
    rows = run_sql(
        f"SELECT * FROM raw_trips WHERE {IS_STANDARD_RATE}", source
    ).to_pandas()
    steps = outliers.outlier_fences(spark, source).orderBy("step").collect()
    assert [step[:2] for step in steps] == [(1, "fare_amount"), (2, "trip_distance")]
    for step in steps:
        values = rows[step.column_name]
        assert step.rows_in == len(values)
        assert_rank_is_close(step.q1, values, 0.25)
        assert_rank_is_close(step.q3, values, 0.75)
        iqr_margin = 1.5 * (step.q3 - step.q1)
        assert (step.lower_fence, step.upper_fence) == (
            step.q1 - iqr_margin,
            step.q3 + iqr_margin,
        )
        rows = rows[values.between(step.lower_fence, step.upper_fence)]
        assert step.rows_kept == len(rows)


def test_approx_quartiles_are_within_rank_error(spark, source):
    trips_df = filter_valid_trips(read_trips(spark, source))
    [fence] = compute_approx_fences(trips_df, ["trip_distance"], rank_error=0.01)
    distances = np.array(column(trips_df, "trip_distance"))
    for estimate, quantile in ((fence.q1, 0.25), (fence.q3, 0.75)):
        assert np.mean(distances < estimate) - 0.01 <= quantile
        assert np.mean(distances <= estimate) + 0.01 >= quantile


def test_fences_are_null_for_empty_input(spark, empty):
    steps = outliers.outlier_fences(spark, empty).collect()
    assert [step[2:] for step in steps] == [(0, None, None, None, None, 0)] * 2


def test_fare_percentiles_are_within_rank_error(spark, source):
    groups = defaultdict(list)
    sql = f"SELECT pulocationid, {PICKUP_HOUR}, fare_amount FROM raw_trips WHERE {IS_VALID}"
    for zone, hour, fare in zip(*query_arrays(sql, source), strict=True):
        groups[zone, hour].append(fare)

    rows = distributions.approx_fare_percentiles(spark, source).collect()
    assert {row[:2]: row.trip_count for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in distributions.PERCENTILES.items():
            assert_rank_is_close(row[name], np.array(groups[row[:2]]), quantile)


def test_approx_distinct_counts_are_within_tolerance(spark, source):
    rows = inspection.approx_distinct_counts(spark, source).collect()
    assert sorted(row.column_name for row in rows) == sorted(
        samples.SCHEMAS["raw_trips"].names
    )
    for row in rows:
        values = get_valid_values(source, row.column_name)
        assert row.value_count == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.03)


def test_approx_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, source
):
    rows = inspection.approx_frequent_values(spark, source).collect()
    for name in inspection.FREQUENT_VALUE_COLUMNS:
        counts = Counter(get_valid_values(source, name))
        n = counts.total()
        estimates = {
            row.value: row.count_estimate for row in rows if row.column_name == name
        }
        assert {
            value for value, count in counts.items() if count >= n / 100
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert counts[value] >= n / 200
            assert estimate == pytest.approx(counts[value], abs=n / 200)


@pytest.mark.parametrize(
    "job",
    [
        training.train_test_split,
        relations.scatter_sample,
        relations.sampled_trend_band,
        distributions.sampled_all_fares_histogram,
        distributions.sampled_fare_histogram,
        distributions.approx_fare_percentiles,
        inspection.approx_frequent_values,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_empty_input_returns_zero_distinct_counts(spark, empty):
    rows = inspection.approx_distinct_counts(spark, empty).collect()
    assert [row[1:] for row in rows] == [(0, 0)] * len(samples.SCHEMAS["raw_trips"])
