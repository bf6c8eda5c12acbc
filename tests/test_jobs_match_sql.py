"""Check each job with an exact result against its reference SQL on realistic and edge-case data."""

import pytest

from meterline.errors import ModelError
from meterline.plans import (
    auditing,
    evaluation,
    full_analysis,
    loading,
    outliers,
    richer_models,
    upkeep,
)
from meterline.streaming import demand as demand_streams
from meterline.streaming import models as model_streams
from meterline.streaming import quotes as quote_streams
from meterline.streaming import trips as trip_streams
from tests import samples
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    jobs_with_sql,
    run_jobs_concurrently,
)

parametrize_sql_jobs = pytest.mark.parametrize("job", jobs_with_sql())

JOBS_REQUIRING_LINEAR_FIT = {
    auditing.meter_unit_faults,
    upkeep.retrain_and_promote,
    evaluation.score_fare_requests,
    evaluation.later_period_evaluation,
    evaluation.model_error_by_segment,
    evaluation.worst_predictions,
    evaluation.prediction_interval_coverage,
    richer_models.zone_fare_models,
    model_streams.stream_score_trips,
    model_streams.stream_model_monitor,
}

KEYED_JOBS = [
    auditing.meter_unit_faults,
    auditing.net_trips,
    evaluation.quote_accuracy,
    evaluation.score_fare_requests,
    evaluation.worst_predictions,
    loading.merge_amendments,
    loading.refresh_demand_after_amendments,
    outliers.route_fare_outliers,
    demand_streams.stream_zone_windows,
    quote_streams.stream_quote_errors,
    trip_streams.stream_latest_trips,
]


@pytest.fixture(scope="module")
def monotonous(tmp_path_factory):
    """Write tables with a constant fare and distance, neither exactly representable as a float."""
    trips = samples.make_priced_trips([(0.7, 7.3)] * 150)
    folder = tmp_path_factory.mktemp("monotonous")
    return samples.write_tables(
        folder, raw_trips=trips, trip_feed=trips, later_trips=trips
    )


@pytest.fixture(scope="module")
def extreme(tmp_path_factory):
    """Write edge-case tables with some extreme IDs, timestamps and amounts."""
    return samples.write_tables(
        tmp_path_factory.mktemp("extreme"), **samples.make_extreme_value_tables()
    )


@pytest.fixture(scope="module")
def runs():
    """Cache completed runs, keyed by test function and then by job."""
    return {}


@pytest.fixture
def result_on(request, spark, runs, job):
    """Return a function that gets the job's result on a source or re-raises its exception.

    A single small job leaves most cores idle, so a test's first parametrized case runs the jobs
    for all of its cases concurrently.
    """

    def get_result(source, conf=None):
        test_func = request.function
        if test_func not in runs:
            cases = [
                case for case in request.session.items if case.function is test_func
            ]
            sources = {case.callspec.params["job"]: source for case in cases}
            runs[test_func] = run_jobs_concurrently(spark, sources, conf)
        return runs[test_func][job].result()

    return get_result


@parametrize_sql_jobs
def test_on_realistic_tables(result_on, medium, job):
    assert_matches_sql(result_on(medium), job, medium)


@parametrize_sql_jobs
def test_on_edge_case_tables(result_on, awkward, job):
    assert_matches_sql(result_on(awkward), job, awkward)


@parametrize_sql_jobs
def test_on_extreme_values(result_on, extreme, job):
    assert_matches_sql(result_on(extreme), job, extreme)


@parametrize_sql_jobs
def test_with_partitioned_sorts_and_shuffle_joins(result_on, awkward, job):
    assert_matches_sql(result_on(awkward, LARGE_DATA_CONF), job, awkward)


@pytest.mark.parametrize("job", KEYED_JOBS)
def test_on_skewed_trip_ids(result_on, lopsided, job):
    assert_matches_sql(result_on(lopsided, LARGE_DATA_CONF), job, lopsided)


@parametrize_sql_jobs
def test_on_identical_trips(result_on, monotonous, job):
    if job in JOBS_REQUIRING_LINEAR_FIT:
        with pytest.raises(ModelError, match="fewer than two distinct distances"):
            result_on(monotonous)
    else:
        assert_matches_sql(result_on(monotonous), job, monotonous)


@parametrize_sql_jobs
def test_on_empty_tables(result_on, empty, job):
    if job in JOBS_REQUIRING_LINEAR_FIT or job is full_analysis.full_analysis_run:
        with pytest.raises(ModelError, match="Cannot"):
            result_on(empty)
    else:
        assert_matches_sql(result_on(empty), job, empty)
