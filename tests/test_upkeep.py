"""Data leakage and recovery tests for forecasting, model promotion and the rolling analysis."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from meterline.errors import InputError
from meterline.models.registry import ModelRegistry
from meterline.models.rolling import RollingAnalysis
from meterline.plans import demand, upkeep
from meterline.plans.cleaning_sql import FILL_VALUES
from meterline.plans.distributions_sql import FARE_HISTOGRAM
from meterline.plans.shared_sql import IS_VALID
from tests import samples
from tests.samples import NOON, trip
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    stopped_at_commit_of,
)

HOURLY_PICKUPS_SQL = f"""SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime), count(*)
    FROM raw_trips WHERE {IS_VALID} GROUP BY ALL"""


@pytest.mark.parametrize("size", ["small", "medium"])
def test_forecast_outperforms_four_week_mean_baseline(request, spark, tmp_path, size):
    source = request.getfixturevalue(size)
    rows = demand.forecast_zone_demand(spark, source, str(tmp_path)).collect()
    hourly_counts = (
        row.values() for row in run_sql(HOURLY_PICKUPS_SQL, source).to_pylist()
    )
    pickups = {(zone, hour): count for zone, hour, count in hourly_counts}

    def predict_baseline(zone, hour):
        lagged_hours = (hour - timedelta(weeks=weeks) for weeks in range(1, 6))
        history_hours = [time for time in lagged_hours if time < datetime(2022, 3, 18)][
            :4
        ]
        return sum(pickups.get((zone, time), 0) for time in history_hours) / 4

    assert len({row[:2] for row in rows}) == len(rows) == 265 * 336
    assert all(row.trip_count == pickups.get(row[:2], 0) for row in rows)
    actual, forecast, baseline = np.array(
        [(*row[2:], predict_baseline(*row[:2])) for row in rows]
    ).T
    rmses = [
        math.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (forecast, baseline)
    ]
    assert forecast.min() >= 0 and rmses[0] <= 0.93 * rmses[1]
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.1)
    [report_path] = (tmp_path / "forecast_report").glob("*.json")
    report = json.loads(report_path.read_text())
    assert [report["forecast_rmse"], report["baseline_rmse"]] == pytest.approx(rmses)


def test_future_trips_do_not_leak_into_forecast(spark, awkward, tmp_path):
    tables = samples.make_edge_case_tables()
    start = date(2022, 3, 25)
    tables["raw_trips"] += [trip(tpep_pickup_datetime=datetime(2022, 3, 25))] * 500
    sources = awkward, samples.write_tables(tmp_path, **tables)
    forecasts = (
        demand.forecast_zone_demand(spark, source, start=start) for source in sources
    )
    assert_same_rows(*(df.drop("trip_count") for df in forecasts))


def test_forecast_is_zero_for_zones_without_history(spark, tmp_path):
    source = samples.write_tables(tmp_path, zones=[{"locationid": 1}])
    assert {
        row[2:] for row in demand.forecast_zone_demand(spark, source).collect()
    } == {(0, 0.0)}


def test_promotes_only_better_models_and_keeps_current_model_on_failure(
    spark, tmp_path
):
    def make_batch(*base_fares):
        return [
            trip(
                trip_distance=1.0 + i % 2,
                fare_amount=base_fare + 2 * (1 + i % 2),
                tpep_pickup_datetime=NOON + timedelta(minutes=i),
            )
            for i, base_fare in enumerate(base_fares)
        ]

    source = samples.write_tables(
        tmp_path,
        raw_trips=make_batch(3, 3),
        trip_feed=make_batch(4, 4, 4, 4, 4),
        later_trips=make_batch(9, 9, 9, 9, 5),
    )
    registry_dir = f"{tmp_path}/out/fare_line_versions"
    later_trips_path = Path(source, "later_trips.parquet")
    original_table = pq.read_table(later_trips_path)
    pq.write_table(original_table.drop_columns("fare_amount"), later_trips_path)
    with pytest.raises(InputError):
        upkeep.retrain_and_promote(spark, source, f"{tmp_path}/out")
    pq.write_table(original_table, later_trips_path)
    with stopped_at_commit_of("fare_line_versions"):
        upkeep.retrain_and_promote(spark, source, f"{tmp_path}/out")
    assert ModelRegistry(spark, registry_dir).current().line == (2, 4)

    for _ in range(2):
        assert upkeep.retrain_and_promote(
            spark, source, f"{tmp_path}/out"
        ).collect() == [
            ("trip_feed", 4, 2, 4, 1, 1, 0, True),
            ("later_trips", 4, 2, 9, 1, 1, 4, False),
        ]
    registry = ModelRegistry(spark, registry_dir)
    assert [registry.load(version).line.intercept for version in range(3)] == [3, 4, 9]
    assert len(registry.versions()) == 3 and registry.current() == registry.load(1)


def test_incremental_run_adds_batches_without_earlier_records(spark, awkward, tmp_path):
    analysis = RollingAnalysis(spark, f"{tmp_path}/out/rolling_analysis")
    for _ in range(2):
        analysis.add("raw_trips", spark.read.parquet(f"{awkward}/raw_trips.parquet"))
    [step] = analysis.steps()
    fill_rows = run_sql(FILL_VALUES, awkward).to_pylist()
    fill_values = {row["column_name"]: row["fill_value"] for row in fill_rows}
    assert step["fill_values"]["modes"] | step["fill_values"]["means"] == pytest.approx(
        fill_values
    )
    bins = run_sql(FARE_HISTOGRAM, awkward).sort_by("bin").to_pylist()
    assert step["fare_histogram"] == list(map(pytest.approx, bins))

    source = samples.write_tables(
        tmp_path, **samples.make_edge_case_tables() | {"raw_trips": []}
    )
    job = upkeep.roll_analysis_forward
    output_dir = f"{tmp_path}/out"
    with stopped_at_commit_of("results"):
        job(spark, source, output_dir)
    assert RollingAnalysis(spark, f"{output_dir}/rolling_analysis").steps() == [step]
    assert_matches_sql(job(spark, source, output_dir), job, awkward)

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert_matches_sql(job(spark, source, output_dir), job, awkward)
    assert set(tmp_path.rglob("*")) == paths_before_rerun
