"""DuckDB reference query for the per-stage trip counts of the full analysis."""

from meterline.plans.shared_sql import IN_CHART_RANGE, IS_STANDARD_RATE, IS_VALID

_STAGE_FILTERS = {
    "inspect_trips": "true",
    "clean_trips": IS_VALID,
    "fare_histogram": IS_VALID,
    "fare_histogram_0_100": f"{IS_VALID} AND fare_amount <= 100",
    "hourly_demand": IS_VALID,
    "distance_fare_relation": IN_CHART_RANGE,
    "train_fare_model": IS_STANDARD_RATE,
}

FULL_ANALYSIS_RUN = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS trip_count FROM raw_trips WHERE {condition}"
    for stage, condition in _STAGE_FILTERS.items()
)
