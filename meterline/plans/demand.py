"""Demand jobs: valid trip counts and average fares by time and location."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
)

from meterline.columns import (
    DISTANCE,
    DROPOFF_ZONE,
    DURATION,
    FARE,
    PICKUP_HOUR,
    PICKUP_WEEKDAY,
    PICKUP_ZONE,
    ROUTE_KEY,
    TRIP_COUNT,
)
from meterline.functions.times import time_of_hour_number
from meterline.models import forecast
from meterline.operators import charts, timeline
from meterline.operators.cleaning import filter_valid_trips, with_time_features
from meterline.operators.combining import top_per_group
from meterline.operators.demand import (
    AVG_FARE,
    DISTRICT,
    ZONE_ID,
    ZONE_NAME,
    aggregate_demand,
    with_district,
    with_zone_attribute,
)
from meterline.sources.files import Journal
from meterline.sources.stored_table import write_table
from meterline.sources.tables import ZONES, read_table, read_trips
from meterline.sources.workspace import resolve_output_folder

TOP_ROUTES = 10
FORECAST_START = date(2022, 3, 18)
FORECAST_HOURS = 14 * 24

_log = logging.getLogger(__name__)


def _read_trips_with_time_features(spark: SparkSession, source: str) -> DataFrame:
    return with_time_features(filter_valid_trips(read_trips(spark, source)))


def hourly_demand(spark: SparkSession, source: str) -> DataFrame:
    """Compute the trip count and average fare for each hour of the day, ordered by hour."""
    return charts.hourly_profile(filter_valid_trips(read_trips(spark, source)))


def weekday_hour_demand(spark: SparkSession, source: str) -> DataFrame:
    """Compute the trip count and average fare, distance and duration by day of week and hour."""
    return aggregate_demand(
        _read_trips_with_time_features(spark, source),
        PICKUP_WEEKDAY,
        PICKUP_HOUR,
        avg_distance=DISTANCE,
        avg_duration_minutes=DURATION,
    )


def district_hourly_demand(spark: SparkSession, source: str) -> DataFrame:
    """Compute each district's hourly trip count, average fare, share of trips and peak flag.

    Trips are pre-aggregated by zone before the zone join to avoid skew from busy zones. Ties for
    the peak go to the earliest hour.
    """
    zones = read_table(spark, source, ZONES, (ZONE_ID, DISTRICT))
    by_zone = (
        _read_trips_with_time_features(spark, source)
        .groupBy(PICKUP_ZONE, PICKUP_HOUR)
        .agg(count("*").alias("trips"), F.sum(FARE).alias("fares"))
    )
    by_district = (
        with_district(by_zone, zones)
        .groupBy(DISTRICT, PICKUP_HOUR)
        .agg(
            F.sum("trips").alias(TRIP_COUNT),
            (F.sum("fares") / F.sum("trips")).alias(AVG_FARE),
        )
    )
    district_window = Window.partitionBy(DISTRICT)
    return by_district.withColumns(
        {
            "district_share": col(TRIP_COUNT) / F.sum(TRIP_COUNT).over(district_window),
            "is_peak": row_number().over(
                district_window.orderBy(desc(TRIP_COUNT), PICKUP_HOUR)
            )
            == 1,
        }
    )


def top_routes_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """List the ten busiest routes of each hour of the day; ties go to the lower zone ids."""
    zones = read_table(spark, source, ZONES, (ZONE_ID, ZONE_NAME))
    routes = aggregate_demand(
        _read_trips_with_time_features(spark, source),
        PICKUP_HOUR,
        *ROUTE_KEY,
        avg_distance=DISTANCE,
    )
    top_routes = top_per_group(
        routes, [PICKUP_HOUR], [desc(TRIP_COUNT), *ROUTE_KEY], TOP_ROUTES, "route_rank"
    )
    name_columns = {PICKUP_ZONE: "pickup_zone", DROPOFF_ZONE: "dropoff_zone"}
    for id_column, name_column in name_columns.items():
        top_routes = with_zone_attribute(
            top_routes, zones, id_column, ZONE_NAME, name_column
        )
    return top_routes.select(
        PICKUP_HOUR,
        "route_rank",
        *ROUTE_KEY,
        *name_columns.values(),
        TRIP_COUNT,
        AVG_FARE,
        "avg_distance",
    )


def demand_disruptions(spark: SparkSession, source: str) -> DataFrame:
    """Find runs of consecutive hours with unusually low or high demand for their weekday and hour.

    Storms, events and gaps in the data show up here. Hours without trips count as zero on all dates
    that have pickups within a week on both sides.
    """
    return timeline.detect_disruptions(filter_valid_trips(read_trips(spark, source)))


def trips_in_progress(spark: SparkSession, source: str) -> DataFrame:
    """Compute peak concurrent trips and busy minutes per hour, to show how many cabs are needed.

    A trip is active from its pickup (inclusive) to its dropoff (exclusive).
    """
    return timeline.compute_trips_in_progress(
        filter_valid_trips(read_trips(spark, source))
    )


def forecast_zone_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    start: date = FORECAST_START,
) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the two weeks from ``start``.

    The model is trained only on earlier trips. Results are written to ``zone_forecasts``. The RMSE
    of the forecast and of the baseline (the mean of the last four weeks) is logged and written to
    ``forecast_report``.
    """
    zones = read_table(spark, source, ZONES, [ZONE_ID])
    pickups = forecast.count_hourly_pickups(
        filter_valid_trips(read_trips(spark, source))
    )
    folder = resolve_output_folder(spark, output)
    first_hour = forecast.first_hour_of(start)
    horizon = explode(sequence(lit(first_hour), lit(first_hour + FORECAST_HOURS - 1)))
    zone_hours = zones.select(ZONE_ID, horizon.alias(forecast.HOUR))
    actual = zone_hours.join(pickups, zone_hours.columns, "left").fillna(
        {TRIP_COUNT: 0}
    )
    predicted = forecast.DemandForecast.fit(pickups, zones, first_hour).predict(actual)

    hour_start = time_of_hour_number(col(forecast.HOUR)).alias(timeline.HOUR_START)
    prediction_columns = ("forecast", "baseline")
    comparison = forecast.with_baseline(predicted, pickups, first_hour)
    forecasts = write_table(
        comparison.select(ZONE_ID, hour_start, TRIP_COUNT, *prediction_columns),
        f"{folder}/zone_forecasts",
    )
    rmse_exprs = (
        expr(f"sqrt(avg(pow({name} - {TRIP_COUNT}, 2))) {name}_rmse")
        for name in prediction_columns
    )
    report = forecasts.agg(*rmse_exprs).first().asDict()
    Journal(spark, f"{folder}/forecast_report").append(
        {"start": start.isoformat(), **report}
    )
    _log.info("Zone demand forecast from %s: %s", start, report)
    return forecasts.drop("baseline")
