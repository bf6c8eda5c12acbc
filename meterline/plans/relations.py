"""Relationships between fare, distance and other measures for trips in the chart range."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from meterline import settings
from meterline.columns import (
    DISTANCE,
    DURATION,
    FARE,
    PASSENGERS,
    RATE_CODE,
    REQUIRED_COLUMNS,
    TIP,
    TOLLS,
    TOTAL,
    TRIP_COUNT,
)
from meterline.functions import lines
from meterline.functions.trips import rate_code
from meterline.operators import charts
from meterline.operators.cleaning import (
    filter_chart_range,
    get_default_rate_code,
    filter_valid_trips,
    with_time_features,
)
from meterline.operators.demand import AVG_FARE
from meterline.operators.relations import pairwise_correlations
from meterline.sources.tables import read_trips

STORED_MEASURES = (FARE, PASSENGERS, TIP, TOLLS, TOTAL, DISTANCE)
GRID_CELLS = 50


def distance_fare_relation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distance-fare correlation and the trend line with its endpoints."""
    return charts.trend_line(filter_valid_trips(read_trips(spark, source)))


def trend_by_rate_code(spark: SparkSession, source: str) -> DataFrame:
    """Compute the trend line and correlation per rate code to identify distance-based rates."""
    trips = read_trips(spark, source, (*REQUIRED_COLUMNS, RATE_CODE))
    by_rate_code = filter_chart_range(trips).groupBy(
        rate_code(get_default_rate_code(trips)).alias(RATE_CODE)
    )
    moments = col("moments")
    return by_rate_code.agg(lines.line_moments(DISTANCE, FARE).alias("moments")).select(
        RATE_CODE,
        moments.n.alias(TRIP_COUNT),
        moments.mean_y.alias(AVG_FARE),
        lines.correlation(moments).alias("correlation"),
        *lines.fitted_line(moments),
    )


def trend_confidence_band(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the fare trend line and its 95% confidence band at 100 distances."""
    return charts.compute_trend_band(filter_valid_trips(read_trips(spark, source)))


def scatter_sample(spark: SparkSession, source: str) -> DataFrame:
    """Sample 10% of the trips for the scatter plot, deterministically across file layouts."""
    return charts.sample_scatter_points(filter_valid_trips(read_trips(spark, source)))


def sampled_trend_band(spark: SparkSession, source: str) -> DataFrame:
    """Compute the trend line and 95% confidence band on the same sample as the scatter plot."""
    return charts.compute_trend_band(scatter_sample(spark, source))


def _grid_cell_index(column: str, limit: float) -> Column:
    """Return the equal-width bin index over 0 to ``limit``; the last bin includes ``limit``."""
    return least((col(column) / (limit / GRID_CELLS)).cast("int"), lit(GRID_CELLS - 1))


def distance_fare_grid(spark: SparkSession, source: str) -> DataFrame:
    """Count trips in 2D bins of one mile by $2, for data too large for a scatter plot."""
    by_bin = filter_chart_range(read_trips(spark, source)).groupBy(
        _grid_cell_index(DISTANCE, settings.CHART_DISTANCE_LIMIT).alias("distance_bin"),
        _grid_cell_index(FARE, settings.CHART_FARE_LIMIT).alias("fare_bin"),
    )
    counts = by_bin.agg(count("*").alias(TRIP_COUNT))
    distance_bin_total = F.sum(TRIP_COUNT).over(Window.partitionBy("distance_bin"))
    return counts.withColumn("distance_share", col(TRIP_COUNT) / distance_bin_total)


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations of seven unimputed trip measures for feature selection."""
    trips = filter_chart_range(
        read_trips(spark, source, (*REQUIRED_COLUMNS, *STORED_MEASURES))
    )
    return pairwise_correlations(
        with_time_features(trips), (*STORED_MEASURES, DURATION)
    )
