"""Histograms and summary statistics for fares and other trip measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from meterline import settings
from meterline.columns import (
    DISTANCE,
    DURATION,
    FARE,
    PICKUP_HOUR,
    PICKUP_ZONE,
    REQUIRED_COLUMNS,
    TIP,
    TOTAL,
    TRIP_COUNT,
)
from meterline.functions.draws import is_sampled
from meterline.functions.trips import is_fare_in_chart_range
from meterline.functions.values import finite
from meterline.operators import charts
from meterline.operators.cleaning import (
    filter_chart_range,
    filter_valid_trips,
    with_time_features,
)
from meterline.operators.combining import limit_partitions
from meterline.operators.distributions import (
    compute_distribution_shift,
    compute_histograms,
)
from meterline.operators.order_statistics import ROWS, fare_center, approx_quantiles
from meterline.operators.tally import COPY_INDEX, FrequencyTable
from meterline.sources.tables import LATER_TRIPS, TRIP_FEED, read_table, read_trips

SAMPLE_COUNT = "sample_count"
HISTOGRAM_MEASURES = (DISTANCE, DURATION, TIP, TOTAL)
PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _sample_fares(spark: SparkSession, source: str) -> DataFrame:
    fares = FrequencyTable.of(
        filter_valid_trips(read_trips(spark, source)), FARE
    ).numbered_rows()
    return fares.where(is_sampled([FARE, COPY_INDEX], settings.HISTOGRAM_SEED))


def fare_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 50-bin fare histogram over all valid trips."""
    return charts.fare_distribution(filter_valid_trips(read_trips(spark, source)))


def fare_histogram_0_100(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 50-bin histogram of fares up to $100, with their mean, median and mode.

    The bins span the observed fare range, not the full range from 0 to 100.
    """
    return charts.charted_fare_distribution(
        filter_valid_trips(read_trips(spark, source))
    )


def sampled_all_fares_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 50-bin fare histogram on a seeded 10% sample, with no upper fare limit."""
    bins = charts.fare_distribution(_sample_fares(spark, source))
    return bins.withColumnRenamed(TRIP_COUNT, SAMPLE_COUNT)


def sampled_fare_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute the histogram, mean, median and mode of fares up to $100 on a seeded 10% sample."""
    bins = charts.charted_fare_distribution(_sample_fares(spark, source))
    return bins.withColumnRenamed(TRIP_COUNT, SAMPLE_COUNT)


def numeric_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute 50-bin histograms of distance, duration, tip and total for trips in the chart range.

    Missing values are excluded rather than imputed.
    """
    trips = with_time_features(
        filter_chart_range(read_trips(spark, source, (*REQUIRED_COLUMNS, TIP, TOTAL)))
    )
    values = trips.select(*(finite(name).alias(name) for name in HISTOGRAM_MEASURES))
    frequencies = FrequencyTable.of_each(values, *HISTOGRAM_MEASURES)
    binned = compute_histograms(
        frequencies, HISTOGRAM_MEASURES, settings.HISTOGRAM_BINS
    )
    return binned.withColumnRenamed(ROWS, "value_count")


def fare_center_by_zone(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact mean, median and mode of fares up to $100 per pickup zone."""
    trips = filter_valid_trips(read_trips(spark, source)).where(
        is_fare_in_chart_range()
    )
    return fare_center(FrequencyTable.of(trips, PICKUP_ZONE, FARE), [PICKUP_ZONE])


def approx_fare_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate five fare percentiles per pickup zone and hour, with at most 1% rank error."""
    trips = with_time_features(filter_valid_trips(read_trips(spark, source)))
    percentiles = (
        limit_partitions(trips)
        .groupBy(PICKUP_ZONE, PICKUP_HOUR)
        .agg(
            count("*").alias(TRIP_COUNT),
            approx_quantiles(FARE, PERCENTILES.values()).alias("fares"),
        )
    )
    percentile_columns = {
        name: col("fares")[index] for index, name in enumerate(PERCENTILES)
    }
    return percentiles.withColumns(percentile_columns).drop("fares")


def fare_distribution_shift(spark: SparkSession, source: str) -> DataFrame:
    """Measure fare and distance drift in the later datasets, using raw trips as the baseline."""
    later_datasets = {
        name: filter_valid_trips(read_table(spark, source, name, REQUIRED_COLUMNS))
        for name in (TRIP_FEED, LATER_TRIPS)
    }
    return compute_distribution_shift(
        filter_valid_trips(read_trips(spark, source)), later_datasets, [FARE, DISTANCE]
    )
