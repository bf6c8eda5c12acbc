"""Data for the standard charts, as DataFrames usable with any plotting tool.

Every function takes valid or cleaned trips and processes the full input. The two histograms can
also share a fare frequency table. Only the output of ``sample_scatter_points`` grows with the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterline import settings
from meterline.columns import DISTANCE, FARE, PICKUP_HOUR, TRIP_COUNT
from meterline.functions import lines
from meterline.functions.draws import content_key, is_sampled
from meterline.functions.trips import (
    is_fare_in_chart_range,
    get_id_columns,
    is_in_chart_range,
)
from meterline.functions.values import constant_doubles
from meterline.operators.demand import aggregate_hourly_demand
from meterline.operators.distributions import compute_histogram
from meterline.operators.order_statistics import fare_center
from meterline.operators.relations import confidence_band
from meterline.operators.tally import FrequencyTable


def _as_fare_tally(trips: DataFrame | FrequencyTable) -> FrequencyTable:
    return (
        trips if isinstance(trips, FrequencyTable) else FrequencyTable.of(trips, FARE)
    )


def fare_distribution(
    trips: DataFrame | FrequencyTable, bins: int = settings.HISTOGRAM_BINS
) -> DataFrame:
    """Return a histogram of all fares: ``bin``, ``bin_low``, ``bin_high`` and ``trip_count``."""
    return compute_histogram(_as_fare_tally(trips), FARE, bins, TRIP_COUNT)


def charted_fare_distribution(
    trips: DataFrame | FrequencyTable, bins: int = settings.HISTOGRAM_BINS
) -> DataFrame:
    """Return the ``fare_distribution`` of fares up to 100 dollars.

    Every row also includes the ``mean_fare``, ``median_fare`` and ``mode_fare`` of those fares.
    """
    fare_counts = _as_fare_tally(trips.where(is_fare_in_chart_range()))
    [fare_stats] = fare_center(fare_counts).drop(TRIP_COUNT).collect()
    return compute_histogram(fare_counts, FARE, bins, TRIP_COUNT).withColumns(
        constant_doubles(fare_stats.asDict())
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Return ``trip_count`` and ``avg_fare`` per ``pickup_hour`` with trips, ordered by hour."""
    return aggregate_hourly_demand(trips).orderBy(PICKUP_HOUR)


def trend_line(trips: DataFrame) -> DataFrame:
    """Return one row with the fare-on-distance regression and correlation in the chart range."""
    moments_df = trips.where(is_in_chart_range()).agg(
        lines.line_moments(DISTANCE, FARE).alias("moments")
    )
    moments = col("moments")
    return moments_df.select(
        moments.n.alias(TRIP_COUNT),
        lines.correlation(moments).alias("correlation"),
        *lines.fitted_line(moments),
        moments.min_x.alias("min_distance"),
        moments.max_x.alias("max_distance"),
    )


def compute_trend_band(
    trips: DataFrame, points: int = settings.BAND_POINTS
) -> DataFrame:
    """Compute ``fitted_fare`` and its 95% confidence band at evenly spaced distances.

    Only trips in the chart range are used.
    """
    freq_table = FrequencyTable.of(trips.where(is_in_chart_range()), DISTANCE, FARE)
    band = confidence_band(freq_table, DISTANCE, FARE, points)
    return band.withColumnsRenamed({"x": "distance", "fitted": "fitted_fare"})


def sample_scatter_points(
    trips: DataFrame,
    fraction: float = settings.SAMPLE_FRACTION,
    seed: int = settings.SCATTER_SEED,
) -> DataFrame:
    """Sample distance and fare from trips in the chart range, independent of file layout."""
    in_sample = is_sampled(content_key(trips), seed, fraction)
    return trips.where(is_in_chart_range() & in_sample).select(
        *get_id_columns(trips), DISTANCE, FARE
    )
