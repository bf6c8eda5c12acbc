"""Clean raw trip records for use in charts and models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterline.columns import DROPPED_COLUMNS, PASSENGERS, RATE_CODE, REQUIRED_COLUMNS
from meterline.functions.times import time_features
from meterline.functions.trips import has_standard_rate, is_in_chart_range, is_valid
from meterline.operators.imputation import (
    FillValues,
    compute_column_mode,
    known_for_cleaning,
)
from meterline.sources.tables import require_columns


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with both timestamps, both zones and a finite, positive fare and distance.

    These are exactly the rows of the cleaned table, so a job that uses no imputed columns can call
    this directly and skip computing fill values.
    """
    return trips.where(is_valid())


def filter_chart_range(trips: DataFrame) -> DataFrame:
    """Keep valid trips whose fare and distance are within the chart range."""
    return trips.where(is_valid() & is_in_chart_range())


def with_time_features(trips: DataFrame) -> DataFrame:
    """Add duration, pickup hour and pickup weekday."""
    return trips.withColumns(time_features())


def clean(trips: DataFrame, fills: FillValues | None = None) -> DataFrame:
    """Reject invalid trips, drop unused columns, impute missing values and add time features.

    Duplicates and zero or negative durations are kept. Unknown columns pass through, mean-imputed
    if numeric. If ``fills`` is omitted, fill values are computed from ``trips``; otherwise this is
    a stateless row-level transformation that also works on streaming DataFrames.
    """
    require_columns(trips, REQUIRED_COLUMNS)
    fills = fills or FillValues.for_cleaning(trips)
    imputed = fills.fill(
        filter_valid_trips(trips).drop(*DROPPED_COLUMNS), known_for_cleaning
    )
    passenger_casts = {
        name: col(name).try_cast("int")
        for name in imputed.columns
        if name.lower() == PASSENGERS
    }
    return with_time_features(imputed.withColumns(passenger_casts))


def get_default_rate_code(trips: DataFrame) -> float | None:
    """Return the most frequent rate code in ``trips``, used by cleaning to impute missing ones."""
    return compute_column_mode(trips, RATE_CODE)


def filter_standard_rate_trips(
    trips: DataFrame, default_rate: float | None
) -> DataFrame:
    """Keep valid standard-rate trips, treating a missing rate code as ``default_rate``."""
    return trips.where(is_valid() & has_standard_rate(default_rate))
