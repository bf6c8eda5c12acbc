"""Validation rules and filter predicates for trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from meterline import settings
from meterline.columns import (
    DISTANCE,
    DROPOFF_TIME,
    DROPOFF_ZONE,
    FARE,
    PICKUP_TIME,
    PICKUP_ZONE,
    RATE_CODE,
    TRIP_ID,
)
from meterline.functions.times import duration_minutes
from meterline.functions.values import double_sql, finite, is_positive_sql

_VALID_FARE_SQL = is_positive_sql(FARE)
_VALID_DISTANCE_SQL = is_positive_sql(DISTANCE)
_HAS_TIMES_SQL = f"({PICKUP_TIME} IS NOT NULL AND {DROPOFF_TIME} IS NOT NULL)"
# Some source schemas store zone ids as floating-point numbers, with NaN for missing values.
_HAS_ZONES_SQL = (
    f"({PICKUP_ZONE} IS NOT NULL AND {DROPOFF_ZONE} IS NOT NULL"
    f" AND NOT isnan({PICKUP_ZONE}) AND NOT isnan({DROPOFF_ZONE}))"
)
_FARE_IN_CHART_RANGE_SQL = f"{FARE} <= {double_sql(settings.CHART_FARE_LIMIT)}"
_DISTANCE_IN_CHART_RANGE_SQL = (
    f"{DISTANCE} < {double_sql(settings.CHART_DISTANCE_LIMIT)}"
)


def get_id_columns(trips: DataFrame) -> list[str]:
    """Return the trip id column name in a list, or an empty list if the input has none."""
    return [name for name in trips.columns if name.lower() == TRIP_ID]


def has_positive_amounts() -> Column:
    """True where fare and distance are both finite and positive; never null."""
    return expr(f"{_VALID_FARE_SQL} AND {_VALID_DISTANCE_SQL}")


def is_complete() -> Column:
    """True where both timestamps and both zones are present; never null."""
    return expr(f"{_HAS_TIMES_SQL} AND {_HAS_ZONES_SQL}")


def is_valid() -> Column:
    """True where the trip passes all validation rules used in cleaning; never null."""
    return has_positive_amounts() & is_complete()


def rejection_reason() -> Column:
    """Return the first validation rule a trip fails, or null for a valid trip."""
    return expr(f"""CASE WHEN NOT {_VALID_FARE_SQL} THEN 'bad_fare'
            WHEN NOT {_VALID_DISTANCE_SQL} THEN 'bad_distance'
            WHEN NOT {_HAS_TIMES_SQL} THEN 'missing_time'
            WHEN NOT {_HAS_ZONES_SQL} THEN 'missing_location' END""")


def is_fare_in_chart_range() -> Column:
    """True where the fare is within the range of the fare charts."""
    return expr(_FARE_IN_CHART_RANGE_SQL)


def is_in_chart_range() -> Column:
    """True where fare and distance are both within the range of the distance-fare chart."""
    return expr(f"{_FARE_IN_CHART_RANGE_SQL} AND {_DISTANCE_IN_CHART_RANGE_SQL}")


def has_plausible_duration() -> Column:
    """True where the duration is usable as a model feature: positive and within the maximum."""
    duration = duration_minutes()
    return (duration > 0) & (duration <= settings.MAX_DURATION_MINUTES)


def rate_code(default_rate: float | None) -> Column:
    """Return the trip's rate code, or ``default_rate`` if it is missing."""
    return coalesce(finite(RATE_CODE), lit(default_rate))


def has_standard_rate(default_rate: float | None = None) -> Column:
    """True for the standard rate code, treating a missing code as ``default_rate``."""
    code = col(RATE_CODE) if default_rate is None else rate_code(default_rate)
    return code == settings.STANDARD_RATE_CODE
