"""Column expressions for trip timestamps.

Timestamps without a time zone are treated as wall-clock times. They are never converted through
the session time zone, so results are consistent across clusters and daylight saving transitions.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    pmod,
    unix_date,
)

from meterline.columns import (
    DROPOFF_TIME,
    DURATION,
    PICKUP_HOUR,
    PICKUP_TIME,
    PICKUP_WEEKDAY,
)


def _whole_seconds_sql(time_col: str) -> str:
    # unix_timestamp truncates towards the epoch, so strip fractional seconds first for pre-1970
    # timestamps.
    fraction = f"make_dt_interval(0, 0, 0, extract(SECOND FROM {time_col}) % 1)"
    seconds = f"unix_timestamp({time_col})"
    return f"if({seconds} > 0, {seconds}, unix_timestamp({time_col} - {fraction}))"


def duration_minutes() -> Column:
    """Return minutes from pickup to dropoff, both truncated to seconds. May be zero or negative."""
    return expr(
        f"({_whole_seconds_sql(DROPOFF_TIME)} - {_whole_seconds_sql(PICKUP_TIME)}) / 60"
    )


def time_features() -> dict[str, Column]:
    """Return duration, pickup hour (0-23) and weekday (Sunday 1 to Saturday 7), keyed by name."""
    return {
        DURATION: duration_minutes(),
        PICKUP_HOUR: hour(PICKUP_TIME),
        PICKUP_WEEKDAY: dayofweek(PICKUP_TIME),
    }


def date_of(time_col: str) -> Column:
    """Cast the timestamp column to a date."""
    return col(time_col).cast("date")


def day_number(time_col: str) -> Column:
    """Convert the timestamp to whole days since the Unix epoch."""
    return unix_date(date_of(time_col))


def hour_number(time_col: str) -> Column:
    """Convert the timestamp to whole hours since the Unix epoch."""
    return day_number(time_col).cast("bigint") * 24 + hour(time_col)


def time_of_hour_number(epoch_hour: Column) -> Column:
    """Convert an ``hour_number`` to the timestamp at the start of that hour."""
    midnight = date_from_unix_date(floor(epoch_hour / 24).cast("int")).cast(
        "timestamp_ntz"
    )
    return midnight + make_dt_interval(hours=pmod(epoch_hour, lit(24)).cast("int"))


def minute_number(time_col: str) -> Column:
    """Convert the timestamp to whole minutes since the Unix epoch.

    Spark can skip Parquet row groups using min/max statistics on integers but not on TIMESTAMP_NTZ.
    """
    return hour_number(time_col) * 60 + minute(time_col)


def is_on_days(time_col: str, days: Collection[int]) -> Column:
    """True where the timestamp's ``day_number`` is in ``days``, expressed as range predicates."""

    def in_any_range(ranges: Sequence[tuple[int, int]]) -> Column:
        if len(ranges) > 1:
            return in_any_range(ranges[::2]) | in_any_range(ranges[1::2])
        start, end = (date_from_unix_date(lit(day)) for day in ranges[0])
        return (col(time_col) >= start) & (col(time_col) < end)

    unique_days = set(days)
    starts = sorted(day for day in unique_days if day - 1 not in unique_days)
    ends = sorted(day + 1 for day in unique_days if day + 1 not in unique_days)
    return (
        in_any_range(list(zip(starts, ends, strict=True)))
        if unique_days
        else lit(False)
    )


def hour_start(time_col: str) -> Column:
    """Truncate the timestamp to the hour."""
    return date_of(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return make_dt_interval(hours=lit(count))


def follows_within(end_col: str, start_col: str, max_hours: int) -> Column:
    """True where ``end_col`` is between 0 and ``max_hours`` after ``start_col``, inclusive."""
    start = col(start_col)
    return col(end_col).between(start, start + hours(max_hours))
