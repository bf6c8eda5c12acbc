"""Demand time series: hourly anomaly detection and concurrent trip counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    median,
    min_by,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    when,
)

from meterline import settings
from meterline.columns import DROPOFF_TIME, PICKUP_TIME, TRIP_COUNT
from meterline.functions.times import hour_number, hour_start, time_of_hour_number
from meterline.operators.outliers import fence_bounds
from meterline.operators.tally import WEIGHT, FrequencyTable, running_total_name
from meterline.sources.workspace import materialize

HOUR_START = "hour_start"

_COVERAGE_DAYS = 6
_MINUTE_MICROS = 60_000_000
_HOUR_MICROS = 60 * _MINUTE_MICROS


def _count_hourly_pickups(trips: DataFrame) -> DataFrame:
    """Count pickups per ``hour``, zero-filled on dates with pickups within a week on both sides."""
    counts, _ = materialize(
        trips.groupBy(hour_number(PICKUP_TIME).alias("hour")).count()
    )
    day_offsets = explode(sequence(lit(-_COVERAGE_DAYS), lit(_COVERAGE_DAYS)))
    covered_days = (
        counts.select(floor(col("hour") / 24).alias("day"))
        .distinct()
        .withColumn("offset", day_offsets)
        .groupBy((col("day") + col("offset")).alias("day"))
        .agg(((F.min("offset") <= 0) & (F.max("offset") >= 0)).alias("is_covered"))
        .where("is_covered")
    )
    hours = covered_days.selectExpr(
        "explode(sequence(day * 24, day * 24 + 23)) AS hour"
    )
    return hours.join(counts, "hour", "left").fillna({"count": 0})


def detect_disruptions(trips: DataFrame) -> DataFrame:
    """Find runs of hours whose pickup counts are outside the IQR bounds for that weekday and hour.

    After the initial hourly aggregation, every DataFrame has at most one row per calendar hour.
    """
    hour_of_week_window = Window.partitionBy(pmod("hour", lit(7 * 24)))
    q1, q3 = (
        expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY count)").over(
            hour_of_week_window
        )
        for quantile in (0.25, 0.75)
    )
    lower, upper = fence_bounds(q1, q3)
    direction = when(col("count") < lower, "low").when(col("count") > upper, "high")
    run_id = col("hour") - row_number().over(
        Window.partitionBy("direction").orderBy("hour")
    )
    return (
        _count_hourly_pickups(trips)
        .withColumns(
            {"direction": direction, "usual": median("count").over(hour_of_week_window)}
        )
        .dropna(subset="direction")
        .withColumn("run", run_id)
        .groupBy("direction", "run")
        .agg(
            time_of_hour_number(F.min("hour")).alias("first_hour"),
            count("*").cast("int").alias("hour_count"),
            F.sum("count").alias(TRIP_COUNT),
            F.sum("usual").alias("usual_count"),
        )
        .select("first_hour", "hour_count", "direction", TRIP_COUNT, "usual_count")
    )


def _micros_from_pickup_hour(time_column: str) -> Column:
    elapsed = col(time_column).cast("timestamp_ntz") - hour_start(PICKUP_TIME)
    return (elapsed.cast("decimal(20, 6)") * 1_000_000).cast("bigint")


def compute_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Compute the active trips, busy minutes and peak concurrency for each hour.

    Each trip is split at hour boundaries into a start and an end event per hour, which makes hours
    independent. Events are summed by timestamp, and a running total, sliced for very busy hours,
    gives the number of concurrent trips. Meters left running for over three hours are ignored.
    """
    max_duration_micros = round(settings.MAX_DURATION_MINUTES * _MINUTE_MICROS)
    hour_offset = col("step") * _HOUR_MICROS
    deltas = (
        trips.select(
            hour_number(PICKUP_TIME).alias("hour"),
            _micros_from_pickup_hour(PICKUP_TIME).alias("on"),
            _micros_from_pickup_hour(DROPOFF_TIME).alias("off"),
        )
        .where((col("off") - col("on")).between(1, max_duration_micros))
        .withColumn("step", explode(expr(f"sequence(0, (off - 1) DIV {_HOUR_MICROS})")))
        .select(
            (col("hour") + col("step")).alias("hour"),
            stack(
                lit(2),
                *(greatest(col("on") - hour_offset, lit(0)), lit(1)),
                *(least(col("off") - hour_offset, lit(_HOUR_MICROS)), lit(-1)),
            ).alias("instant", "change"),
        )
        .groupBy("hour", "instant")
        .agg(
            F.sum("change").alias(WEIGHT), count_if(col("change") > 0).alias("arrivals")
        )
    )
    remaining_micros = (_HOUR_MICROS - col("instant")).cast("decimal(10, 0)")
    peak_micros = min_by("instant", struct(-col(running_total_name()), "instant"))
    peak_offset = peak_micros * expr("INTERVAL '0.000001' SECOND")
    concurrency = FrequencyTable.from_counts(deltas).running_totals(
        ["instant"], ["hour"]
    )
    return concurrency.groupBy(time_of_hour_number(col("hour")).alias(HOUR_START)).agg(
        F.sum("arrivals").alias("active_trips"),
        (F.sum(col(WEIGHT) * remaining_micros).cast("double") / _MINUTE_MICROS).alias(
            "busy_minutes"
        ),
        F.max(running_total_name()).alias("peak_trips"),
        (time_of_hour_number(F.min("hour")) + peak_offset).alias("peak_at"),
    )
