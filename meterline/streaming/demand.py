"""Streaming demand and fare aggregations over valid trips from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterline.columns import (
    FARE,
    PICKUP_DATE,
    PICKUP_TIME,
    PICKUP_ZONE,
    RECEIVED_AT,
    RECEIVED_DATE,
    TRIP_COUNT,
    TRIP_ID,
    VERSION_KEY,
)
from meterline.functions.times import date_of, follows_within, hour_start, minute_number
from meterline.functions.trips import is_fare_in_chart_range
from meterline.operators.cleaning import filter_valid_trips
from meterline.operators.combining import union_all
from meterline.operators.demand import (
    AVG_FARE,
    DISTRICT,
    ZONE_ID,
    aggregate_hourly_demand,
    with_district,
)
from meterline.operators.order_statistics import fare_center
from meterline.operators.tally import WEIGHT, FrequencyTable
from meterline.operators.upserts import insert_new, filter_new_records
from meterline.sources.stored_table import StoredTable
from meterline.sources.streams import AVAILABLE_NOW, Pace, read_stream
from meterline.sources.tables import TRIP_FEED, ZONES, read_table
from meterline.sources.workspace import cached, resolve_output_folder
from meterline.streaming.sinks import SMALL_STATE_SETTINGS, Sinks

TIMELY_HOURS = 24
WINDOW_START = "window_start"

_FARE_TOTAL = "fare_total"
_MINUTE = "received_minute"


def stream_hourly_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Keep trips and average fare by hour of the day current in ``feed_hourly_demand``.

    The state is 24 rows, so it needs no watermark and every record counts, however late.
    """
    totals = aggregate_hourly_demand(
        filter_valid_trips(read_stream(spark, source, TRIP_FEED, pace))
    )
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/feed_hourly_demand"
    )
    with Sinks(spark, pace) as sinks:
        sinks.update(totals, "complete", table, table.replace, SMALL_STATE_SETTINGS)
    return table.read()


def stream_zone_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count deduplicated trip records per pickup zone and one-hour window in ``zone_windows``.

    Records received before pickup, or more than a day after it, go to ``untimely_trips``. The rest
    are tracked in ``timely_trips``, and each micro-batch adds only unseen records to the totals.
    There is no watermark, so meter clock skew and out-of-order files cannot cause dropped rows, and
    windows that are still open are included.
    """
    folder = resolve_output_folder(spark, output)
    trips = filter_valid_trips(read_stream(spark, source, TRIP_FEED, pace))
    is_timely = follows_within(RECEIVED_AT, PICKUP_TIME, TIMELY_HOURS)
    untimely_table = StoredTable(spark, f"{folder}/untimely_trips", [RECEIVED_DATE])
    timely_table = StoredTable(spark, f"{folder}/timely_trips", [RECEIVED_DATE])
    windows_table = StoredTable(spark, f"{folder}/zone_windows", [PICKUP_DATE])

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = batch_df.withColumn(RECEIVED_DATE, date_of(RECEIVED_AT))
        insert_new(
            untimely_table,
            batch_df.where(~is_timely).dropDuplicates(VERSION_KEY),
            VERSION_KEY,
            [TRIP_ID],
        )
        tracking_columns = (
            *VERSION_KEY,
            RECEIVED_DATE,
            minute_number(RECEIVED_AT).alias(_MINUTE),
        )
        timely_trips = (
            batch_df.where(is_timely)
            .select(*tracking_columns, PICKUP_TIME, PICKUP_ZONE, FARE)
            .distinct()
        )
        batch_number = timely_table.properties.get("batches", 0) + 1
        with cached(
            filter_new_records(
                timely_table, timely_trips, VERSION_KEY, [TRIP_ID, _MINUTE]
            )
        ) as new_trips:
            # Avoid double-counting when a batch is replayed after a failure between the two writes.
            if windows_table.properties.get("batches") != batch_number:
                windows_table.properties["batches"] = batch_number
                _update_window_totals(windows_table, new_trips)
            timely_table.properties["batches"] = batch_number
            timely_table.append(
                timely_table.clustered(new_trips.drop(PICKUP_TIME, PICKUP_ZONE, FARE))
            )

    with Sinks(spark, pace) as sinks:
        sinks.update(trips, "append", windows_table, process_batch)
    return windows_table.read().select(WINDOW_START, PICKUP_ZONE, TRIP_COUNT, AVG_FARE)


def _update_window_totals(table: StoredTable, trips: DataFrame) -> None:
    """Merge ``trips`` into the totals by hour and zone, rewriting the affected date partitions."""
    increments = trips.select(
        hour_start(PICKUP_TIME).alias(WINDOW_START),
        PICKUP_ZONE,
        date_of(PICKUP_TIME).alias(PICKUP_DATE),
        lit(1).alias(TRIP_COUNT),
        col(FARE).alias(_FARE_TOTAL),
    )
    existing_totals = (
        [table.read(table.partitions_of(increments))] if table.exists else []
    )
    totals = (
        union_all([increments, *existing_totals])
        .groupBy(WINDOW_START, PICKUP_ZONE, PICKUP_DATE)
        .agg(*(F.sum(name).alias(name) for name in (TRIP_COUNT, _FARE_TOTAL)))
        .withColumn(AVG_FARE, col(_FARE_TOTAL) / col(TRIP_COUNT))
    )
    table.replace_partitions(table.clustered(totals))


def stream_fare_center(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the mean, median and mode of fares per district in ``district_fare_center``.

    Only fares up to 100 dollars are included. The state is a frequency table by district and fare,
    so the statistics are exact and the state grows only with the number of distinct fares.
    """
    zones = read_table(spark, source, ZONES, (ZONE_ID, DISTRICT))
    trips = filter_valid_trips(read_stream(spark, source, TRIP_FEED, pace)).where(
        is_fare_in_chart_range()
    )
    fare_counts = (
        with_district(trips, zones)
        .groupBy(DISTRICT, FARE)
        .agg(count("*").alias(WEIGHT))
    )
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/district_fare_center"
    )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as frequencies:
            table.replace(
                fare_center(
                    FrequencyTable(frequencies, frequencies.count()), [DISTRICT]
                )
            )

    with Sinks(spark, pace) as sinks:
        sinks.update(fare_counts, "complete", table, write_batch)
    return table.read()
