"""Join the fare quote stream with the stream of completed trips.

The two streams are unioned, and each side of a micro-batch is joined with the stored rows of the
other side, pruned by time and trip ID range. Compared with Spark's stream-stream join, this is many
times faster on a backlog, spreads a skewed key (a trip with many quotes) over several tasks, and
needs no watermark that could drop rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, explode, isnotnull

from meterline.columns import (
    FARE,
    QUOTE_ID,
    QUOTED_AT,
    QUOTED_FARE,
    RECEIVED_AT,
    RESIDUAL,
    TRIP_ID,
)
from meterline.functions.times import date_of, follows_within, minute_number
from meterline.functions.values import is_finite
from meterline.operators.cleaning import filter_valid_trips
from meterline.operators.combining import broadcast_if_small, union_all, union_labelled
from meterline.operators.upserts import (
    insert_new,
    filter_new_records,
    build_range_filter,
)
from meterline.sources.stored_table import StoredTable
from meterline.sources.streams import AVAILABLE_NOW, Pace, read_stream
from meterline.sources.tables import FARE_QUOTES, TRIP_FEED
from meterline.sources.workspace import cached, resolve_output_folder
from meterline.streaming.sinks import Sinks

QUOTE_VALID_HOURS = 24

# Quotes and trips share one event schema, in which trips have a null quote ID.
_TIME = "time"
_AMOUNT = "amount"
_DAY = "day"
_MINUTE = "minute"
_SIDE = "side"
_EVENT_KEY = (TRIP_ID, QUOTE_ID, _TIME)
_BOUNDED = (TRIP_ID, _MINUTE)


def stream_quote_errors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each quote's error to ``quote_errors`` if its trip arrives within the next 24 hours.

    Every valid version of a trip can match, and duplicates count once. Either stream may run ahead.
    Processed events are stored in ``quotes_and_trips``, partitioned by day and join side.
    """
    folder = resolve_output_folder(spark, output)
    events_table = StoredTable(spark, f"{folder}/quotes_and_trips", [_DAY, _SIDE])
    errors_table = StoredTable(spark, f"{folder}/quote_errors", [_DAY])

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            filter_new_records(events_table, batch_df.distinct(), _EVENT_KEY, _BOUNDED)
        ) as new_events:
            # Write matches first: a failed batch is only reprocessed until its events are stored.
            insert_new(
                errors_table,
                _find_new_matches(new_events, events_table),
                [QUOTE_ID, RECEIVED_AT],
                [TRIP_ID],
            )
            events_table.append(events_table.clustered(new_events))

    with Sinks(spark, pace) as sinks:
        sinks.update(
            _read_events(spark, source, pace), "append", errors_table, process_batch
        )
    return errors_table.read().drop(_DAY)


def _read_events(spark: SparkSession, source: str, pace: Pace) -> DataFrame:
    """Read valid trips, and quotes with a trip ID and a finite fare, as one event stream."""
    quotes = (
        read_stream(spark, source, FARE_QUOTES, pace)
        .where(isnotnull(TRIP_ID) & is_finite(QUOTED_FARE))
        .select(TRIP_ID, QUOTED_AT, QUOTED_FARE, QUOTE_ID)
        .toDF(TRIP_ID, _TIME, _AMOUNT, QUOTE_ID)
    )
    trips = (
        filter_valid_trips(read_stream(spark, source, TRIP_FEED, pace))
        .select(TRIP_ID, RECEIVED_AT, FARE)
        .toDF(TRIP_ID, _TIME, _AMOUNT)
    )
    events = union_labelled({"quote": quotes, "trip": trips}, _SIDE)
    return events.withColumns({_DAY: date_of(_TIME), _MINUTE: minute_number(_TIME)})


def _find_new_matches(new_events: DataFrame, events_table: StoredTable) -> DataFrame:
    """Return the matches in which the quote, the trip or both are new."""
    if not events_table.exists:
        return _join_quotes_to_trips(
            _select_quotes(new_events), _select_trips(new_events)
        )
    later_events, quote_count = _read_match_candidates(
        events_table, new_events.where(col(_SIDE) == "quote"), 1
    )
    earlier_events, trip_count = _read_match_candidates(
        events_table, new_events.where(col(_SIDE) == "trip"), -1
    )
    new_quotes = broadcast_if_small(_select_quotes(new_events), quote_count)
    new_quote_matches = _join_quotes_to_trips(
        new_quotes, _select_trips(union_all([later_events, new_events]))
    )
    new_trip_matches = _join_quotes_to_trips(
        _select_quotes(earlier_events),
        broadcast_if_small(_select_trips(new_events), trip_count),
    )
    return union_all([new_quote_matches, new_trip_matches])


def _read_match_candidates(
    events_table: StoredTable, events: DataFrame, direction: int
) -> tuple[DataFrame, int]:
    """Read stored rows up to a day after (``direction=1``) or before (``-1``) ``events``.

    Returns those rows and twice the row count of ``events``.
    """
    shifted_columns = {
        _DAY: date_add(_DAY, direction),
        _MINUTE: col(_MINUTE) + direction * QUOTE_VALID_HOURS * 60,
    }
    range_bounds = union_all([events, events.withColumns(shifted_columns)])
    counts_by_day = events_table.partitions_of(range_bounds)
    return events_table.read(counts_by_day).where(
        build_range_filter(range_bounds, _BOUNDED)
    ), sum(counts_by_day.values())


def _select_quotes(events: DataFrame) -> DataFrame:
    """Select quotes, exploded to one row for each of the two days on which the trip may arrive."""
    return events.where(col(_SIDE) == "quote").select(
        QUOTE_ID,
        TRIP_ID,
        col(_TIME).alias(QUOTED_AT),
        col(_AMOUNT).alias(QUOTED_FARE),
        explode(array(_DAY, date_add(_DAY, 1))).alias(_DAY),
    )


def _select_trips(events: DataFrame) -> DataFrame:
    return events.where(col(_SIDE) == "trip").select(
        TRIP_ID, col(_TIME).alias(RECEIVED_AT), col(_AMOUNT).alias(FARE), _DAY
    )


def _join_quotes_to_trips(quotes: DataFrame, trips: DataFrame) -> DataFrame:
    residual = (col(FARE) - col(QUOTED_FARE)).alias(RESIDUAL)
    return (
        quotes.join(trips, [TRIP_ID, _DAY])
        .where(follows_within(RECEIVED_AT, QUOTED_AT, QUOTE_VALID_HOURS))
        .select(QUOTE_ID, RECEIVED_AT, TRIP_ID, QUOTED_FARE, FARE, residual, _DAY)
    )
