"""Incremental loading of new batches and amendments into trip tables and summaries.

All of these jobs can be interrupted at any point and safely rerun with the same ``output``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from meterline.columns import (
    DISTANCE,
    FARE,
    PASSENGERS,
    RECEIVED_AT,
    REQUIRED_COLUMNS,
    TRIP_COUNT,
    TRIP_ID,
)
from meterline.functions.values import finite
from meterline.operators.amendments import (
    AMENDMENT_COLUMNS,
    AmendableTrips,
    DemandSummary,
)
from meterline.operators.deliveries import (
    PICKUP_MONTH,
    SOURCE,
    CombinedTrips,
    DailyFeedLoader,
)
from meterline.operators.demand import AVG_FARE
from meterline.sources.tables import (
    LATER_TRIPS,
    RAW_TRIPS,
    TRIP_AMENDMENTS,
    TRIP_FEED,
    read_table,
    read_trips,
)
from meterline.sources.workspace import resolve_output_folder


def combine_trip_layouts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load all three trip datasets into ``combined_trips`` and aggregate by source and month."""
    combined = CombinedTrips(
        spark, f"{resolve_output_folder(spark, output)}/combined_trips"
    )
    table_names = (RAW_TRIPS, TRIP_FEED, LATER_TRIPS)
    combined.load(
        {
            name: read_table(spark, source, name, REQUIRED_COLUMNS)
            for name in table_names
        }
    )
    trips = combined.read()
    optional_columns = {"avg_passengers": PASSENGERS, "avg_bags": "bag_count"}
    return trips.groupBy(SOURCE, PICKUP_MONTH).agg(
        count("*").alias(TRIP_COUNT),
        avg(FARE).alias(AVG_FARE),
        avg(DISTANCE).alias("avg_distance"),
        *(
            avg(finite(column) if column in trips.columns else lit(None)).alias(name)
            for name, column in optional_columns.items()
        ),
    )


def load_feed_by_day(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Idempotently append daily feed batches to ``loaded_trips`` and return ``load_ledger``."""
    folder = resolve_output_folder(spark, output)
    loader = DailyFeedLoader(spark, f"{folder}/loaded_trips", f"{folder}/load_ledger")
    loader.append(
        read_table(spark, source, TRIP_FEED, (RECEIVED_AT, *REQUIRED_COLUMNS))
    )
    return loader.ledger.read()


def merge_amendments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge vendor amendments (updates, deletes and inserts) into ``amended_trips``.

    The first run creates the table from the raw trips, which are never modified. Later runs
    write only new amendments. Read the table with ``AmendableTrips.read``.
    """
    amendments = read_table(spark, source, TRIP_AMENDMENTS, AMENDMENT_COLUMNS)
    trips = AmendableTrips(
        spark, f"{resolve_output_folder(spark, output)}/amended_trips"
    )
    if not trips.originals.exists:
        trips.create(read_trips(spark, source, [TRIP_ID]))
    trips.merge(amendments)
    return trips.read()


def refresh_demand_after_amendments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply amendments to the ``demand_by_date`` table, rewriting only the affected dates."""
    trips = read_trips(spark, source, (TRIP_ID, *REQUIRED_COLUMNS))
    amendments = read_table(
        spark, source, TRIP_AMENDMENTS, (*AMENDMENT_COLUMNS, *REQUIRED_COLUMNS)
    )
    summary = DemandSummary(
        spark, f"{resolve_output_folder(spark, output)}/demand_by_date"
    )
    if not summary.table.exists:
        summary.create(trips)
    summary.refresh(trips, amendments)
    return summary.read()
