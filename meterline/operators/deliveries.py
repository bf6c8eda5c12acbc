"""Idempotent loading of trip deliveries into stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    trunc,
    unix_micros,
)

from meterline.columns import FARE, PICKUP_TIME, RECEIVED_AT, RECEIVED_DATE
from meterline.functions.times import date_of, day_number, is_on_days
from meterline.functions.trips import is_valid
from meterline.operators.cleaning import filter_valid_trips
from meterline.operators.combining import union_all
from meterline.operators.layouts import merge_schemas, align_to_schema
from meterline.sources.stored_table import StoredTable
from meterline.sources.workspace import materialize

SOURCE = "source"
PICKUP_MONTH = "pickup_month"


class CombinedTrips:
    """A table of valid trips from multiple sources, partitioned by source and pickup month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, [SOURCE, PICKUP_MONTH])

    def load(self, sources: Mapping[str, DataFrame]) -> None:
        """Overwrite the partitions of the given sources. Missing values are not imputed.

        Other sources' files are rewritten only if a column type has to be widened.
        Deliveries are roughly ordered by time, so rows are written without a shuffle.
        """
        month = trunc(date_of(PICKUP_TIME), "month")
        source_dfs = [
            filter_valid_trips(trips).withColumns(
                {SOURCE: lit(name), PICKUP_MONTH: month}
            )
            for name, trips in sources.items()
        ]
        existing_dfs = [self.table.read()] if self.table.exists else []
        schema = merge_schemas(df.schema for df in existing_dfs + source_dfs)
        for df in existing_dfs:
            if any(
                field.dataType != schema[field.name].dataType for field in df.schema
            ):
                source_dfs.append(df.where(~col(SOURCE).isin(*sources)))
        combined = union_all(align_to_schema(df, schema) for df in source_dfs)
        self.table.replace_partitions(combined, emptied=sources)

    def read(self) -> DataFrame:
        """Return all stored trips with the merged schema of all sources."""
        return self.table.read()


class DailyFeedLoader:
    """Loads valid feed records partitioned by received date and tracks loaded dates in a ledger.

    Each date's rows are written before its ledger entry. If a run fails in between, the next run
    treats the date as pending and overwrites its partition, so no rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, trips_path: str, ledger_path: str) -> None:
        self.trips = StoredTable(spark, trips_path, [RECEIVED_DATE])
        self.ledger = StoredTable(spark, ledger_path)

    def append(self, feed: DataFrame) -> None:
        """Load the dates not yet in the ledger. ``feed`` must be read from a file source."""
        ledger_dfs = [self.ledger.read()] if self.ledger.exists else []
        pending = _filter_unloaded_days(feed, *ledger_dfs) if ledger_dfs else feed
        pending = pending.withColumn(RECEIVED_DATE, date_of(RECEIVED_AT))
        source_counts, num_days = materialize(
            pending.groupBy(RECEIVED_DATE).agg(
                count("*").alias("rows_read"),
                count_if(~is_valid()).alias("rows_rejected"),
            )
        )
        if ledger_dfs and not num_days:
            return
        partitions = self.trips.partitions_of(source_counts)
        self.trips.replace_partitions(filter_valid_trips(pending), emptied=partitions)
        self.ledger.replace(
            union_all(
                [
                    *ledger_dfs,
                    _build_ledger_entries(source_counts, self.trips.read(partitions)),
                ]
            )
        )


def _filter_unloaded_days(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep rows received on dates missing from ``ledger``, which has one row per calendar day.

    Spark cannot prune Parquet row groups on a TIMESTAMP_NTZ column. Instead, a scan of that column
    finds the oldest file with a pending row, and older files are excluded from the full scans.
    """
    loaded_days = [
        day for (day,) in ledger.select(day_number(RECEIVED_DATE)).dropna().collect()
    ]
    pending = feed.where(~is_on_days(RECEIVED_AT, loaded_days))
    file_mtime = unix_micros("_metadata.file_modification_time")
    [(min_mtime,)] = pending.agg(F.min(file_mtime)).collect()
    return pending.where(file_mtime >= lit(min_mtime))


def _build_ledger_entries(
    source_counts: DataFrame, loaded_trips: DataFrame
) -> DataFrame:
    """Join each date's source row counts with statistics on the rows actually loaded."""
    load_stats = loaded_trips.groupBy(RECEIVED_DATE).agg(
        count("*").alias("rows_loaded"),
        count_distinct(date_of(PICKUP_TIME)).alias("pickup_days"),
        F.sum(FARE).alias("fare_total"),
    )
    return (
        source_counts.join(load_stats, RECEIVED_DATE, "left")
        .select(
            RECEIVED_DATE,
            "rows_read",
            "rows_loaded",
            "rows_rejected",
            "pickup_days",
            "fare_total",
        )
        .fillna(0)
    )
