"""Streaming jobs that incrementally update trip tables from the trip feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from meterline.columns import (
    DISTANCE,
    FARE,
    PICKUP_TIME,
    PICKUP_ZONE,
    RECEIVED_AT,
    TRIP_ID,
    VERSION_KEY,
)
from meterline.functions.trips import is_valid
from meterline.operators.cleaning import clean
from meterline.operators.imputation import FillValues
from meterline.operators.upserts import KeyedTable
from meterline.sources.stored_table import StoredTable
from meterline.sources.streams import AVAILABLE_NOW, Pace, read_stream
from meterline.sources.tables import TRIP_FEED, read_trips
from meterline.sources.workspace import resolve_output_folder
from meterline.streaming.sinks import Sinks, read_appended

VERSION_COUNT = "version_count"


def stream_clean_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean trips as they arrive and append them to ``cleaned_feed``.

    Missing values are imputed from the stored ``fill_values``. If none exist, they are computed
    from the raw trips before the stream starts, so all batches and restarts use the same values.
    """
    feed_df = read_stream(spark, source, TRIP_FEED, pace)
    output_dir = resolve_output_folder(spark, output)
    fill_values = FillValues.load(spark, f"{output_dir}/fill_values")
    if fill_values is None:
        fill_values = FillValues.for_cleaning(read_trips(spark, source))
        fill_values.save(spark, f"{output_dir}/fill_values")

    cleaned_df = clean(feed_df, fill_values)
    path = f"{output_dir}/cleaned_feed"
    with Sinks(spark, pace) as sinks:
        sinks.append(cleaned_df, path)
    return read_appended(cleaned_df, path)


def stream_latest_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each trip's latest version, valid or not, into ``current_trips``.

    Versions can arrive out of order and arbitrarily late, so streaming state would be unbounded.
    Instead, each batch is upserted into that ``KeyedTable`` without reading it. The narrow
    ``trip_versions`` table records the version keys, so duplicates do not inflate version counts.
    """
    output_dir = resolve_output_folder(spark, output)
    current_trips = KeyedTable(
        spark, f"{output_dir}/current_trips", [TRIP_ID], [RECEIVED_AT]
    )
    versions = StoredTable(spark, f"{output_dir}/trip_versions")

    def upsert_batch(batch_df: DataFrame) -> None:
        current_trips.upsert(batch_df)
        versions.append(
            batch_df.select(*VERSION_KEY), compact=lambda keys_df: keys_df.distinct()
        )

    with Sinks(spark, pace) as sinks:
        sinks.update(
            read_stream(spark, source, TRIP_FEED, pace),
            "append",
            versions,
            upsert_batch,
        )
    counts_df = (
        versions.read().distinct().groupBy(TRIP_ID).agg(count("*").alias(VERSION_COUNT))
    )
    columns = (
        *VERSION_KEY,
        PICKUP_TIME,
        PICKUP_ZONE,
        DISTANCE,
        FARE,
        is_valid().alias("is_valid"),
    )
    return current_trips.read().select(*columns).join(counts_df, TRIP_ID)
