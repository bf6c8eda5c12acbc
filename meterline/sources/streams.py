"""Streaming Parquet file sources for the trip feed and fare quotes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterline.columns import (
    QUOTE_ID,
    QUOTED_AT,
    QUOTED_FARE,
    REQUIRED_COLUMNS,
    TRIP_ID,
    VERSION_KEY,
)
from meterline.errors import InputError
from meterline.sources import files
from meterline.sources.tables import FARE_QUOTES, TRIP_FEED, read_parquet, table_path

SCHEMAS = {
    TRIP_FEED: """
        trip_id bigint, received_at timestamp_ntz, vendorid bigint,
        tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        passenger_count double, trip_distance double, ratecodeid double,
        store_and_fwd_flag string, pulocationid bigint, dolocationid bigint, payment_type bigint,
        fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
        improvement_surcharge double, total_amount double, congestion_surcharge double,
        airport_fee double""",
    FARE_QUOTES: """
        quote_id bigint, trip_id bigint, quoted_at timestamp_ntz, estimator string,
        pulocationid bigint, dolocationid bigint, planned_distance double, quoted_fare double""",
}
_REQUIRED = {
    TRIP_FEED: (*VERSION_KEY, *REQUIRED_COLUMNS),
    FARE_QUOTES: (QUOTE_ID, TRIP_ID, QUOTED_AT, QUOTED_FARE),
}
_HIDDEN_FILES = "[_.]*"

# By default, Spark skips new files over a week older than the latest one, such as a moved backlog.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limits for a streaming job. By default, process available files and stop.

    Attributes:
        every: Keep running with this processing-time trigger interval, such as ``"1 minute"``.
        files_per_batch: Maximum number of files per micro-batch, processed oldest first.
        bytes_per_batch: Micro-batch size limit when ``files_per_batch`` is not set. At most one
            micro-batch is reprocessed after a restart.
    """

    every: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 2**30


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, source: str, table: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read a table from ``source`` as a stream with its declared schema.

    The schema of existing files is validated first, because a missing column would be read as
    null and cause every row to be silently rejected.
    """
    path = table_path(source, table)
    if not files.exists(spark, path):
        raise InputError(f"Input {path} does not exist")
    if not files.all_entries_match(spark, path, _HIDDEN_FILES):
        read_parquet(spark, path, _REQUIRED[table])
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", _MAX_FILE_AGE)
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", trigger.bytes_per_batch)
    if not files.is_folder(spark, path):
        # The file source requires a folder or glob pattern, so pass a single file as a glob.
        path = table_path(source, f"{{{table}}}")
    return reader.parquet(path)
