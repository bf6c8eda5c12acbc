"""Batch readers for the input tables.

A job's ``source`` is a folder with one ``<table>.parquet`` file or folder per table.
"""

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from meterline.columns import REQUIRED_COLUMNS
from meterline.errors import InputError
from meterline.sources import files
from meterline.sources.stored_table import StoredTable

RAW_TRIPS = "raw_trips"
TRIP_FEED = "trip_feed"
LATER_TRIPS = "later_trips"
TRIP_AMENDMENTS = "trip_amendments"
FARE_QUOTES = "fare_quotes"
ZONES = "zones"


def require_columns(
    df: DataFrame, required: Iterable[str], label: str = "The input"
) -> None:
    """Raise ``InputError`` listing any required columns missing from ``df``."""
    available_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in dict.fromkeys(required) if name not in available_columns
    ]
    if missing_columns:
        raise InputError(
            f"{label} lacks required columns: {', '.join(missing_columns)}"
        )


def table_path(source: str, table: str) -> str:
    """Return the path of ``table`` under ``source``."""
    return f"{source.rstrip('/')}/{table}.parquet"


def read_parquet(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read Parquet with an inferred schema, raising ``InputError`` on missing or invalid input."""
    try:
        df = spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        reason = (
            "cannot be read as Parquet"
            if files.exists(spark, path)
            else "does not exist"
        )
        raise InputError(f"Input {path} {reason}") from error
    require_columns(df, required, f"Input {path}")
    return df


def read_table(
    spark: SparkSession, source: str, table: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a table from ``source``."""
    return read_parquet(spark, table_path(source, table), required)


def read_trips(
    spark: SparkSession, source: str, required: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Read the raw trips from ``source``.

    For jobs that need no other table, ``source`` can also point directly to trip data: a path or
    glob ending in ``.parquet``, or a table stored by another job, such as the cleaned trips.
    """
    if source.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, source, required)
    table = StoredTable(spark, source)
    if not table.exists:
        return read_table(spark, source, RAW_TRIPS, required)
    trips = table.read()
    require_columns(trips, required, f"Input {source}")
    return trips
