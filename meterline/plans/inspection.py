"""Schema inspection and data profiling of raw trips before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from meterline import settings
from meterline.columns import (
    DISTANCE,
    FARE,
    MODE_IMPUTED_COLUMNS,
    ROUTE_KEY,
    TIP,
    TOTAL,
    TRIP_COUNT,
    TRIP_ID,
)
from meterline.operators import profiling
from meterline.operators.imputation import get_numeric_columns
from meterline.operators.order_statistics import ROWS
from meterline.sources.stored_table import StoredTable
from meterline.sources.tables import read_trips
from meterline.sources.workspace import resolve_output_folder

FREQUENT_VALUE_COLUMNS = (FARE, TIP, TOTAL, DISTANCE, *ROUTE_KEY)
FREQUENT_VALUE_SHARE = 0.01


def inspect_trips(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the column names, data types and row count of the raw trips.

    No columns are required, so this works on data with an unknown schema. The first 20 records
    in sorted order are written to ``raw_preview``.
    """
    trips = read_trips(spark, source, required=())
    preview = StoredTable(spark, f"{resolve_output_folder(spark, output)}/raw_preview")
    preview.replace(profiling.stable_preview(trips))
    return profiling.describe_schema(trips)


def preview_trips(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 raw records with the lowest trip IDs, regardless of file layout."""
    return profiling.stable_preview(
        read_trips(spark, source, required=()), settings.PREVIEW_ROWS
    )


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the numeric columns to show what cleaning will need to reject or impute."""
    trips = read_trips(spark, source, required=())
    return profiling.profile_columns(
        trips, get_numeric_columns(trips, without=[TRIP_ID])
    )


def value_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Rank rate codes, payment types and passenger counts by frequency, flagging each mode."""
    trips = read_trips(spark, source, required=MODE_IMPUTED_COLUMNS)
    return profiling.rank_values_by_frequency(
        trips, MODE_IMPUTED_COLUMNS
    ).withColumnRenamed(ROWS, TRIP_COUNT)


def approx_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish categorical from continuous columns."""
    trips = read_trips(spark, source, required=())
    return profiling.estimate_distinct(trips, trips.columns)


def approx_frequent_values(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent amounts, distances and zones (1% threshold) to detect defaults or data skew."""
    trips = read_trips(spark, source, required=FREQUENT_VALUE_COLUMNS)
    return profiling.estimate_frequent(
        trips, FREQUENT_VALUE_COLUMNS, FREQUENT_VALUE_SHARE
    )
