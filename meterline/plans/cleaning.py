"""Jobs that clean and export trips, and report on rejected records and imputed values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, when

from meterline.columns import (
    AIRPORT_FEE,
    CONGESTION_SURCHARGE,
    DISTANCE,
    DROPOFF_TIME,
    FARE,
    MODE_IMPUTED_COLUMNS,
    PASSENGERS,
    PICKUP_TIME,
    PICKUP_ZONE,
    RATE_CODE,
    RECEIVED_AT,
    RECEIVED_DATE,
    REQUIRED_COLUMNS,
    TRIP_ID,
    VENDOR,
)
from meterline.errors import OutputError
from meterline.functions.times import date_of, hours
from meterline.functions.trips import is_valid, rejection_reason
from meterline.functions.values import all_of, is_finite
from meterline.operators.cleaning import clean, filter_valid_trips
from meterline.operators.imputation import (
    ImputationStats,
    FillValues,
    impute_by_group,
    get_imputable_columns,
    known_for_cleaning,
)
from meterline.operators.profiling import stable_preview
from meterline.session import run_concurrently
from meterline.sources import csv_export
from meterline.sources.frames import create_small_df
from meterline.sources.stored_table import StoredTable, write_table
from meterline.sources.tables import LATER_TRIPS, TRIP_FEED, read_table, read_trips
from meterline.sources.workspace import resolve_output_folder

LATE_AFTER_HOURS = 1


def clean_trips(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the raw trips: drop invalid records, impute missing values and derive time features.

    The result is written to ``cleaned_trips``, which chart and model jobs accept as their source,
    and its 20 rows with the lowest ids to ``cleaned_preview``.
    """
    folder = resolve_output_folder(spark, output)
    cleaned = write_table(clean(read_trips(spark, source)), f"{folder}/cleaned_trips")
    StoredTable(spark, f"{folder}/cleaned_preview").replace(stable_preview(cleaned))
    return cleaned


def preview_cleaned_trips(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 cleaned trips with the lowest ids, for comparison with the raw preview."""
    return stable_preview(clean(read_trips(spark, source)))


def export_cleaned_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all cleaned trips to ``cleaned_trips_csv`` and return the rows read back from it."""
    cleaned = clean(read_trips(spark, source))
    return csv_export.export_csv(
        cleaned, f"{resolve_output_folder(spark, output)}/cleaned_trips_csv"
    )


def clean_open_schema(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean ``later_trips``, handling schema drift: reordered, retyped, missing or new columns.

    It is imputed from its own modes and means, and exported to ``cleaned_later_trips_csv``.
    """
    cleaned = clean(read_table(spark, source, LATER_TRIPS, REQUIRED_COLUMNS))
    csv_export.write_csv(
        cleaned, f"{resolve_output_folder(spark, output)}/cleaned_later_trips_csv"
    )
    return cleaned


def fill_values(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the modes and means used for imputation, and write them to ``fill_values``.

    ``missing_count`` counts a column's missing values in all raw trips, and ``filled_count`` those
    in valid trips only.
    """
    trips = read_trips(spark, source).withColumn("_valid", is_valid())
    stats = ImputationStats.of(
        trips, *get_imputable_columns(trips), ["_valid"], known_for_cleaning
    ).stored()
    fills = FillValues.from_counts(stats)
    fills.save(spark, f"{resolve_output_folder(spark, output)}/fill_values")

    imputations = [(name, "mode", fills.modes[name.lower()]) for name in stats.modes]
    imputations += [(name, "mean", fills.means[name.lower()]) for name in stats.means]
    missing_counts = array(*(F.sum(stats.gaps(name)) for name, _, _ in imputations))
    by_validity = dict(stats.entries.groupBy("_valid").agg(missing_counts).collect())
    missing_in_valid, missing_in_invalid = (
        by_validity.get(valid, [0] * len(imputations)) for valid in (True, False)
    )
    rows = [
        (
            name,
            method,
            None if value is None else float(value),
            filled + rejected,
            filled,
        )
        for (name, method, value), filled, rejected in zip(
            imputations, missing_in_valid, missing_in_invalid, strict=True
        )
    ]
    return create_small_df(
        spark,
        rows,
        "column_name string, method string, fill_value double,"
        " missing_count bigint, filled_count bigint",
    )


def impute_by_zone(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing values using the modes and means of each pickup zone.

    A citywide mean would impute a small airport fee everywhere; a per-zone mean limits it to
    airport pickups.
    """
    mode_columns = (RATE_CODE, PASSENGERS)
    mean_columns = (CONGESTION_SURCHARGE, AIRPORT_FEE)
    trips = read_trips(
        spark, source, (TRIP_ID, *REQUIRED_COLUMNS, *mode_columns, *mean_columns)
    )
    valid_trips = filter_valid_trips(trips).select(
        TRIP_ID, PICKUP_ZONE, *mode_columns, *mean_columns
    )
    return impute_by_group(
        valid_trips, trips, [PICKUP_ZONE], mode_columns, mean_columns
    )


def quarantine_rejected_trips(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the records that cleaning rejects, each with its reason, so that none is lost silently.

    Full records are written in one pass to the ``quarantined`` and ``accepted`` partitions of
    ``screened_trips``. The job fails unless their row counts add up to the input.
    """
    trips = read_trips(spark, source, (TRIP_ID, VENDOR, *REQUIRED_COLUMNS))
    screened = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/screened_trips", ["outcome"]
    )
    outcome = when(is_valid(), "accepted").otherwise("quarantined")
    screened.replace(
        trips.withColumns({"reason": rejection_reason(), "outcome": outcome})
    )
    input_count, output_count = run_concurrently(
        spark, trips.count, screened.read().count
    )
    if input_count != output_count:
        raise OutputError(
            f"Read {input_count} trips but stored {output_count} as accepted or quarantined"
        )
    rejected = screened.read({"quarantined"})
    return rejected.select(TRIP_ID, VENDOR, PICKUP_TIME, FARE, DISTANCE, "reason")


def daily_vendor_quality(spark: SparkSession, source: str) -> DataFrame:
    """Count rejected, incomplete, backwards and late feed records by received date and vendor.

    The last three count valid records only, and may overlap. A record is backwards if its dropoff
    is not after its pickup, and late if it arrived more than an hour after the dropoff.
    """
    feed = read_table(
        spark,
        source,
        TRIP_FEED,
        (RECEIVED_AT, VENDOR, *REQUIRED_COLUMNS, *MODE_IMPUTED_COLUMNS),
    )
    valid = col("valid")
    dropoff = col(DROPOFF_TIME)
    issue_conditions = {
        "mode_filled_count": ~all_of(map(is_finite, MODE_IMPUTED_COLUMNS)),
        "backwards_count": dropoff <= col(PICKUP_TIME),
        "late_count": col(RECEIVED_AT) > dropoff + hours(LATE_AFTER_HOURS),
    }
    return (
        feed.withColumn("valid", is_valid())
        .groupBy(date_of(RECEIVED_AT).alias(RECEIVED_DATE), VENDOR)
        .agg(
            count("*").alias("row_count"),
            count_if(~valid).alias("rejected_count"),
            (count_if(~valid) / count("*")).alias("rejected_share"),
            *(
                count_if(valid & condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )
