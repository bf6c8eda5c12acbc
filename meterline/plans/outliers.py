"""Outlier detection and the effect of outlier removal on the modelling set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from meterline.columns import DISTANCE, FARE, RATE_CODE, ROUTE_KEY
from meterline.functions.trips import (
    has_positive_amounts,
    has_standard_rate,
    get_id_columns,
    is_complete,
)
from meterline.functions.values import finite
from meterline.models.fare_line import (
    TRIMMED_COLUMNS,
    MODEL_INPUT_COLUMNS,
    ModellingSet,
    StandardRateSet,
)
from meterline.operators import outliers
from meterline.operators.cleaning import filter_valid_trips
from meterline.operators.order_statistics import mean, compute_mode, row_count
from meterline.operators.tally import FrequencyTable
from meterline.sources.frames import create_small_df
from meterline.sources.tables import read_trips

MIN_ROUTE_TRIPS = 10


def outlier_fences(spark: SparkSession, source: str) -> DataFrame:
    """Compute IQR fences for fare and then distance, and count the rows retained by each.

    A 1% rank error would be acceptable, but exact quartiles from a frequency table need one scan
    instead of four.
    """
    modelling_set = ModellingSet.of(read_trips(spark, source, MODEL_INPUT_COLUMNS))
    [(inlier_count,)], fences = (
        modelling_set.tally.entries.agg(row_count()).collect(),
        modelling_set.fences,
    )
    output_counts = [fence.rows_in for fence in fences[1:]] + [inlier_count]
    rows = [
        (step, fence.column, fence.rows_in, fence.q1, fence.q3, *fence.bounds, rows_out)
        for step, (fence, rows_out) in enumerate(
            zip(fences, output_counts, strict=True), start=1
        )
    ]
    return create_small_df(
        spark,
        rows,
        "step int, column_name string, rows_in bigint, q1 double, q3 double,"
        " lower_fence double, upper_fence double, rows_kept bigint",
    )


def trim_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return the modelling set: standard-rate trips within the exact fare and distance fences."""
    trips = ModellingSet.of(read_trips(spark, source, MODEL_INPUT_COLUMNS)).rows
    return trips.select(*get_id_columns(trips), FARE, DISTANCE)


def trim_until_stable(spark: SparkSession, source: str) -> DataFrame:
    """Trim outliers until no rows are removed, to show how far one pass is from convergence.

    The trips are scanned once; all iterations run on their frequency table.
    """
    frequencies = StandardRateSet.of(
        read_trips(spark, source, MODEL_INPUT_COLUMNS)
    ).tally
    iterations = list(outliers.iter_fences_until_stable(frequencies, TRIMMED_COLUMNS))
    input_counts = [fare.rows_in for fare, _ in iterations]
    output_counts = input_counts[1:] + input_counts[-1:]
    rows = [
        (round_number, fare.rows_in, *fare.bounds, *distance.bounds, rows_out)
        for round_number, ((fare, distance), rows_out) in enumerate(
            zip(iterations, output_counts, strict=True), 1
        )
    ]
    return create_small_df(
        spark,
        rows,
        "round_number int, rows_in bigint, fare_low double, fare_high double,"
        " distance_low double, distance_high double, rows_kept bigint",
    )


def cleaning_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report rows dropped and mean remaining fare at each step from raw data to modelling set.

    A single scan builds a frequency table over all the columns that the steps filter on.
    """
    finite_columns = [finite(name).alias(name) for name in (RATE_CODE, FARE, DISTANCE)]
    trips = read_trips(spark, source, MODEL_INPUT_COLUMNS)
    frequencies = FrequencyTable.of(
        trips, is_complete().alias("is_complete"), *finite_columns
    )
    is_valid = has_positive_amounts() & col("is_complete")
    is_standard_rate = is_valid & has_standard_rate(
        compute_mode(frequencies, RATE_CODE)
    )
    fences = outliers.compute_exact_fences(
        frequencies.where(is_standard_rate), TRIMMED_COLUMNS
    )
    stage_filters = {
        "raw": lit(True),
        "positive": has_positive_amounts(),
        "complete": is_valid,
        "standard_rate": is_standard_rate,
        "fare_fences": is_standard_rate & outliers.inside(fences[:1]),
        "distance_fences": is_standard_rate & outliers.inside(fences),
    }
    [stats] = frequencies.entries.agg(
        *(
            struct(
                row_count(condition=condition), mean(FARE, condition=condition)
            ).alias(stage)
            for stage, condition in stage_filters.items()
        )
    ).collect()
    rows, rows_in = [], stats.raw[0]
    for step, (stage, (rows_out, avg_fare)) in enumerate(
        zip(stage_filters, stats, strict=True), start=1
    ):
        rows.append((step, stage, rows_out, rows_in - rows_out, avg_fare))
        rows_in = rows_out
    return create_small_df(
        spark,
        rows,
        "step int, stage string, rows_kept bigint, rows_lost bigint, avg_fare double",
    )


def route_fare_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return trips whose fare is an outlier for their route, for routes with at least ten trips.

    Citywide fences would flag every airport ride and miss overcharged short trips.
    """
    trips = filter_valid_trips(read_trips(spark, source))
    outlier_trips = outliers.find_outliers_by_group(
        trips, FARE, ROUTE_KEY, MIN_ROUTE_TRIPS
    )
    return outlier_trips.select(
        *get_id_columns(trips), *ROUTE_KEY, FARE, "lower_fence", "upper_fence"
    )
