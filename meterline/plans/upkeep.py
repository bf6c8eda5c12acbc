"""Jobs that incrementally update the analysis and the fare model as new batches arrive.

Both jobs can be interrupted at any point and safely rerun with the same ``output``.
"""

from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sqrt
from pyspark.sql.types import StructType

from meterline.columns import (
    DISTANCE,
    FARE,
    PICKUP_HOUR,
    PICKUP_TIME,
    RATE_CODE,
    TIP,
    TRIP_COUNT,
)
from meterline.functions.trips import is_in_chart_range
from meterline.models.fare_line import (
    TRIMMED_COLUMNS,
    MODEL_INPUT_COLUMNS,
    FareLineModel,
    ModellingSet,
    StandardRateSet,
)
from meterline.models.registry import ModelRegistry
from meterline.models.rolling import RollingAnalysis
from meterline.operators.cleaning import filter_standard_rate_trips
from meterline.operators.order_statistics import mean, quantile, row_count
from meterline.operators.relations import Line
from meterline.operators.tally import FrequencyTable
from meterline.sources.frames import create_small_df
from meterline.sources.tables import (
    LATER_TRIPS,
    RAW_TRIPS,
    TRIP_FEED,
    read_table,
    read_trips,
)
from meterline.sources.workspace import resolve_output_folder

EARLIER_SHARE = Fraction(4, 5)

_TRIAL = """source string, train_rows bigint, slope double, intercept double, test_rows bigint,
    current_rmse double, candidate_rmse double, promoted boolean"""
_STEP = """step int, source string, row_count bigint, valid_count bigint, rate_fill double,
    tip_fill double, median_fare double, mode_fare double, peak_hour int, peak_trips bigint,
    correlation double, fare_low double, fare_high double, distance_low double,
    distance_high double, model_rows bigint, slope double, intercept double"""


def _records_to_df(
    spark: SparkSession, records: list[dict[str, Any]], schema: str
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark,
        [[record.get(column) for column in columns] for record in records],
        schema,
    )


def retrain_and_promote(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a candidate on each new batch and promote it if its RMSE beats the current model's.

    Each candidate trains on the first 80% of its batch by pickup time, and both models are
    evaluated on the rest. Every version is kept in ``fare_line_versions``, a ``ModelRegistry``.
    """
    registry = ModelRegistry(
        spark, f"{resolve_output_folder(spark, output)}/fare_line_versions"
    )
    if not registry.has(RAW_TRIPS):
        initial_model = FareLineModel.fit(
            ModellingSet.of(read_trips(spark, source, MODEL_INPUT_COLUMNS))
        )
        registry.add(RAW_TRIPS, initial_model, promoted=True)
    for table_name in (TRIP_FEED, LATER_TRIPS):
        if not registry.has(table_name):
            _train_and_evaluate_candidate(
                registry,
                table_name,
                read_table(spark, source, table_name, MODEL_INPUT_COLUMNS),
            )
    _, *candidate_versions = registry.versions()
    records = [
        version | (version["model"] or {}).get("line", {})
        for version in candidate_versions
    ]
    return _records_to_df(spark, records, _TRIAL)


def _train_and_evaluate_candidate(
    registry: ModelRegistry, table_name: str, trips: DataFrame
) -> None:
    """Train and evaluate a candidate on a time-based split, and record the promotion decision."""
    current_model = registry.current()
    standard_rate_df = filter_standard_rate_trips(trips, current_model.default_rate)
    pickup_totals_df = FrequencyTable.of(standard_rate_df, PICKUP_TIME).running_totals(
        [PICKUP_TIME]
    )
    [(cutoff_time,)] = pickup_totals_df.agg(
        quantile(PICKUP_TIME, EARLIER_SHARE).cast("string")
    ).collect()
    is_test = col(PICKUP_TIME) > lit(cutoff_time)
    frequencies = FrequencyTable.of(
        standard_rate_df, *TRIMMED_COLUMNS, is_test.alias("is_later")
    )

    untrimmed_set = StandardRateSet(
        standard_rate_df.where(~is_test), frequencies.where(~col("is_later"))
    )
    training_set = ModellingSet.trimming(untrimmed_set)
    moments = training_set.moments()
    candidate_line = Line.least_squares(moments, DISTANCE, FARE)
    lines_by_metric = {
        "current_rmse": current_model.line,
        "candidate_rmse": candidate_line,
    }
    squared_errors = {
        name: line.residual(DISTANCE, FARE) ** 2
        for name, line in lines_by_metric.items()
        if line
    }
    test_df = (
        frequencies.where(col("is_later") & is_in_chart_range())
        .with_columns(squared_errors)
        .entries
    )
    rmse_exprs = (sqrt(mean(name)).alias(name) for name in squared_errors)
    metrics = test_df.agg(row_count().alias("test_rows"), *rmse_exprs).first().asDict()

    promoted = bool(
        candidate_line
        and metrics["test_rows"]
        and metrics["candidate_rmse"] < metrics["current_rmse"]
    )
    candidate_model = candidate_line and FareLineModel(
        candidate_line, *training_set.fences, current_model.default_rate
    )
    registry.add(
        table_name, candidate_model, promoted, train_rows=moments.count, **metrics
    )


def roll_analysis_forward(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge each batch into the stored ``rolling_analysis`` and return the metrics after each.

    Fill values, charts, outlier fences and the fare model always cover all trips ingested so far,
    but only the new batch's records are read. Batches already processed are skipped.
    """
    analysis = RollingAnalysis(
        spark, f"{resolve_output_folder(spark, output)}/rolling_analysis"
    )
    for table_name in (RAW_TRIPS, TRIP_FEED, LATER_TRIPS):
        if not analysis.has(table_name):
            analysis.add(
                table_name, read_table(spark, source, table_name, MODEL_INPUT_COLUMNS)
            )
    return _records_to_df(spark, list(map(_summarize_results, analysis.steps())), _STEP)


def _summarize_results(results: dict[str, Any]) -> dict[str, Any]:
    """Flatten one step's stored results into a record of summary metrics."""
    hourly_demand = results["hourly_demand"]
    fill_values = results["fill_values"]
    peak = max(hourly_demand, key=lambda row: row[TRIP_COUNT], default={})
    return {
        **results,
        **results["fare_center"],
        **results["fare_line"],
        "valid_count": sum(row[TRIP_COUNT] for row in hourly_demand),
        "rate_fill": fill_values["modes"].get(RATE_CODE),
        "tip_fill": fill_values["means"].get(TIP),
        "peak_hour": peak.get(PICKUP_HOUR),
        "peak_trips": peak.get(TRIP_COUNT, 0),
        "correlation": results["distance_fare_relation"]["correlation"],
    }
