"""Streaming jobs for scoring, monitoring and retraining the linear fare model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from meterline.columns import (
    DISTANCE,
    FARE,
    PICKUP_DATE,
    PICKUP_TIME,
    PREDICTION,
    RECEIVED_AT,
    RECEIVED_DATE,
    RESIDUAL,
    TRIP_COUNT,
    TRIP_ID,
    VENDOR,
)
from meterline.functions import lines
from meterline.functions.accuracy import regression_metrics
from meterline.functions.times import date_of
from meterline.functions.trips import has_standard_rate
from meterline.models.fare_line import MODEL_INPUT_COLUMNS, FareLineModel, ModellingSet
from meterline.operators.cleaning import filter_chart_range
from meterline.operators.relations import accumulate_line_moments
from meterline.sources.stored_table import StoredTable
from meterline.sources.streams import AVAILABLE_NOW, Pace, read_stream
from meterline.sources.tables import TRIP_FEED, read_trips
from meterline.sources.workspace import resolve_output_folder
from meterline.streaming.sinks import SMALL_STATE_SETTINGS, Sinks, read_appended


def _load_or_fit_fare_line(
    spark: SparkSession, source: str, folder: str
) -> FareLineModel:
    """Load the model, fitting and saving it first if missing, so restarts use the same model."""
    path = f"{folder}/fare_line"
    if FareLineModel.load(spark, path) is None:
        FareLineModel.fit(
            ModellingSet.of(read_trips(spark, source, MODEL_INPUT_COLUMNS))
        ).save(spark, path)
    return FareLineModel.load(spark, path)


def stream_score_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Predict the fare of each incoming standard-rate trip and append it to ``scored_feed``.

    Uses the saved ``fare_line`` model and flags trips outside its outlier bounds.
    """
    feed = read_stream(spark, source, TRIP_FEED, pace)
    folder = resolve_output_folder(spark, output)
    model = _load_or_fit_fare_line(spark, source, folder)
    is_outlier = (~model.is_inside_fences()).alias("is_outlier")
    predictions = model.score(feed).select(
        TRIP_ID, RECEIVED_AT, DISTANCE, FARE, PREDICTION, is_outlier
    )
    path = f"{folder}/scored_feed"
    with Sinks(spark, pace) as sinks:
        sinks.append(predictions, path)
    return read_appended(predictions, path)


def stream_model_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the saved model's regression metrics by pickup date and vendor in ``model_grades``.

    Drift affects all vendors at once, while a faulty meter affects only one. The state is a few
    sums per date and vendor, so no watermark is needed and late trips still update the metrics.
    """
    feed = read_stream(spark, source, TRIP_FEED, pace)
    folder = resolve_output_folder(spark, output)
    metrics = (
        _load_or_fit_fare_line(spark, source, folder)
        .score_fenced(feed)
        .groupBy(date_of(PICKUP_TIME).alias(PICKUP_DATE), VENDOR)
        .agg(count("*").alias(TRIP_COUNT), *regression_metrics(FARE, RESIDUAL))
    )
    table = StoredTable(spark, f"{folder}/model_grades")
    with Sinks(spark, pace) as sinks:
        sinks.update(metrics, "complete", table, table.replace, SMALL_STATE_SETTINGS)
    return table.read()


def stream_model_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally refit the fare model and store one fit per received date in ``daily_lines``.

    Uses trips in the chart range with an explicit standard rate code. The state holds daily
    moments, and each date's fit uses the cumulative moments, so no trip is read twice.
    """
    daily_moments = (
        filter_chart_range(read_stream(spark, source, TRIP_FEED, pace))
        .where(has_standard_rate())
        .groupBy(date_of(RECEIVED_AT).alias(RECEIVED_DATE))
        .agg(lines.line_moments(DISTANCE, FARE).alias("day"))
    )
    cumulative_moments = col("so_far")
    fit_columns = (
        cumulative_moments.n.alias("train_rows"),
        *lines.fitted_line(cumulative_moments),
        lines.correlation(cumulative_moments).alias("correlation"),
    )
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/daily_lines")

    def write_batch(batch_df: DataFrame) -> None:
        cumulative_df = accumulate_line_moments(
            batch_df, RECEIVED_DATE, "day", "so_far", include_current=True
        )
        table.replace(cumulative_df.select(RECEIVED_DATE, *fit_columns))

    with Sinks(spark, pace) as sinks:
        sinks.update(
            daily_moments, "complete", table, write_batch, SMALL_STATE_SETTINGS
        )
    return table.read()
