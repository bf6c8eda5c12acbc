"""End-to-end analysis pipeline: inspect, clean, chart and train."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from meterline.columns import FARE, TRIP_COUNT
from meterline.models.fare_line import MODEL_INPUT_COLUMNS
from meterline.models.training import train
from meterline.operators import charts
from meterline.operators.cleaning import clean
from meterline.operators.combining import union_labelled
from meterline.operators.profiling import stable_preview
from meterline.operators.tally import FrequencyTable
from meterline.plans.inspection import inspect_trips
from meterline.session import run_concurrently
from meterline.sources import csv_export
from meterline.sources.stages import ensure_same_source, stored_stage
from meterline.sources.stored_table import StoredTable
from meterline.sources.tables import read_trips
from meterline.sources.workspace import resolve_output_folder

_HISTOGRAMS = {
    "fare_histogram": charts.fare_distribution,
    "fare_histogram_0_100": charts.charted_fare_distribution,
}
_CHARTS = {
    "hourly_demand": charts.hourly_profile,
    "distance_fare_relation": charts.trend_line,
}


def full_analysis_run(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run inspection, cleaning, the four charts and training as a resumable pipeline.

    Each stage writes to a folder named after it and is skipped if its output already exists.
    Trips are cleaned once; downstream stages read only the persisted table. Cleaned trips and
    test predictions are also exported as CSV. Returns the trip count for each stage.
    """
    trips = read_trips(spark, source, MODEL_INPUT_COLUMNS)
    folder = resolve_output_folder(spark, output)
    ensure_same_source(spark, folder, source)
    run_stage = partial(stored_stage, spark)

    schema_table, cleaned_table = run_concurrently(
        spark,
        partial(
            run_stage, f"{folder}/inspect_trips", inspect_trips, spark, source, folder
        ),
        partial(run_stage, f"{folder}/clean_trips", clean, trips),
    )
    cleaned = cleaned_table.read()
    model_table, _, histogram_tables, *chart_tables = run_concurrently(
        spark,
        partial(_run_training_stage, cleaned, folder),
        partial(_write_cleaned_outputs, cleaned, folder),
        partial(_run_histogram_stages, cleaned, folder),
        *(
            partial(run_stage, f"{folder}/{name}", chart, cleaned)
            for name, chart in _CHARTS.items()
        ),
    )

    stage_counts = {
        "inspect_trips": schema_table.read().agg(F.max("row_count")),
        "clean_trips": cleaned.groupBy().count(),
        **{
            name: table.read().agg(F.sum(TRIP_COUNT))
            for name, table in zip(
                _HISTOGRAMS | _CHARTS, histogram_tables + chart_tables, strict=True
            )
        },
        "train_fare_model": model_table.read().select(
            lit(model_table.properties["standard_rows"])
        ),
    }
    counts = {name: count.toDF(TRIP_COUNT) for name, count in stage_counts.items()}
    return union_labelled(counts, "stage").fillna(0)


def _run_histogram_stages(cleaned: DataFrame, folder: str) -> list[StoredTable]:
    """Run both histogram stages from one frequency table, built only if an output is missing."""
    spark = cleaned.sparkSession
    paths = [f"{folder}/{name}" for name in _HISTOGRAMS]
    outputs_exist = all(StoredTable(spark, path).exists for path in paths)
    fares = None if outputs_exist else FrequencyTable.of(cleaned, FARE)
    stages = zip(paths, _HISTOGRAMS.values(), strict=True)
    return run_concurrently(
        spark, *(partial(stored_stage, spark, *stage, fares) for stage in stages)
    )


def _write_cleaned_outputs(cleaned: DataFrame, folder: str) -> None:
    """Write the preview and the CSV export of the cleaned trips."""
    stored_stage(
        cleaned.sparkSession, f"{folder}/cleaned_preview", stable_preview, cleaned
    )
    if not csv_export.is_exported(cleaned.sparkSession, f"{folder}/cleaned_trips_csv"):
        csv_export.write_csv(cleaned, f"{folder}/cleaned_trips_csv")


def _run_training_stage(cleaned: DataFrame, folder: str) -> StoredTable:
    """Train the model and export its test predictions.

    The summary table is written last because it marks the stage as complete.
    """
    summary_table = StoredTable(cleaned.sparkSession, f"{folder}/train_fare_model")
    if not summary_table.exists:
        trained = train(cleaned)
        csv_export.write_csv(trained.test_predictions(), f"{folder}/predictions_csv")
        summary_table.properties["standard_rows"] = trained.standard_rows
        summary_table.replace(trained.summary())
    return summary_table
