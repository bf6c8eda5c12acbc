"""Jobs that train the tuned distance-fare model and evaluate it on the test set.

Jobs that take a ``model`` folder load the model saved there instead of retraining. If none exists
yet, they train one and save it there.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lit,
    row_number,
    when,
    zeroifnull,
)

from meterline import settings
from meterline.columns import (
    DISTANCE,
    FARE,
    PREDICTION,
    REQUIRED_COLUMNS,
    RESIDUAL,
    TRIP_COUNT,
    TRIP_ID,
)
from meterline.errors import OutputError
from meterline.functions.accuracy import verdict
from meterline.functions.draws import fold, assign_fold
from meterline.functions.values import constant_doubles
from meterline.models import elastic_net
from meterline.models.fare_line import MODEL_INPUT_COLUMNS, ModellingSet
from meterline.models.mllib import FEATURES, fit_mllib_model
from meterline.models.training import FOLD, TrainedModel, train
from meterline.operators.cleaning import filter_valid_trips
from meterline.operators.distributions import bin_index, density, compute_histogram
from meterline.operators.moments import collect_moments_by_group
from meterline.operators.relations import Line
from meterline.operators.tally import WEIGHT
from meterline.session import run_concurrently
from meterline.sources import csv_export, files
from meterline.sources.frames import create_small_df
from meterline.sources.stored_table import write_table
from meterline.sources.tables import read_trips
from meterline.sources.workspace import resolve_output_folder

_log = logging.getLogger(__name__)


def _get_tuned_model(
    spark: SparkSession, source: str, model: str | None
) -> TrainedModel:
    trips = read_trips(spark, source, MODEL_INPUT_COLUMNS)
    trained = TrainedModel.load(model, trips) if model else None
    if trained is None:
        trained = train(trips)
        if model:
            trained.save(model)
    return trained


def train_test_split(spark: SparkSession, source: str) -> DataFrame:
    """Assign valid trips to an 80/20 train/test split and training trips to three folds.

    The split hashes the trip id, so all records of a trip get the same assignment, regardless of
    the table's physical layout or newly added rows.
    """
    trips = filter_valid_trips(read_trips(spark, source, (TRIP_ID, *REQUIRED_COLUMNS)))
    split_label = when(isnull(FOLD), "test").otherwise("train")
    folds_df = trips.withColumn(FOLD, assign_fold([TRIP_ID]))
    return folds_df.select(TRIP_ID, DISTANCE, FARE, split_label.alias("side"), FOLD)


def elastic_net_grid_fits(spark: SparkSession, source: str) -> DataFrame:
    """Fit the fare model on the full modelling set for each of the nine regularisation settings."""
    moments = ModellingSet.of(read_trips(spark, source, MODEL_INPUT_COLUMNS)).moments()
    rows = []
    for params in (
        elastic_net.build_param_grid([max(settings.MAX_ITERS)]) if moments.count else []
    ):
        model = elastic_net.fit(moments, FARE, params)
        line = (model.coefficients[DISTANCE], model.intercept)
        penalty = (params.reg_param, params.elastic_net_param)
        rows.append((*penalty, moments.count, *line, model.rmse(moments)))
    return create_small_df(
        spark,
        rows,
        "reg_param double, elastic_net_param double, model_rows bigint,"
        " slope double, intercept double, rmse double",
    )


def cross_validation_scores(spark: SparkSession, source: str) -> DataFrame:
    """Run 3-fold cross-validation on the modelling set for all 18 hyperparameter combinations."""
    frequencies = ModellingSet.of(read_trips(spark, source, MODEL_INPUT_COLUMNS)).tally
    numbered_df = frequencies.regroup(DISTANCE, FARE).numbered_rows()
    moments_by_fold = collect_moments_by_group(
        numbered_df.withColumn(FOLD, fold(numbered_df.columns)),
        [DISTANCE, FARE],
        [FOLD],
    )
    fold_moments = [moments_by_fold[fold_key] for fold_key in sorted(moments_by_fold)]
    scores = elastic_net.cross_validate(
        fold_moments, FARE, elastic_net.build_param_grid()
    )
    best_params = elastic_net.select_best_params(scores)
    return create_small_df(
        spark,
        [(*params, score, params == best_params) for params, score in scores.items()],
        "reg_param double, elastic_net_param double, max_iter int,"
        " mean_rmse double, is_best boolean",
    )


def train_fare_model(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Clean, trim and split the trips, tune the fare model, and evaluate it on the test set."""
    return _get_tuned_model(spark, source, model).summary()


def export_predictions_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Export actual and predicted fares for the full test set to ``predictions_csv``.

    Returns the rows read back from the export.
    """
    predictions = _get_tuned_model(spark, source, model).test_predictions()
    return csv_export.export_csv(
        predictions, f"{resolve_output_folder(spark, output)}/predictions_csv"
    )


def preview_predictions(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compare actual and predicted fares for the 20 test trips with the lowest ids."""
    return _get_tuned_model(spark, source, model).preview()


def fare_model_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Train the model from raw trips and report its test metrics and quality verdict.

    The report is logged and saved as ``model_report``, along with the model coefficients and the
    first five preview trips as examples.
    """
    trained = _get_tuned_model(spark, source, model)
    return _build_report(
        trained, trained.preview(), resolve_output_folder(spark, output)
    )


def _build_report(
    trained: TrainedModel, preview_df: DataFrame, folder: str
) -> DataFrame:
    report_df = trained.summary().select(
        F.round("rmse", 4).alias("rmse"),
        F.round("rmse", 2).alias("error_dollars"),
        F.round("r2", 4).alias("r2"),
        F.round(col("r2") * 100, 2).alias("explained_percent"),
        verdict("r2").alias("verdict"),
    )
    [metrics] = report_df.collect()
    examples = preview_df.collect()[: settings.REPORT_EXAMPLES]
    details = trained.line._asdict() | {
        "examples": [example.asDict() for example in examples]
    }
    files.Journal(report_df.sparkSession, f"{folder}/model_report").append(
        metrics.asDict() | details
    )
    _log.info(_format_report(metrics, trained.line, examples))
    return report_df


def _format_report(metrics: Row, line: Line, examples: list[Row]) -> str:
    return "\n".join(
        [
            f"Model: fare = {line.intercept:.4f} + {line.slope:.4f} * miles",
            f"RMSE: {metrics.rmse} (a typical error of ${metrics.error_dollars})",
            f"R2: {metrics.r2} ({metrics.explained_percent}% of the variance in fares)",
            f"Verdict: {metrics.verdict}",
            *(
                f"Example: {trip[DISTANCE]:.2f} miles, actual ${trip[FARE]:.2f},"
                f" predicted ${trip[PREDICTION]:.2f}"
                for trip in examples
            ),
        ]
    )


def residual_diagnostics(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute a 20-bin histogram of the tuned model's residuals on the full test set.

    Each row also includes the model coefficients and the endpoints of the identity line, where
    actual and predicted fares are equal.
    """
    return _compute_residual_histogram(_get_tuned_model(spark, source, model))


def _compute_residual_histogram(trained: TrainedModel) -> DataFrame:
    low, high = trained.test_range()
    constants = trained.line._asdict() | {"line_low": low, "line_high": high}
    histogram_df = compute_histogram(
        trained.test_residuals(), RESIDUAL, settings.RESIDUAL_BINS, TRIP_COUNT
    )
    return histogram_df.withColumns(constant_doubles(constants))


def held_out_residual_density(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Estimate the density curve to overlay on the test set's residual histogram.

    ``trips_per_bin`` is the density scaled to that histogram's bin counts.
    """
    trained = _get_tuned_model(spark, source, model)
    residuals = trained.test_residuals()
    [(residual_range,)] = residuals.entries.agg(
        F.max(RESIDUAL) - F.min(RESIDUAL)
    ).collect()
    scale_factor = trained.test.count * (residual_range or 0.0) / settings.RESIDUAL_BINS
    density_df = density(residuals, RESIDUAL, settings.DENSITY_POINTS)
    return density_df.withColumn("trips_per_bin", col("density") * scale_factor)


def prediction_fit_grid(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Count test trips by actual and predicted fare, each rounded down to whole dollars.

    This binned actual-vs-predicted plot scales to any number of trips. A good fit concentrates
    trips near the diagonal; curvature indicates fares that a linear model cannot capture.
    """
    trained = _get_tuned_model(spark, source, model)
    grouped = trained.test_residuals().entries.groupBy(
        floor(FARE).alias("actual_dollars"),
        floor(trained.line.at(DISTANCE)).alias("predicted_dollars"),
    )
    return grouped.agg(F.sum(WEIGHT).alias(TRIP_COUNT))


def export_mllib_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Refit in MLlib with the best hyperparameters, save as ``mllib_model`` and score the test set.

    Scoring uses the model reloaded from storage. The model is published only once fully written,
    so an interrupted run can be retried. An existing model is never overwritten.
    """
    path = f"{resolve_output_folder(spark, output)}/mllib_model"
    if files.exists(spark, path):
        raise OutputError(
            f"{path} already holds a model, which may be in use; use a new folder"
        )
    trained = _get_tuned_model(spark, source, model)
    with files.drafted(spark, path) as staging_path:
        fit_mllib_model(
            trained.training_tally(), [DISTANCE], FARE, trained.setting
        ).save(staging_path)
    return PipelineModel.load(path).transform(trained.test_trips()).drop(FEATURES)


def stored_model_outputs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the report, preview, CSV export and residual histogram from one saved ``tuned_model``.

    The model is trained only if ``output`` has none yet. Returns every test trip with its
    prediction, preview rank and residual bin, plus the model's coefficients and metrics.
    """
    folder = resolve_output_folder(spark, output)
    trained = _get_tuned_model(spark, source, f"{folder}/tuned_model")
    predictions = trained.test_predictions()
    sort_columns = trained.test_trips().columns
    preview_df, histogram_df, _ = run_concurrently(
        spark,
        lambda: write_table(trained.preview(), f"{folder}/prediction_preview"),
        lambda: write_table(
            _compute_residual_histogram(trained), f"{folder}/residual_histogram"
        ),
        lambda: csv_export.write_csv(predictions, f"{folder}/predictions_csv"),
    )
    _build_report(trained, preview_df.orderBy(sort_columns), folder)

    # Rows above the preview's maximum sort key cannot match it, so they skip the exceptAll shuffle.
    [(max_preview_key,)] = preview_df.agg(F.max(sort_columns[0])).collect()
    in_preview_range = coalesce(col(sort_columns[0]) <= lit(max_preview_key), lit(True))
    ranked_df = preview_df.withColumn(
        "preview_rank", row_number().over(Window.orderBy(sort_columns))
    )
    non_preview_df = (
        predictions.where(in_preview_range)
        .exceptAll(preview_df)
        .union(predictions.where(~in_preview_range))
    )
    [bounds] = histogram_df.agg(
        zeroifnull(F.min("bin_low")), zeroifnull(F.max("bin_high"))
    ).collect()
    [model_summary] = (
        trained.summary().select("slope", "intercept", "rmse", "r2").collect()
    )
    return ranked_df.unionByName(non_preview_df, allowMissingColumns=True).withColumns(
        {
            "is_example": zeroifnull("preview_rank").between(
                1, settings.REPORT_EXAMPLES
            ),
            "residual_bin": bin_index(
                col(FARE) - col(PREDICTION), *bounds, settings.RESIDUAL_BINS
            ),
            **constant_doubles(model_summary.asDict()),
        }
    )
