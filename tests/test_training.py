"""Tests for the tuned fare model, validated against NumPy least squares and MLlib."""

import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import col

from meterline.errors import ModelError, OutputError
from meterline.functions.accuracy import regression_metrics, verdict
from meterline.models import elastic_net
from meterline.models.elastic_net import Hyperparameters
from meterline.models.mllib import fit_mllib_model
from meterline.models.training import train
from meterline.operators.cleaning import clean
from meterline.operators.moments import collect_moments, collect_moments_by_group
from meterline.operators.tally import FrequencyTable
from meterline.plans import full_analysis, training
from meterline.plans.outliers_sql import TRIM_OUTLIERS
from meterline.plans.shared_sql import MODEL_TABLES
from meterline.plans.training_sql import ELASTIC_NET_GRID_FITS
from meterline.session import configured
from meterline.sources.stored_table import read_stored
from tests import samples
from tests.support import (
    LARGE_DATA_CONF,
    query_arrays,
    assert_same_rows,
    column,
    run_sql,
)


def rmse(residuals):
    return math.sqrt(np.mean(residuals**2))


@pytest.fixture(params=["medium", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def correlated(spark):
    """Return a three-fold dataset with two correlated features, a noise feature and a constant."""
    noise = np.random.default_rng(3).normal(size=(4, 600))
    a = 3 + noise[0]
    b = 10 + 2 * noise[0] + noise[1]
    noise_feature = noise[2]
    label = 2 + 1.5 * a - 0.4 * b + 0.5 * noise[3]
    values = zip(
        a.tolist(), b.tolist(), noise_feature.tolist(), label.tolist(), strict=True
    )
    rows = [(*row, 0.7, i % 3) for i, row in enumerate(values)]
    schema = (
        "a double, b double, useless double, label double, constant double, fold int"
    )
    return spark.createDataFrame(rows, schema).coalesce(2)


def test_model_accuracy_matches_least_squares(spark, source):
    [model] = training.train_fare_model(spark, source).collect()
    _, fare, distance = query_arrays(TRIM_OUTLIERS, source)
    n = len(fare)
    ols_rmse = rmse(fare - np.polyval(np.polyfit(distance, fare, 1), distance))

    assert model.model_rows == n == model.train_rows + model.test_rows
    assert model.test_rows / n == pytest.approx(0.2, abs=2 / math.sqrt(n))
    assert (
        rmse(fare - model.intercept - model.slope * distance)
        <= (1.001 + 15 / n) * ols_rmse
    )
    assert model.rmse == pytest.approx(ols_rmse, rel=20 / math.sqrt(n))
    assert model.r2 == pytest.approx(1 - ols_rmse**2 / fare.var(), abs=7 / math.sqrt(n))
    assert model.max_iter == 100


def test_quartiles_are_computed_sequentially_per_column(spark, source):
    [model] = training.train_fare_model(spark, source).collect()
    [fares] = query_arrays(
        f"WITH {MODEL_TABLES} SELECT fare_amount FROM standard", source
    )
    [distances] = query_arrays(
        f"WITH {MODEL_TABLES} SELECT trip_distance FROM fair_priced", source
    )
    expected = [
        np.quantile(x, [0.25, 0.75], method="inverted_cdf") for x in (fares, distances)
    ]
    assert list(model[:4]) == np.concatenate(expected).tolist()


def test_exported_predictions_match_evaluated_test_set(spark, source):
    [model] = training.train_fare_model(spark, source).collect()
    exported = training.export_predictions_csv(spark, source).toPandas()
    residuals = exported.fare_amount - exported.prediction
    model_rows = Counter(zip(*query_arrays(TRIM_OUTLIERS, source), strict=True))

    assert len(exported) == model.test_rows
    assert rmse(residuals) == pytest.approx(model.rmse)
    assert 1 - np.mean(residuals**2) / exported.fare_amount.var(
        ddof=0
    ) == pytest.approx(model.r2)
    assert np.allclose(
        exported.prediction, model.intercept + model.slope * exported.trip_distance
    )
    test_rows = exported[["trip_id", "fare_amount", "trip_distance"]].itertuples(
        index=False
    )
    assert Counter(map(tuple, test_rows)) <= model_rows


def test_preview_shows_the_first_exported_predictions(spark, small):
    exported = sorted(training.export_predictions_csv(spark, small).collect())
    preview = training.preview_predictions(spark, small).collect()
    assert [row[:3] for row in preview] == [row[:3] for row in exported[:20]]


def test_saved_mllib_model_predictions_match_tuned_model(spark, small, tmp_path):
    mllib_predictions = sorted(
        training.export_mllib_model(spark, small, str(tmp_path)).collect()
    )
    expected = sorted(training.export_predictions_csv(spark, small).collect())
    assert np.allclose(mllib_predictions, expected, rtol=0, atol=1e-5)
    with pytest.raises(OutputError, match="already holds a model"):
        training.export_mllib_model(spark, small, str(tmp_path))


def test_fit_grid_counts_every_exported_prediction(spark, source):
    exported = training.export_predictions_csv(spark, source).collect()
    cells = Counter(
        (math.floor(row.fare_amount), math.floor(row.prediction)) for row in exported
    )
    grid = training.prediction_fit_grid(spark, source).collect()
    assert sorted(grid) == sorted((*cell, count) for cell, count in cells.items())


def test_residual_histogram_and_kde_cover_all_test_rows(spark, source):
    exported = training.export_predictions_csv(spark, source).toPandas()
    residuals = (exported.fare_amount - exported.prediction).to_numpy()
    counts, edges = np.histogram(residuals, bins=20)
    all_fares = np.concatenate([exported.fare_amount, exported.prediction])

    bins = training.residual_diagnostics(spark, source).orderBy("bin").toPandas()
    assert bins.trip_count.tolist() == counts.tolist()
    assert np.allclose(bins.bin_low, edges[:-1]) and np.allclose(
        bins.bin_high, edges[1:]
    )
    assert np.allclose(
        bins[["line_low", "line_high"]], [all_fares.min(), all_fares.max()]
    )

    bandwidth = residuals.std(ddof=1) * len(residuals) ** -0.2
    distances = (np.linspace(edges[0], edges[-1], 200)[:, None] - residuals) / bandwidth
    density = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    kde = training.held_out_residual_density(spark, source).orderBy("point").toPandas()
    assert np.allclose(kde.density, density)
    assert np.allclose(
        kde.trips_per_bin, density * len(residuals) * (edges[1] - edges[0])
    )


def test_report_contains_metrics_coefficients_and_examples(spark, small, tmp_path):
    [model] = training.train_fare_model(spark, small).collect()
    [report] = training.fare_model_report(spark, small, str(tmp_path)).collect()
    rounded_rmses = round(model.rmse, 4), round(model.rmse, 2)
    assert tuple(report) == (
        *rounded_rmses,
        round(model.r2, 4),
        round(model.r2 * 100, 2),
        "good",
    )

    [report_path] = (tmp_path / "model_report").glob("*.json")
    stored = json.loads(report_path.read_text())
    assert (stored["slope"], stored["intercept"]) == pytest.approx(
        (model.slope, model.intercept)
    )
    preview = training.preview_predictions(spark, small).collect()
    assert stored["examples"] == [pytest.approx(row.asDict()) for row in preview[:5]]


def test_every_entry_point_trains_same_model_regardless_of_row_order(
    spark, awkward, tmp_path
):
    expected = training.train_fare_model(spark, awkward)
    reversed_trips = samples.make_edge_case_tables()["raw_trips"][::-1]
    source = samples.write_tables(tmp_path, raw_trips=reversed_trips)
    full_analysis.full_analysis_run(spark, source, f"{tmp_path}/out")

    assert_same_rows(read_stored(spark, f"{tmp_path}/out/train_fare_model"), expected)
    assert_same_rows(
        train(clean(samples.create_table_df(spark, reversed_trips))).summary(), expected
    )
    assert_same_rows(
        *(training.cross_validation_scores(spark, s) for s in (source, awkward))
    )


def test_duplicates_get_unique_row_numbers_across_partitions(spark):
    df = spark.range(100).selectExpr("if(id > 1, id % 10 DIV 9, NULL) AS value")
    with configured(spark, LARGE_DATA_CONF):
        numbered = FrequencyTable.of(df, "value").numbered_rows().collect()
    counts = {None: 2, 0: 88, 1: 10}
    assert Counter(numbered) == Counter(
        (v, n) for v, count in counts.items() for n in range(count)
    )


def test_stored_model_is_reused_for_all_outputs(spark, source, tmp_path, monkeypatch):
    (tmp_path / "tuned_model").mkdir()
    # Simulate an interrupted save with a deliberately truncated draft file.
    (tmp_path / "tuned_model" / "0000000001.json.1.draft").write_text('{"model": {')
    [model] = training.train_fare_model(spark, source).collect()
    first_run = training.stored_model_outputs(spark, source, str(tmp_path)).toArrow()

    monkeypatch.setattr(elastic_net, "fit", None)
    assert_same_rows(
        training.stored_model_outputs(spark, source, str(tmp_path)), first_run
    )
    model_kwargs = {"model": f"{tmp_path}/tuned_model"}
    exported_df = training.export_predictions_csv(spark, source, **model_kwargs)
    assert_same_rows(first_run.select(range(4)), exported_df)
    assert (
        spark.read.csv(f"{tmp_path}/predictions_csv", header=True).count()
        == model.test_rows
    )

    rows = first_run.to_pandas().sort_values(first_run.column_names[:5])
    assert (
        rows.preview_rank[:20].tolist() == list(range(1, 21))
        and rows.preview_rank.count() == 20
    )
    assert rows.is_example.tolist() == [True] * 5 + [False] * (len(rows) - 5)
    assert np.allclose(
        rows[["slope", "intercept", "rmse", "r2"]], model[-4:], rtol=1e-9
    )
    histogram_df = read_stored(spark, f"{tmp_path}/residual_histogram").orderBy("bin")
    assert np.bincount(rows.residual_bin).tolist() == column(histogram_df, "trip_count")
    assert_same_rows(
        histogram_df, training.residual_diagnostics(spark, source, **model_kwargs)
    )


def test_interrupted_mllib_export_can_be_retried(spark, small, tmp_path, monkeypatch):
    def fail_after_partial_save(model, path):
        model.stages[0].save(f"{path}/stages/0")
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(PipelineModel, "save", fail_after_partial_save)
        training.export_mllib_model(spark, small, str(tmp_path))
    assert not training.export_mllib_model(spark, small, str(tmp_path)).isEmpty()


def test_cross_validation_scores_approximate_full_dataset_rmse(spark, source):
    scores = training.cross_validation_scores(spark, source).collect()
    fits = run_sql(ELASTIC_NET_GRID_FITS, source).to_pylist()
    rmse_by_params = {
        (fit["reg_param"], fit["elastic_net_param"]): fit["rmse"] for fit in fits
    }

    assert len({score[:3] for score in scores}) == 18
    tolerance = 1e-5 + 80 / fits[0]["model_rows"]
    for score in scores:
        assert score.mean_rmse == pytest.approx(
            rmse_by_params[score[:2]], rel=tolerance
        )
    best_score = min(scores, key=lambda score: (score.mean_rmse, score[:3]))
    assert [score for score in scores if score.is_best] == [best_score]


def test_held_out_rows_do_not_leak_into_training(spark):
    trips = samples.make_priced_trips(
        [(1.0 + n % 5, 5.0 + 2 * (n % 5) + n % 3) for n in range(300)]
    )
    before = train(clean(samples.create_table_df(spark, trips)), key=["trip_id"])

    # Reversing the test fares preserves the outlier bounds but degrades the fit on the test set.
    test_ids = set(column(before.test_trips(), "trip_id"))
    holdout = sorted(
        (t for t in trips if t["trip_id"] in test_ids), key=lambda t: t["fare_amount"]
    )
    for trip, fare in zip(
        holdout, [t["fare_amount"] for t in reversed(holdout)], strict=True
    ):
        trip["fare_amount"] = fare
    after = train(clean(samples.create_table_df(spark, trips)), key=["trip_id"])

    assert after.line == pytest.approx(before.line)
    assert after.model.r2(after.test) < 0 < before.model.r2(before.test)


def test_duplicates_do_not_skew_train_test_split(spark, tmp_path):
    trips = samples.make_priced_trips(
        [(1 + n % 30 / 10, 5 + n % 30 / 4) for n in range(4000)]
    )
    source = samples.write_tables(tmp_path, raw_trips=trips + [samples.trip()] * 2000)
    [model] = training.train_fare_model(spark, source).collect()
    assert model.test_rows / 6000 == pytest.approx(0.2, abs=2 / math.sqrt(6000))


def test_files_differing_only_in_trip_id_are_split_independently(spark, tmp_path):
    points = [(1 + n % 30 / 10, 5 + n % 30 / 4) for n in range(300)]
    trips_df = samples.create_table_df(
        spark, samples.make_priced_trips(points)
    ).coalesce(1)
    for offset in (0, 1000):
        renumbered_df = trips_df.withColumn("trip_id", trips_df.trip_id + offset)
        renumbered_df.write.mode("append").parquet(f"{tmp_path}/raw_trips.parquet")
    test_ids = column(training.export_predictions_csv(spark, str(tmp_path)), "trip_id")
    assert len({trip_id % 1000 for trip_id in test_ids}) > 0.75 * len(test_ids)


def test_training_without_standard_trips_raises_model_error(spark, tmp_path):
    source = samples.write_tables(tmp_path, raw_trips=[samples.trip(ratecodeid=2)])
    with pytest.raises(ModelError, match="no usable trips"):
        training.train_fare_model(spark, source)


def test_constant_fare_has_null_r2_and_poor_verdict(spark, tmp_path):
    constant_fare_trips = samples.make_priced_trips(
        [(1 + n / 100, 7.3) for n in range(100)]
    )
    source = samples.write_tables(tmp_path, raw_trips=constant_fare_trips)
    [report] = training.fare_model_report(spark, source).collect()
    assert tuple(report) == (0.0, 0.0, None, None, "poor")


@pytest.mark.parametrize("penalty", [(0.001, 0.0), (0.1, 0.5), (0.1, 1.0)])
def test_fit_from_moments_matches_mllib(correlated, penalty):
    features = ["a", "b", "useless"]
    params = Hyperparameters(*penalty, 200)
    moments = collect_moments(correlated, ["constant", *features, "label"])
    model = elastic_net.fit(moments, "label", params)
    # Exclude the constant feature: MLlib treats the rounding error in its variance as signal.
    frequency_table = FrequencyTable.of(correlated, *features, "label")
    expected = fit_mllib_model(frequency_table, features, "label", params).stages[-1]

    constant_coefficient, *coefficients = model.coefficients.values()
    assert constant_coefficient == 0
    assert coefficients == pytest.approx(list(expected.coefficients), abs=1e-4)
    assert model.intercept == pytest.approx(expected.intercept, abs=1e-3)
    assert model.rmse(moments) == pytest.approx(
        expected.summary.rootMeanSquaredError, abs=1e-5
    )
    assert model.r2(moments) == pytest.approx(expected.summary.r2, abs=1e-5)


def test_cross_validation_from_moments_matches_mllib(correlated):
    param_grid = [Hyperparameters(0.001, 0.0, 100), Hyperparameters(0.1, 1.0, 100)]
    moments_by_fold = collect_moments_by_group(correlated, ["a", "label"], ["fold"])
    scores = elastic_net.cross_validate(
        list(moments_by_fold.values()), "label", param_grid
    )

    regression = LinearRegression()
    validator = CrossValidator(
        estimator=regression,
        estimatorParamMaps=[
            {regression.regParam: params[0], regression.elasticNetParam: params[1]}
            for params in param_grid
        ],
        evaluator=RegressionEvaluator(),
        foldCol="fold",
    )
    features_df = VectorAssembler(inputCols=["a"], outputCol="features").transform(
        correlated
    )
    assert list(scores.values()) == pytest.approx(
        validator.fit(features_df).avgMetrics, abs=1e-7
    )


def test_regression_metrics_match_mllib(correlated):
    df = correlated.withColumn("prediction", col("a") + 5)
    [metrics] = df.agg(*regression_metrics("label", df.label - df.prediction)).collect()
    for name in ("rmse", "r2"):
        assert metrics[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(df)
        )


def test_verdict_thresholds(spark):
    scores = (0.7, 0.5, 0.499, -1.0, math.nan, None)
    scores_df = spark.createDataFrame([(r2,) for r2 in scores], ["r2"])
    verdicts = column(scores_df.select(verdict("r2").alias("verdict")), "verdict")
    assert verdicts == ["good", "acceptable", "poor", "poor", "poor", "poor"]
