"""Refit a tuned model in MLlib, for systems that serve saved MLlib models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from meterline.columns import PREDICTION
from meterline.models.elastic_net import Hyperparameters
from meterline.operators.tally import WEIGHT, FrequencyTable

FEATURES = "features"


def fit_mllib_model(
    freq_table: FrequencyTable,
    feature_cols: Sequence[str],
    label: str,
    params: Hyperparameters,
) -> PipelineModel:
    """Assemble the non-null ``feature_cols`` into a vector and fit an MLlib linear regression.

    A weighted fit on the frequency table gives the same model as fitting the original rows.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES)
    regression = LinearRegression(
        featuresCol=FEATURES,
        labelCol=label,
        weightCol=WEIGHT,
        predictionCol=PREDICTION,
        regParam=params.reg_param,
        elasticNetParam=params.elastic_net_param,
        maxIter=params.max_iter,
    )
    return Pipeline(stages=[assembler, regression]).fit(freq_table.entries)
