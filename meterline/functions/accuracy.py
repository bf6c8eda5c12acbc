"""Regression metrics and the model quality rating derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, nanvl, sqrt, try_divide, var_pop, when

from meterline import settings
from meterline.functions.values import ColumnOrName, as_column


def verdict(r2: ColumnOrName) -> Column:
    """Rate R-squared as 'good', 'acceptable' or 'poor'. Null and NaN are rated 'poor'."""
    r2 = nanvl(as_column(r2), lit(0.0))
    return (
        when(r2 >= settings.GOOD_R2, "good")
        .when(r2 >= settings.ACCEPTABLE_R2, "acceptable")
        .otherwise("poor")
    )


def regression_metrics(actual: ColumnOrName, residual: ColumnOrName) -> list[Column]:
    """Return single-pass aggregates for ``mean_residual``, ``rmse``, ``r2`` and ``verdict``.

    R-squared is 1 - SSE/SST, using the group's own mean. It can be negative, and is null when the
    actual value is constant. Rows where both arguments are null are ignored.
    """
    residual = as_column(residual)
    return _metric_columns(
        actual, avg(residual), avg(residual * residual), var_pop(actual)
    )


def pooled_regression_metrics(
    actual: str, count: str, mean: str, variance: str
) -> list[Column]:
    """Compute ``regression_metrics`` from pre-aggregated predictions.

    Each row has one actual value and its predictions' ``count``, ``mean`` and population
    ``variance``.
    """

    def weighted_avg(value: Column) -> Column:
        return F.sum(col(count) * value) / F.sum(count)

    actual_value = col(actual)
    residual = actual_value - col(mean)
    mse = weighted_avg(residual * residual + col(variance))
    actual_variance = (
        weighted_avg(actual_value * actual_value) - weighted_avg(actual_value) ** 2
    )
    return _metric_columns(actual, weighted_avg(residual), mse, actual_variance)


def _metric_columns(
    actual: ColumnOrName, mean_residual: Column, mse: Column, actual_variance: Column
) -> list[Column]:
    r2 = when(F.min(actual) < F.max(actual), 1 - try_divide(mse, actual_variance))
    return [
        mean_residual.alias("mean_residual"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
        verdict(r2).alias("verdict"),
    ]
