"""Simple linear regression as column expressions, for any number of groups.

``line_moments`` aggregates each group into a small struct of sufficient statistics. The
least-squares fit, correlation and error of any other line are derived from it without another pass.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)


def line_moments(x: str, y: str) -> Column:
    """Aggregate the count, means, population (co)variances and ranges of two non-null columns."""
    return struct(
        count("*").alias("n"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        var_pop(x).alias("var_x"),
        var_pop(y).alias("var_y"),
        covar_pop(x, y).alias("cov"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        F.min(y).alias("min_y"),
        F.max(y).alias("max_y"),
    )


def _has_variance(moments: Column, axis: str) -> Column:
    # Compare min and max, since rounding error can give a constant column a nonzero variance.
    return moments[f"min_{axis}"] < moments[f"max_{axis}"]


def can_fit_line(moments: Column) -> Column:
    """True where the points have at least two distinct x values."""
    return _has_variance(moments, "x")


def slope(moments: Column) -> Column:
    """Return the least-squares slope: null if x is constant, or 0 if only y is constant."""
    ols_slope = when(
        _has_variance(moments, "y"), try_divide(moments["cov"], moments["var_x"])
    )
    return when(can_fit_line(moments), ols_slope.otherwise(0.0))


def intercept(moments: Column, line_slope: Column) -> Column:
    """Return the intercept of the line with the given slope through the centroid."""
    return moments["mean_y"] - line_slope * moments["mean_x"]


def correlation(moments: Column) -> Column:
    """Return the Pearson correlation, or null if either variable is constant."""
    pearson_r = try_divide(moments["cov"], sqrt(moments["var_x"] * moments["var_y"]))
    return when(_has_variance(moments, "x") & _has_variance(moments, "y"), pearson_r)


def fitted_line(moments: Column) -> list[Column]:
    """Return the least-squares fit as ``slope`` and ``intercept`` columns."""
    fitted_slope = slope(moments)
    return [
        fitted_slope.alias("slope"),
        intercept(moments, fitted_slope).alias("intercept"),
    ]


def mean_squared_error(
    moments: Column, line_slope: Column, line_intercept: Column
) -> Column:
    """Return the mean squared error of the given line over the group's points."""
    bias = intercept(moments, line_slope) - line_intercept
    variance = moments["var_y"] + line_slope * (
        line_slope * moments["var_x"] - 2 * moments["cov"]
    )
    return greatest(variance, lit(0.0)) + bias * bias


def r_squared(moments: Column, mse: Column) -> Column:
    """Return 1 - SSE/SST for a line with the given mean squared error, or null if y is constant."""
    return when(_has_variance(moments, "y"), 1 - try_divide(mse, moments["var_y"]))
