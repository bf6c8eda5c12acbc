"""Bivariate statistics: correlations, regression lines and confidence bands."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    greatest,
    isnull,
    lit,
    sequence,
    sqrt,
    struct,
)

from meterline.functions.values import ColumnOrName, as_column, finite
from meterline.operators.distributions import grid_position
from meterline.operators.moments import (
    Moments,
    collect_moments,
    collect_moments_by_group,
    collect_scaled_moments,
)
from meterline.operators.tally import WEIGHT, FrequencyTable
from meterline.sources.frames import create_small_df

_Z_SCORE_95 = 1.96


class Line(NamedTuple):
    """A line in slope-intercept form."""

    slope: float
    intercept: float

    @classmethod
    def least_squares(cls, moments: Moments, x: str, y: str) -> Self | None:
        """Fit the least-squares line of ``y`` on ``x``, or return None if ``x`` has no variance."""
        if not moments.varies(x):
            return None
        slope = moments.covariance(x, y) / moments.variance(x)
        return cls(slope, moments.mean(y) - slope * moments.mean(x))

    def at(self, x: ColumnOrName) -> Column:
        """Return the fitted value at ``x``."""
        return as_column(x) * self.slope + self.intercept

    def residual(self, x: ColumnOrName, y: ColumnOrName) -> Column:
        """Return ``y`` minus the fitted value at ``x``."""
        return as_column(y) - self.at(x)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are finite.

    Rows are grouped by a null bitmask, giving up to ``2 ** len(columns)`` groups, so pass only a
    few columns. Each pair pools the groups where both of its columns are present, so one scan
    covers all pairs. A pair is recomputed separately only if its sums overflow.
    """
    sorted_cols = sorted(columns)
    null_mask = sum(
        isnull(name).cast("int") * (1 << bit) for bit, name in enumerate(sorted_cols)
    )
    values_df = df.select(
        *(finite(name).alias(name) for name in sorted_cols)
    ).withColumn("_gaps", null_mask)
    group_moments = collect_moments_by_group(values_df, sorted_cols, ["_gaps"])

    def correlate(column_a: str, column_b: str) -> tuple[str, str, int, float | None]:
        pair_mask = 1 << sorted_cols.index(column_a) | 1 << sorted_cols.index(column_b)
        non_null_groups = (
            moments
            for (mask,), moments in group_moments.items()
            if not mask & pair_mask
        )
        pooled = Moments.pool([column_a, column_b], non_null_groups)
        if not pooled.is_finite:
            pooled = collect_scaled_moments(
                values_df.dropna(subset=[column_a, column_b]), [column_a, column_b]
            )
        return column_a, column_b, pooled.count, pooled.correlation(column_a, column_b)

    return create_small_df(
        df.sparkSession,
        itertools.starmap(correlate, itertools.combinations(sorted_cols, 2)),
        "column_a string, column_b string, pair_count bigint, correlation double",
    )


def confidence_band(
    freq_table: FrequencyTable, x: str, y: str, num_points: int
) -> DataFrame:
    """Compute the regression line and its 95% confidence band.

    Returns ``point``, ``x``, ``fitted``, ``band_low`` and ``band_high``. The band uses the sandwich
    estimator (White 1980), which is asymptotically equivalent to bootstrapping the rows but takes
    only one pass. The result is empty if ``x`` has fewer than two distinct values.
    """
    spark = freq_table.entries.sparkSession
    moments = collect_moments(freq_table.entries, [x, y], WEIGHT)
    line = Line.least_squares(moments, x, y)
    if line is None:
        schema = "point int, x double, fitted double, band_low double, band_high double"
        return create_small_df(spark, [], schema)

    mean_x = moments.mean(x)
    var_x = moments.variance(x)
    residual = line.residual(x, y)
    centered_x = col(x) - mean_x
    weighted_sq_error = col(WEIGHT) * residual * residual
    sums_df = freq_table.entries.agg(
        F.sum(weighted_sq_error).alias("level"),
        F.sum(weighted_sq_error * centered_x).alias("mixed"),
        F.sum(weighted_sq_error * centered_x * centered_x).alias("tilt"),
    )
    grid_df = sums_df.withColumn(
        "point", explode(sequence(lit(0), lit(num_points - 1)))
    )
    grid_x = grid_position(col("point"), *moments.range(x), num_points)
    scaled_offset = (grid_x - mean_x) / var_x
    variance = col("level") + scaled_offset * (
        2 * col("mixed") + scaled_offset * col("tilt")
    )
    margin = sqrt(greatest(variance, lit(0.0))) * (_Z_SCORE_95 / moments.count)
    fitted = line.at(grid_x)
    return grid_df.select(
        "point",
        grid_x.alias("x"),
        fitted.alias("fitted"),
        (fitted - margin).alias("band_low"),
        (fitted + margin).alias("band_high"),
    )


def accumulate_line_moments(
    periods_df: DataFrame,
    period_col: str,
    moments_col: str,
    output_col: str,
    include_current: bool,
) -> DataFrame:
    """Add ``output_col`` with the cumulative ``line_moments`` of all preceding periods.

    The current period is included if ``include_current`` is true. ``periods_df`` has one row per
    calendar period, so the window stays small regardless of the number of trips. Means are
    centered on the first period's means to avoid catastrophic cancellation.
    """
    window = Window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1
    )
    current = col(moments_col)
    baseline = col("_first")
    cumulative_count = F.sum(current.n).over(window)
    dx = current.mean_x - baseline.mean_x
    dy = current.mean_y - baseline.mean_y

    def cumulative_mean(value: Column) -> Column:
        return F.sum(current.n * value).over(window) / cumulative_count

    mean_dx = cumulative_mean(dx)
    mean_dy = cumulative_mean(dy)
    pooled = struct(
        cumulative_count.alias("n"),
        (baseline.mean_x + mean_dx).alias("mean_x"),
        (baseline.mean_y + mean_dy).alias("mean_y"),
        (cumulative_mean(current.var_x + dx * dx) - mean_dx * mean_dx).alias("var_x"),
        (cumulative_mean(current.var_y + dy * dy) - mean_dy * mean_dy).alias("var_y"),
        (cumulative_mean(current.cov + dx * dy) - mean_dx * mean_dy).alias("cov"),
        F.min(current.min_x).over(window).alias("min_x"),
        F.max(current.max_x).over(window).alias("max_x"),
        F.min(current.min_y).over(window).alias("min_y"),
        F.max(current.max_y).over(window).alias("max_y"),
    )
    with_baseline_df = periods_df.withColumn(
        "_first", first(moments_col).over(Window.orderBy(period_col))
    )
    return with_baseline_df.withColumn(output_col, pooled).drop("_first")
