"""Means and covariances: the sufficient statistics for linear models.

Spark aggregates them in one pass. The result is a matrix with one row and column per variable,
regardless of the number of trips, and the moments of disjoint sets of rows can be merged.
"""

import itertools
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterline.errors import ModelError
from meterline.functions.values import as_column, double_sql, quoted

# Above this ratio of squared mean to variance, cancellation loses too much precision.
_CANCELLATION_LIMIT = 1e4

# Sums of squares of values up to this magnitude do not overflow, regardless of row count.
_SAFE_MAGNITUDE = 1e100


@dataclass(frozen=True)
class Moments:
    """Count, means, ranges and scatter matrix (summed products of deviations) of ``columns``."""

    columns: tuple[str, ...]
    count: int
    means: np.ndarray
    scatter: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    @np.errstate(over="ignore", invalid="ignore")
    def pool(cls, columns: Sequence[str], partials: Iterable[Self]) -> Self:
        """Merge the partial moments of ``columns`` (Chan, Golub and LeVeque)."""
        partials = [partial.select(columns) for partial in partials if partial.count]
        if not partials:
            zeros = np.zeros(len(columns))
            return cls(tuple(columns), 0, zeros, np.outer(zeros, zeros), zeros, zeros)
        counts = np.array([partial.count for partial in partials], dtype=float)
        offsets = np.array([partial.means - partials[0].means for partial in partials])
        mean_offset = counts @ offsets / counts.sum()
        between_scatter = (offsets - mean_offset).T * counts @ (offsets - mean_offset)
        return cls(
            tuple(columns),
            sum(partial.count for partial in partials),
            partials[0].means + mean_offset,
            sum(partial.scatter for partial in partials) + between_scatter,
            np.min([partial.lows for partial in partials], axis=0),
            np.max([partial.highs for partial in partials], axis=0),
        )

    def select(self, columns: Sequence[str]) -> Self:
        """Return the moments of a subset of the columns, in the given order."""
        indices = [self.columns.index(name) for name in columns]
        scatter = self.scatter[np.ix_(indices, indices)]
        return type(self)(
            tuple(columns),
            self.count,
            self.means[indices],
            scatter,
            self.lows[indices],
            self.highs[indices],
        )

    def with_constants(self, constants: dict[str, float]) -> Self:
        """Return the moments with the given constant columns appended."""
        values = list(constants.values())
        return type(self)(
            (*self.columns, *constants),
            self.count,
            np.append(self.means, values),
            np.pad(self.scatter, (0, len(values))),
            np.append(self.lows, values),
            np.append(self.highs, values),
        )

    @property
    def is_finite(self) -> bool:
        """Whether the means and scatter matrix are finite; False if a sum overflowed."""
        return bool(np.isfinite(self.scatter).all() and np.isfinite(self.means).all())

    def mean(self, column: str) -> float:
        """Return the mean of a column."""
        return float(self.means[self.columns.index(column)])

    def range(self, column: str) -> tuple[float, float] | tuple[None, None]:
        """Return a column's minimum and maximum, or ``(None, None)`` if there are no rows."""
        index = self.columns.index(column)
        return (
            (float(self.lows[index]), float(self.highs[index]))
            if self.count
            else (None, None)
        )

    def varies(self, column: str) -> bool:
        """Return whether a column has at least two distinct values."""
        return self.count > 0 and self.variance(column) > 0

    def covariance(self, column_a: str, column_b: str) -> float:
        """Return the population covariance of two columns."""
        indices = self.columns.index(column_a), self.columns.index(column_b)
        return float(self.scatter[indices]) / self.count

    def variance(self, column: str) -> float:
        """Return the population variance of a column, which is exactly 0 if it is constant."""
        return self.covariance(column, column)

    def correlation(self, column_a: str, column_b: str) -> float | None:
        """Return the Pearson correlation, or None if either column has no variance."""
        if not (self.varies(column_a) and self.varies(column_b)):
            return None
        stddev_product = math.sqrt(self.variance(column_a)) * math.sqrt(
            self.variance(column_b)
        )
        return max(-1.0, min(1.0, self.covariance(column_a, column_b) / stddev_product))


def collect_moments(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> Moments:
    """Compute the moments of finite ``columns``, with ``weight`` as an optional frequency column."""
    return Moments.pool(
        columns, collect_moments_by_group(df, columns, (), weight).values()
    )


def collect_scaled_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments like ``collect_moments``, for scale-invariant uses such as correlation.

    If a sum overflows, a second pass divides each large-magnitude column by its maximum absolute
    value.
    """
    moments = collect_moments(df, columns)
    if not moments.is_finite:
        max_abs = {name: max(map(abs, moments.range(name))) for name in columns}
        cols_to_scale = [name for name in columns if max_abs[name] > _SAFE_MAGNITUDE]
        scaled_df = df.withColumns(
            {name: as_column(name) / max_abs[name] for name in cols_to_scale}
        )
        moments = collect_moments(scaled_df, columns)
    if not moments.is_finite:
        raise ModelError(f"Cannot sum {', '.join(columns)}: a value is not finite")
    return moments


def collect_moments_by_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], weight: str | None = None
) -> dict[tuple, Moments]:
    """Collect the moments for each grouping key. Use only keys with low, bounded cardinality.

    Within a group, a column must be either all finite or all null. Raw sums of products are
    several times faster than Spark's covariance aggregate. They lose precision when a column's
    variance is small relative to its mean; in that case a second pass sums mean-centered values.
    """
    origin = np.zeros(len(columns))
    group_moments = _aggregate_moments(df, columns, by, weight, origin)
    for index, name in enumerate(columns):
        non_null_groups = [
            group
            for group in group_moments.values()
            if not math.isnan(group.mean(name))
        ]
        pooled = Moments.pool([name], non_null_groups)
        min_value, max_value = pooled.range(name)
        mean = pooled.mean(name)
        if (
            min_value != max_value
            and pooled.variance(name) * _CANCELLATION_LIMIT < mean * mean
        ):
            origin[index] = mean
    return (
        _aggregate_moments(df, columns, by, weight, origin)
        if origin.any()
        else group_moments
    )


def _aggregate_moments(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    weight: str | None,
    origin: np.ndarray,
) -> dict[tuple, Moments]:
    value_exprs = [f"double({quoted(name)})" for name in columns]
    centered_exprs = [
        f"({expr} - {double_sql(center)})" if center else expr
        for expr, center in zip(value_exprs, origin, strict=True)
    ]
    weight_prefix = f"{quoted(weight)} * " if weight else ""
    pairs = itertools.combinations_with_replacement(centered_exprs, 2)
    agg_exprs = {
        "sums": [f"sum({weight_prefix}{expr})" for expr in centered_exprs],
        "products": [f"sum({weight_prefix}{left} * {right})" for left, right in pairs],
        "lows": [f"min({expr})" for expr in value_exprs],
        "highs": [f"max({expr})" for expr in value_exprs],
    }
    aggregated_df = df.groupBy(*by).agg(
        (F.sum(weight) if weight else F.count("*")).alias("rows"),
        *(
            F.expr(f"array({', '.join(exprs)}) AS {name}")
            for name, exprs in agg_exprs.items()
        ),
    )
    return {
        tuple(group[: len(by)]): _moments_from_sums(columns, group, origin)
        for group in aggregated_df.collect()
        if group.rows
    }


@np.errstate(over="ignore", invalid="ignore")
def _moments_from_sums(
    columns: Sequence[str], group: Row, origin: np.ndarray
) -> Moments:
    sums, min_values, max_values = (
        np.array(group[name], dtype=float) for name in ("sums", "lows", "highs")
    )
    products = np.empty((len(columns), len(columns)))
    upper_indices = np.triu_indices(len(columns))
    products[upper_indices] = products.T[upper_indices] = np.array(
        group.products, dtype=float
    )
    scatter = products - np.outer(sums, sums / group.rows)
    # Set exact moments for constant columns so that zero-variance checks need no tolerance.
    is_constant = min_values == max_values
    scatter[is_constant, :] = scatter[:, is_constant] = 0.0
    means = np.where(is_constant, min_values, origin + sums / group.rows)
    return Moments(tuple(columns), group.rows, means, scatter, min_values, max_values)
