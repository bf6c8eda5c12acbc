"""Tukey fences: values more than 1.5 interquartile ranges outside the quartiles are outliers."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, lit

from meterline import settings
from meterline.functions.values import all_of, is_between, is_finite
from meterline.operators.combining import broadcast_if_small, limit_partitions
from meterline.operators.order_statistics import (
    ROWS,
    compute_quantiles,
    approx_quantiles,
)
from meterline.operators.tally import FrequencyTable
from meterline.sources.workspace import materialize

QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}


def fence_bounds[T: (float, Column)](q1: T, q3: T) -> tuple[T, T]:
    """Return the lower and upper fences for the given quartiles."""
    margin = settings.IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


@dataclass(frozen=True)
class Fence:
    """Tukey fences for one column, computed from ``rows_in`` rows. Undefined for empty input."""

    column: str
    rows_in: int
    q1: float | None
    q3: float | None

    @property
    def bounds(self) -> tuple[float, float] | tuple[None, None]:
        """The lower and upper fences, or ``(None, None)`` for empty input."""
        return fence_bounds(self.q1, self.q3) if self.rows_in else (None, None)

    def contains(self, column: str | None = None) -> Column:
        """Test whether ``column`` (default ``self.column``) is within the fences, inclusive."""
        return (
            is_between(column or self.column, *self.bounds)
            if self.rows_in
            else lit(False)
        )


def inside(fences: Sequence[Fence]) -> Column:
    """Return a predicate matching rows within all of the fences."""
    return all_of(fence.contains() for fence in fences)


def _compute_fence(freq_table: FrequencyTable, column: str) -> tuple[Fence, Row]:
    [stats] = compute_quantiles(
        freq_table.where(is_finite(column)), column, QUARTILES
    ).collect()
    return Fence(column, stats[ROWS], stats.q1, stats.q3), stats


def compute_exact_fences(
    freq_table: FrequencyTable, columns: Sequence[str]
) -> list[Fence]:
    """Compute each column's fences from exact quartiles of the rows within all earlier fences."""
    fences: list[Fence] = []
    for column in columns:
        fence, _ = _compute_fence(freq_table, column)
        fences.append(fence)
        freq_table = freq_table.where(fence.contains())
    return fences


def compute_approx_fences(
    rows: DataFrame,
    columns: Sequence[str],
    rank_error: float = settings.QUARTILE_RANK_ERROR,
) -> list[Fence]:
    """Approximate ``compute_exact_fences`` with a relative rank error of at most ``rank_error``.

    Requires one scan per column but does not shuffle or materialize the rows, which suits
    high-cardinality columns.
    """
    fences: list[Fence] = []
    for column in columns:
        quartiles_expr = approx_quantiles(column, QUARTILES.values(), rank_error)
        filtered_df = limit_partitions(rows.where(inside(fences) & is_finite(column)))
        [(row_count, quartiles)] = filtered_df.agg(count("*"), quartiles_expr).collect()
        fences.append(Fence(column, row_count, *(quartiles or (None, None))))
    return fences


def trim(rows: DataFrame, columns: Sequence[str], rank_error: float = 0.0) -> DataFrame:
    """Remove outliers column by column. Quartiles are exact unless ``rank_error`` is nonzero.

    Missing values are excluded from the quartiles, and their rows are dropped.
    """
    if rank_error:
        return rows.where(inside(compute_approx_fences(rows, columns, rank_error)))
    return rows.where(
        inside(compute_exact_fences(FrequencyTable.of(rows, *columns), columns))
    )


def iter_fences_until_stable(
    freq_table: FrequencyTable, columns: Sequence[str]
) -> Iterator[list[Fence]]:
    """Yield the fences of each trimming pass, up to and including the first that removes no rows.

    Remaining rows are tracked as one interval per column, so the query plan does not grow with
    the number of passes.
    """
    intervals = dict.fromkeys(columns, (-math.inf, math.inf))
    converged = False
    while not converged:
        converged, fences = True, []
        for column in columns:
            is_inlier = all_of(
                is_between(name, *bounds) for name, bounds in intervals.items()
            )
            fence, stats = _compute_fence(freq_table.where(is_inlier), column)
            if not fence.rows_in:
                return
            lower, upper = fence.bounds
            intervals[column] = (max(lower, stats.least), min(upper, stats.greatest))
            converged &= intervals[column] == (stats.least, stats.greatest)
            fences.append(fence)
        yield fences


def find_outliers_by_group(
    rows: DataFrame, column: str, by: Sequence[str], min_rows: int
) -> DataFrame:
    """Return rows outside their group's fences, with ``lower_fence`` and ``upper_fence`` added.

    Groups with fewer than ``min_rows`` rows are skipped.
    """
    quartiles_df = compute_quantiles(
        FrequencyTable.of(rows, *by, column), column, QUARTILES, by
    )
    lower, upper = fence_bounds(col("q1"), col("q3"))
    has_outliers = (col("least") < lower) | (col("greatest") > upper)
    fences_df = quartiles_df.where((col(ROWS) >= min_rows) & has_outliers).select(
        *by, lower.alias("lower_fence"), upper.alias("upper_fence")
    )
    joined_df = rows.join(broadcast_if_small(*materialize(fences_df)), list(by))
    return joined_df.where(~col(column).between(col("lower_fence"), col("upper_fence")))
