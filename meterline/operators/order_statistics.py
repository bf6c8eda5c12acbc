"""Exact quantiles, medians and modes from frequency tables, and approximate quantiles."""

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    rint,
    try_divide,
    when,
)

from meterline import settings
from meterline.columns import FARE, TRIP_COUNT
from meterline.functions.values import quoted
from meterline.operators.tally import WEIGHT, FrequencyTable, running_total_name, total

ROWS = "rows"

# About a cent or a hundredth of a mile, and exact in binary. Affects performance, not results.
_ROUNDING_STEP = 2.0**-7


def row_count(weight: str = WEIGHT, condition: Column | None = None) -> Column:
    """Aggregate frequency table entries into their source row count, or 0 if there are none."""
    filtered_weight = weight if condition is None else when(condition, col(weight))
    return coalesce(F.sum(filtered_weight), lit(0))


def mean(value: str, weight: str = WEIGHT, condition: Column | None = None) -> Column:
    """Aggregate frequency table entries into the weighted mean of the non-null values."""
    is_included = (
        isnotnull(value) if condition is None else isnotnull(value) & condition
    )
    filtered_weight = when(is_included, col(weight))
    return try_divide(F.sum(col(value) * filtered_weight), F.sum(filtered_weight))


def mode(value: str, weight: str = WEIGHT) -> Column:
    """Aggregate entries that are unique on ``value`` into the non-null mode (smallest on ties)."""
    value = quoted(value)
    return expr(
        f"min_by({value}, if({value} IS NULL, NULL, struct(-{weight}, {value})))"
    )


def quantile(value: str, probability: Fraction, weight: str = WEIGHT) -> Column:
    """Aggregate running totals into the value at rank ``ceil(probability * n)``."""
    numerator = probability.numerator
    denominator = probability.denominator
    rank_predicate = (
        f"{running_total_name(weight)} * {denominator} >= {total(weight)} * {numerator}"
    )
    return expr(f"min(if({rank_predicate}, {quoted(value)}, NULL))")


def median(value: str, weight: str = WEIGHT) -> Column:
    """Aggregate running totals into the median, averaging the middle values for an even count."""
    lower, upper = (
        f"min(if({running_total_name(weight)} * 2 {operator} {total(weight)}, {quoted(value)}, NULL))"
        for operator in (">=", ">")
    )
    return expr(f"{lower} / 2 + {upper} / 2")


def approx_quantiles(
    value: str,
    probabilities: Iterable[float | Fraction],
    rank_error: float = settings.QUARTILE_RANK_ERROR,
) -> Column:
    """Aggregate unweighted rows into quantiles with relative rank error at most ``rank_error``."""
    # Double the nominal accuracy to allow for the error introduced by merging sketches.
    return percentile_approx(
        value, list(map(float, probabilities)), math.ceil(2 / rank_error)
    )


def compute_mode(freq_table: FrequencyTable, value: str) -> int | float | None:
    """Return the most frequent non-null value (smallest on ties), or None if there are none."""
    [(mode_value,)] = freq_table.regroup(value).entries.agg(mode(value)).collect()
    return mode_value


def compute_quantiles(
    freq_table: FrequencyTable,
    value: str,
    probabilities: Mapping[str, Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute per-group ``rows``, ``least``, ``greatest`` and named quantiles of a finite column."""
    if freq_table.is_large and not by:
        freq_table = _compress_for_quantiles(freq_table, value, probabilities)
    return _compute_quantiles_by_sort(freq_table, value, probabilities, by)


def _compute_quantiles_by_sort(
    freq_table: FrequencyTable,
    value: str,
    probabilities: Mapping[str, Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    cumulative_df = freq_table.regroup(*by, value).running_totals([value], by)
    quantile_exprs = [
        quantile(value, probability) for probability in probabilities.values()
    ]
    stats_df = cumulative_df.groupBy(*by).agg(
        row_count(), F.min(value), F.max(value), *quantile_exprs
    )
    return stats_df.toDF(*by, ROWS, "least", "greatest", *probabilities)


def _compress_for_quantiles(
    freq_table: FrequencyTable, value: str, probabilities: Mapping[str, Fraction]
) -> FrequencyTable:
    """Compress a frequency table, preserving its exact row count, min, max and given quantiles.

    Rounding is monotonic, so the quantile of the rounded values equals the rounded quantile.
    Only values in the same rounding bucket as the min, max or a quantile need full precision.
    """
    rounded = rint(col(value) / _ROUNDING_STEP) * _ROUNDING_STEP
    rounded_table = freq_table.regroup(rounded.alias(value))
    [(_, *target_buckets)] = _compute_quantiles_by_sort(
        rounded_table, value, probabilities
    ).collect()
    compressed_value = when(rounded.isin(target_buckets), col(value)).otherwise(rounded)
    return freq_table.regroup(compressed_value.alias(value))


def compute_central_tendency(
    freq_table: FrequencyTable, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-group ``rows``, ``mean``, ``median`` and ``mode`` of a non-null column."""
    cumulative_df = freq_table.regroup(*by, value).running_totals([value], by)
    stats_df = cumulative_df.groupBy(*by).agg(
        row_count(), mean(value), median(value), mode(value)
    )
    return stats_df.toDF(*by, ROWS, "mean", "median", "mode")


def fare_center(freq_table: FrequencyTable, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-group ``trip_count``, ``mean_fare``, ``median_fare`` and ``mode_fare``."""
    stats_df = compute_central_tendency(freq_table, FARE, by)
    return stats_df.toDF(*by, TRIP_COUNT, "mean_fare", "median_fare", "mode_fare")
