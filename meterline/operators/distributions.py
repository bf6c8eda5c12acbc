"""Histograms, kernel density estimates and distances between distributions."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from meterline.columns import COLUMN_NAME
from meterline.operators.combining import union_labelled
from meterline.operators.moments import collect_moments
from meterline.operators.order_statistics import ROWS, mean, median, row_count
from meterline.operators.tally import WEIGHT, FrequencyTable, running_total_name, total
from meterline.sources.frames import create_small_df

# Beyond this many bandwidths a Gaussian kernel is below 3e-18 of its peak.
_KERNEL_CUTOFF = 9


def compute_histograms(
    freq_table: FrequencyTable, columns: Sequence[str], bins: int
) -> DataFrame:
    """Compute an equal-width histogram for each of ``columns``.

    Returns ``column_name``, ``bin``, ``bin_low``, ``bin_high`` and ``rows``. Bins span a column's
    minimum to maximum, padded by 0.5 on each side if those are equal. The last bin includes its
    upper edge and empty bins are kept. Nulls are ignored, and a column without values has no bins.
    """
    [ranges] = freq_table.entries.agg(
        *(array(F.min(name), F.max(name)) for name in columns)
    ).collect()
    bin_rows, bin_exprs = [], []
    for name, (low, high) in zip(columns, ranges, strict=True):
        bin_expr = lit(None)
        if low is not None:
            low, high = (
                (low - 0.5, high + 0.5) if low == high else (float(low), float(high))
            )
            edges = [low + (high - low) * (index / bins) for index in range(bins)] + [
                high
            ]
            bin_rows += [
                (name, index, *edges[index : index + 2]) for index in range(bins)
            ]
            bin_expr = bin_index(col(name), low, high, bins)
        bin_exprs.append(bin_expr.cast("int").alias(name))

    binned = freq_table.entries.select(WEIGHT, *bin_exprs).unpivot(
        WEIGHT, None, COLUMN_NAME, "bin"
    )
    counts = binned.groupBy(COLUMN_NAME, "bin").agg(F.sum(WEIGHT).alias(ROWS))
    all_bins = create_small_df(
        counts.sparkSession,
        bin_rows,
        "column_name string, bin int, bin_low double, bin_high double",
    )
    # Safe to broadcast: there are at most bins + 1 counts per column.
    return all_bins.join(broadcast(counts), [COLUMN_NAME, "bin"], "left").fillna(
        {ROWS: 0}
    )


def bin_index(value: Column, low: float, high: float, bins: int) -> Column:
    """Return the equal-width bin index of ``value`` between ``low`` and ``high``, inclusive."""
    index = floor(try_divide((value - low) * bins, lit(high - low)))
    return when(value.isNotNull(), least(index, lit(bins - 1))).cast("int")


def compute_histogram(
    freq_table: FrequencyTable, column: str, bins: int, count_col: str = ROWS
) -> DataFrame:
    """Run ``compute_histograms`` for a single column, returning the counts in ``count_col``."""
    return (
        compute_histograms(freq_table, [column], bins)
        .drop(COLUMN_NAME)
        .withColumnRenamed(ROWS, count_col)
    )


def grid_position(index: Column, low: float, high: float, num_points: int) -> Column:
    """Map a zero-based ``index`` onto a uniform grid of ``num_points`` from ``low`` to ``high``."""
    return when(index == num_points - 1, high).otherwise(
        index * ((high - low) / (num_points - 1)) + low
    )


def density(freq_table: FrequencyTable, column: str, num_points: int) -> DataFrame:
    """Estimate Gaussian kernel density on a uniform grid: ``point``, ``column`` and ``density``.

    The bandwidth follows Scott's rule. Each entry contributes only to points within the kernel
    cutoff, which narrows as the data grows. Returns no rows for fewer than two distinct values.
    """
    spark = freq_table.entries.sparkSession
    moments = collect_moments(freq_table.entries, [column], WEIGHT)
    if not moments.varies(column):
        return create_small_df(spark, [], f"point int, {column} double, density double")
    count, (low, high) = moments.count, moments.range(column)
    bandwidth = math.sqrt(moments.variance(column) * count / (count - 1)) * count**-0.2
    step = (high - low) / (num_points - 1)

    nearest = F.round((col(column) - low) / step).cast("int")
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step)
    support_points = sequence(
        greatest(nearest - radius, lit(0)), least(nearest + radius, lit(num_points - 1))
    )
    position = grid_position(col("point"), low, high, num_points)
    distance = (position - col(column)) / bandwidth
    contributions = freq_table.entries.withColumn(
        "point", explode(support_points)
    ).select("point", (col(WEIGHT) * exp(distance * distance / -2)).alias("mass"))
    all_points = spark.range(num_points).select(col("id").cast("int"), lit(0.0))
    kernel_sums = (
        contributions.union(all_points)
        .groupBy("point")
        .agg(F.sum("mass").alias("mass"))
    )
    normalizer = count * bandwidth * math.sqrt(2 * math.pi)
    return kernel_sums.select(
        "point", position.alias(column), (col("mass") / normalizer).alias("density")
    )


def compute_distribution_shift(
    baseline: DataFrame, sources: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compare the distributions of finite-valued ``columns`` in each source against ``baseline``.

    Returns counts, means and exact medians for both datasets, and ``max_gap``, the
    Kolmogorov-Smirnov distance. All datasets share one frequency table with a weight column each,
    so every input is scanned once.
    """
    datasets = {"base": baseline, **sources}
    value_counts = {
        label: df.groupingSets([[name] for name in columns], *columns).count()
        for label, df in datasets.items()
    }
    unpivoted = union_labelled(value_counts, "side").unpivot(
        ["side", "count"], None, COLUMN_NAME, "value"
    )
    counts = (
        unpivoted.where(isnotnull("value"))
        .groupBy(COLUMN_NAME, "value")
        .agg(
            *(
                row_count("count", col("side") == label).alias(label)
                for label in datasets
            )
        )
    )
    running_totals = FrequencyTable.from_counts(counts).running_totals(
        ["value"], [COLUMN_NAME], list(datasets)
    )

    def compare_to_baseline(source: str) -> Column:
        cdfs = [
            try_divide(running_total_name(label), total(label))
            for label in ("base", source)
        ]
        return struct(
            lit(source).alias("source"),
            F.sum("base").alias("base_count"),
            F.sum(source).alias("source_count"),
            mean("value", "base").alias("base_mean"),
            mean("value", source).alias("source_mean"),
            median("value", "base").alias("base_median"),
            median("value", source).alias("source_median"),
            F.max(F.abs(cdfs[0] - cdfs[1])).alias("max_gap"),
        )

    comparisons = (
        running_totals.groupBy(COLUMN_NAME)
        .agg(array(*map(compare_to_baseline, sources)).alias("comparisons"))
        .select(COLUMN_NAME, inline("comparisons"))
    )
    pairs = [(source, name) for source in sources for name in columns]
    all_pairs = create_small_df(
        baseline.sparkSession, pairs, "source string, column_name string"
    )
    joined = all_pairs.join(comparisons, ["source", COLUMN_NAME], "left")
    return joined.fillna({"base_count": 0, "source_count": 0})
