"""Frequency tables: rows aggregated to their distinct values, each with a weight.

Fares and distances have low cardinality, so a frequency table of billions of trips is small. It is
built in one scan with map-side aggregation and materialized. Exact quantiles, histograms and model
fits then scan this table instead of the trips. It does not have to be small: it is an ordinary
distributed table, and a large one is sorted in range partitions (slices).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    spark_partition_id,
    zeroifnull,
)

from meterline.functions.values import ColumnOrName
from meterline.operators.combining import join_null_safe
from meterline.session import get_shuffle_partitions, get_max_slice_rows
from meterline.sources.workspace import materialize

WEIGHT = "weight"
COPY_INDEX = "copy"

_SLICE = "_slice"
_SLICES_PER_SHUFFLE_PARTITION = 8


def running_total_name(weight: str = WEIGHT) -> str:
    """Return the name of the inclusive cumulative sum column added by ``running_totals``."""
    return f"{weight}_running"


def total(weight: str = WEIGHT) -> str:
    """Return the name of the group total column added by ``running_totals``."""
    return f"{weight}_total"


@dataclass(frozen=True)
class FrequencyTable:
    """A DataFrame of weighted entries and an upper bound on its row count."""

    entries: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, *columns: ColumnOrName) -> Self:
        """Count the rows with each combination of values in ``columns``."""
        return cls.from_counts(df.groupBy(*columns).agg(count("*").alias(WEIGHT)))

    @classmethod
    def of_each(cls, df: DataFrame, *columns: str) -> Self:
        """Count each column's values in one scan. An entry is null in all other columns."""
        grouped = df.groupingSets([[name] for name in columns], *columns)
        return cls.from_counts(grouped.agg(count("*").alias(WEIGHT)))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> Self:
        """Materialize rows that already have weights as a frequency table.

        They are read back in one task per slice, so passes over a small table need no shuffle.
        """
        entries, size = materialize(counts)
        return cls(
            entries.coalesce(_compute_slice_count(counts.sparkSession, size)), size
        )

    @property
    def is_large(self) -> bool:
        """Whether there may be more entries than one task should sort."""
        return self.size > get_max_slice_rows(self.entries.sparkSession)

    def where(self, condition: Column) -> Self:
        """Filter the entries by ``condition``."""
        return type(self)(self.entries.where(condition), self.size)

    def with_columns(self, columns: dict[str, Column]) -> Self:
        """Return the table with derived columns added."""
        return type(self)(self.entries.withColumns(columns), self.size)

    def regroup(self, *columns: ColumnOrName) -> Self:
        """Re-aggregate the weights by ``columns``.

        For a large table, the result is materialized and counted, as it often fits in one slice.
        """
        names = [column if isinstance(column, str) else None for column in columns]
        if {*names, WEIGHT} == set(self.entries.columns):
            return self
        counts = self.entries.groupBy(*columns).agg(expr(f"sum({WEIGHT}) AS {WEIGHT}"))
        return (
            self.from_counts(counts) if self.is_large else type(self)(counts, self.size)
        )

    def numbered_rows(self) -> DataFrame:
        """Explode each entry into one row per occurrence, with a zero-based ``copy`` index.

        Sampling by values and index treats every row independently, regardless of file layout.
        Copies beyond the slice row limit are repartitioned across all tasks to avoid skew.
        """
        spark = self.entries.sparkSession
        chunk_size = get_max_slice_rows(spark)
        overflow_chunks = (
            self.entries.where(col(WEIGHT) > chunk_size)
            .withColumn(
                "_first",
                explode(expr(f"sequence({chunk_size}, {WEIGHT} - 1, {chunk_size})")),
            )
            .repartition(get_shuffle_partitions(spark))
        )
        chunks = self.entries.withColumn("_first", lit(0)).union(overflow_chunks)
        copy_indices = expr(
            f"sequence(_first, least(_first + {chunk_size}, {WEIGHT}) - 1)"
        )
        return chunks.withColumn(COPY_INDEX, explode(copy_indices)).drop(
            "_first", WEIGHT
        )

    def running_totals(
        self,
        order_by: Sequence[ColumnOrName],
        group_by: Sequence[str] = (),
        weights: Sequence[str] = (WEIGHT,),
    ) -> DataFrame:
        """Return the entries with the running total and overall total of each weight per group.

        Entries must be unique on ``group_by`` and ``order_by``. They are range-partitioned into
        slices of similar size, so a group too large for one task is summed per slice, and each
        partial sum is then offset by the group's weight in the preceding slices.
        """
        slice_window = Window.partitionBy(_SLICE, *group_by).orderBy(*order_by)
        running_sums = {
            running_total_name(name): F.sum(name).over(_cumulative_window(slice_window))
            for name in weights
        }
        slice_totals = {
            total(name): F.sum(name).over(_unbounded_window(slice_window))
            for name in weights
        }
        if not self.is_large:
            single_slice = _with_slice_id(self.entries.coalesce(1))
            return single_slice.withColumns(running_sums | slice_totals).drop(_SLICE)

        num_slices = _compute_slice_count(self.entries.sparkSession, self.size)
        # Range boundaries are sampled; materialize so that both uses below see the same slices.
        sliced, _ = materialize(
            _with_slice_id(
                self.entries.repartitionByRange(num_slices, *group_by, *order_by)
            )
        )
        offsets = broadcast(_compute_split_group_offsets(sliced, group_by, weights))
        partitioned = sliced.repartitionById(num_slices, _SLICE)
        sums = {
            name: partial_sum + zeroifnull(name)
            for name, partial_sum in running_sums.items()
        }
        sums |= {
            name: coalesce(name, partial_sum)
            for name, partial_sum in slice_totals.items()
        }
        return (
            join_null_safe(partitioned, offsets, [_SLICE, *group_by], "left")
            .withColumns(sums)
            .drop(_SLICE)
        )


def _compute_slice_count(spark: SparkSession, row_count: int) -> int:
    required_slices = max(1, math.ceil(row_count / get_max_slice_rows(spark)))
    return min(
        required_slices, _SLICES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(spark)
    )


def _with_slice_id(df: DataFrame) -> DataFrame:
    return df.withColumn(_SLICE, spark_partition_id())


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _compute_split_group_offsets(
    sliced: DataFrame, group_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute the per-slice running total offset and the group total for groups that span slices.

    Only the first and last group of a slice can be split, so there are at most two rows per slice.
    """
    partial_sums = sliced.groupBy(_SLICE, *group_by).agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    group_window = Window.partitionBy(*group_by).orderBy(_SLICE)
    offsets = {
        running_total_name(name): F.sum(name).over(_cumulative_window(group_window))
        - col(name)
        for name in weights
    }
    offsets |= {
        total(name): F.sum(name).over(_unbounded_window(group_window))
        for name in weights
    }
    offsets["_is_cut"] = count("*").over(_unbounded_window(group_window)) > 1
    return partial_sums.withColumns(offsets).where("_is_cut").drop("_is_cut", *weights)
