"""Mode and mean imputation of missing values."""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from decimal import Decimal
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, lit
from pyspark.sql.types import IntegralType, NumericType

from meterline.columns import (
    DROPPED_COLUMNS,
    MODE_IMPUTED_COLUMNS,
    PASSENGERS,
    REQUIRED_COLUMNS,
    TRIP_ID,
)
from meterline.functions.values import (
    as_column,
    finite,
    is_finite,
    null_if_int_overflow,
)
from meterline.operators.combining import broadcast_if_small, join_null_safe
from meterline.operators.order_statistics import mode
from meterline.operators.tally import WEIGHT, FrequencyTable
from meterline.sources.files import Journal
from meterline.sources.workspace import materialize

Number = int | float

# Maps a column name to an expression that replaces invalid values with null.
ValidValueExpr = Callable[[str], Column]


def known_for_cleaning(name: str) -> Column:
    """Replace non-finite values, and passenger counts that overflow an integer, with null."""
    return null_if_int_overflow(name) if name.lower() == PASSENGERS else finite(name)


def get_numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, excluding those in ``without``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name.lower() not in without
    ]


def get_imputable_columns(trips_df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the columns to impute during cleaning, as ``(mode columns, mean columns)``."""
    optional_cols = get_numeric_columns(
        trips_df, without=(TRIP_ID, *REQUIRED_COLUMNS, *DROPPED_COLUMNS)
    )
    mode_cols = [name for name in optional_cols if name.lower() in MODE_IMPUTED_COLUMNS]
    return mode_cols, [name for name in optional_cols if name not in mode_cols]


def compute_column_mode(df: DataFrame, name: str) -> Number | None:
    """Return the mode of a column's finite values (smallest on ties), or None if there are none."""
    counts_df = df.where(is_finite(name)).groupBy(name).count()
    mode_row = counts_df.orderBy(desc("count"), name).first()
    return None if mode_row is None else mode_row[0]


@dataclass(frozen=True)
class ImputationStats:
    """Partial aggregates for imputation, computed in a single scan.

    ``entries`` has one row per combination of values in the mode columns, with its row count and
    the sum and count of every mean column. Unlike with the built-in ``mode``, no task has to hold
    all of a column's distinct values. ``modes`` and ``means`` map source column names to their
    aliases in ``entries``.
    """

    entries: DataFrame
    modes: dict[str, str]
    means: dict[str, str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        modes: Sequence[str],
        means: Sequence[str],
        by: Sequence[str] = (),
        known: ValidValueExpr = finite,
    ) -> Self:
        """Aggregate the valid values of ``df``, grouped by the ``by`` columns."""
        mode_aliases = {name: f"_code{index}" for index, name in enumerate(modes)}
        mean_aliases = {name: f"_amount{index}" for index, name in enumerate(means)}
        values_df = df.select(*by, *map(known, [*mode_aliases, *mean_aliases]))
        entries_df = (
            values_df.toDF(*by, *mode_aliases.values(), *mean_aliases.values())
            .groupBy(*by, *mode_aliases.values())
            .agg(
                expr(f"count(*) AS {WEIGHT}"),
                *(
                    expr(f"sum(double({name})) AS {name}_sum")
                    for name in mean_aliases.values()
                ),
                *(
                    expr(f"count({name}) AS {name}_count")
                    for name in mean_aliases.values()
                ),
            )
        )
        return cls(entries_df, mode_aliases, mean_aliases)

    def stored(self) -> Self:
        """Return a copy with the aggregates materialized for reuse."""
        return replace(self, entries=FrequencyTable.from_counts(self.entries).entries)

    def statistics(self, by: Sequence[str] = ()) -> DataFrame:
        """Compute each column's mode or mean per group. Mode ties resolve to the smallest value."""
        counts_df = self.entries
        mode_aliases = self.modes.values()
        mean_aliases = self.means.values()
        if mode_aliases:
            # Every grouping set repeats both the sums and the counts, so the means are unaffected.
            sum_cols = [
                WEIGHT,
                *(
                    f"{name}_{suffix}"
                    for name in mean_aliases
                    for suffix in ("sum", "count")
                ),
            ]
            counts_df = counts_df.groupingSets(
                [[*by, alias] for alias in mode_aliases], *by, *mode_aliases
            ).agg(*(expr(f"sum({name}) AS {name}") for name in sum_cols))
        stats_df = counts_df.groupBy(*by).agg(
            *map(mode, mode_aliases),
            *(
                expr(f"try_divide(sum({name}_sum), sum({name}_count))")
                for name in mean_aliases
            ),
        )
        return stats_df.toDF(*by, *self.modes, *self.means)

    def gaps(self, name: str) -> Column:
        """Return the column's missing-value count for each row of ``entries``."""
        if name in self.modes:
            return expr(f"if({self.modes[name]} IS NULL, {WEIGHT}, 0)")
        return expr(f"{WEIGHT} - {self.means[name]}_count")


@dataclass(frozen=True)
class FillValues:
    """Imputation values keyed by lowercase column name; None if a column has no valid values."""

    modes: dict[str, Number | None]
    means: dict[str, Number | None]

    @classmethod
    def from_counts(cls, stats: ImputationStats) -> Self:
        """Compute the global modes and means from ``stats``."""
        if not stats.modes and not stats.means:
            return cls({}, {})
        [stats_row] = stats.statistics().collect()
        fill_values = {
            name: float(value) if isinstance(value, Decimal) else value
            for name, value in stats_row.asDict().items()
        }
        return cls(
            {name.lower(): fill_values[name] for name in stats.modes},
            {name.lower(): fill_values[name] for name in stats.means},
        )

    @classmethod
    def learn(
        cls, df: DataFrame, modes: Sequence[str] = (), means: Sequence[str] = ()
    ) -> Self:
        """Compute the modes and means of the given columns from their finite values."""
        return cls.from_counts(ImputationStats.of(df, modes, means))

    @classmethod
    def for_cleaning(cls, trips_df: DataFrame) -> Self:
        """Compute modes for categorical columns and means for all other optional numeric columns.

        Pass the raw trips: rows rejected during cleaning also contribute to the statistics.
        """
        mode_cols, mean_cols = get_imputable_columns(trips_df)
        return cls.from_counts(
            ImputationStats.of(trips_df, mode_cols, mean_cols, known=known_for_cleaning)
        )

    def fill(self, df: DataFrame, known: ValidValueExpr = finite) -> DataFrame:
        """Impute missing values in numeric columns that have a fill value, preserving their types.

        Means are truncated toward zero for integer columns.
        """
        fill_values = self.modes | self.means
        imputed_cols = {}
        for name in get_numeric_columns(df):
            if name.lower() in fill_values:
                value = fill_values[name.lower()]
                data_type = df.schema[name].dataType
                if value is not None and isinstance(data_type, IntegralType):
                    value = math.trunc(value)
                imputed_cols[name] = coalesce(
                    known(name), lit(value).try_cast(data_type)
                )
        return df.withColumns(imputed_cols)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the fill values to ``directory``, superseding any previous version."""
        Journal(spark, directory).append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self | None:
        """Load the latest fill values from ``directory``, or return None if none were saved."""
        record = Journal(spark, directory).latest()
        return None if record is None else cls(**record)


def impute_by_group(
    df: DataFrame,
    history_df: DataFrame,
    by: Sequence[str],
    modes: Sequence[str] = (),
    means: Sequence[str] = (),
) -> DataFrame:
    """Impute missing values with per-group modes and means from ``history_df``.

    Groups with no valid values fall back to the global statistic of ``history_df``.
    """
    stats = ImputationStats.of(history_df, modes, means, by).stored()
    fill_aliases = {
        name: f"_fill{index}" for index, name in enumerate([*modes, *means])
    }
    group_stats = materialize(stats.statistics(by).toDF(*by, *fill_aliases.values()))
    joined_df = join_null_safe(df, broadcast_if_small(*group_stats), by, "left")
    target_schema = df.select(*map(as_column, fill_aliases)).schema
    imputed_cols = {
        name: coalesce(finite(name), col(fill_aliases[name]).try_cast(field.dataType))
        for name, field in zip(fill_aliases, target_schema, strict=True)
    }
    return FillValues.from_counts(stats).fill(
        joined_df.withColumns(imputed_cols).drop(*fill_aliases.values())
    )
