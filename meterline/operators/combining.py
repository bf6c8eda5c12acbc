"""Skew-tolerant joins, unions and per-key selection."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from meterline.functions.values import ColumnOrName, all_of
from meterline.session import get_max_broadcast_rows, get_max_merge_tasks


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like ``union_all``, with each DataFrame's name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to at most ``get_max_merge_tasks`` partitions, without a shuffle.

    Use before a sketch or top-N query. Their partial results are merged on a single node, and with
    one task per file split, a large dataset would produce hundreds of thousands of them.
    """
    return df.coalesce(get_max_merge_tasks(df.sparkSession))


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``lookup`` of at most ``row_count`` rows, if small enough.

    Larger lookups use a sort-merge join, where AQE splits skewed partitions.
    """
    return lookup.hint(
        "broadcast"
        if row_count <= get_max_broadcast_rows(lookup.sparkSession)
        else "merge"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, keeping the key columns from ``left``."""
    aliases = {name: f"_right_{name}" for name in join_keys}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a rank limit of up to 1,000 in every task before the shuffle, so a large group
    is never sent in full to a single task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Tied rows must be exact duplicates."""
    return top_per_group(
        df, key_cols, [desc(name) for name in order_by], 1, "_age"
    ).drop("_age")
