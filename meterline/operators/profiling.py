"""Profiling of raw tables: schema, previews, column statistics and value frequencies."""

import itertools
import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
)

from meterline import settings
from meterline.columns import COLUMN_NAME
from meterline.functions.values import as_column, finite, is_finite_sql, quoted
from meterline.operators.combining import union_all, limit_partitions
from meterline.operators.order_statistics import ROWS
from meterline.operators.tally import WEIGHT, FrequencyTable, running_total_name
from meterline.sources.frames import create_small_df

_UNSORTABLE = re.compile(r"\bmap<|\bvariant\b")

# Wider aggregations exceed Spark's whole-stage codegen limits and run several times slower.
_COLUMNS_PER_SCAN = 4

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15


def describe_schema(rows: DataFrame) -> DataFrame:
    """Return ``position``, ``column_name``, ``data_type`` and ``row_count`` for each column."""
    row_count = rows.count()
    return create_small_df(
        rows.sparkSession,
        [
            (position, *field, row_count)
            for position, field in enumerate(rows.dtypes, start=1)
        ],
        "position int, column_name string, data_type string, row_count bigint",
    )


def take_ordered(rows: DataFrame, count: int = settings.PREVIEW_ROWS) -> DataFrame:
    """Return the first ``count`` rows, sorted by all sortable columns in schema order.

    Sorting makes the result independent of the file layout.
    """
    sort_cols = [
        as_column(name)
        for name, data_type in rows.dtypes
        if not _UNSORTABLE.search(data_type)
    ]
    return limit_partitions(rows).orderBy(*sort_cols or [lit(None)]).limit(count)


def stable_preview(rows: DataFrame, count: int = settings.PREVIEW_ROWS) -> DataFrame:
    """Run ``take_ordered``, optimized for a wide table whose first column is an ID.

    Scanning only the ID column finds the preview's upper bound. Predicate pushdown then lets the
    full-width scan skip nearly every row group.
    """
    id_col = as_column(rows.columns[0])
    id_rows = take_ordered(rows.select(id_col), count).collect()
    if id_rows and isinstance(max_id := id_rows[-1][0], int):
        rows = rows.where(id_col.isNull() | (id_col <= max_id))
    return take_ordered(rows, count)


def _finite_sql(rows: DataFrame, name: str) -> str:
    """Build SQL that selects a column of any type, replacing non-finite numbers with null."""
    column_types = {column.lower(): data_type for column, data_type in rows.dtypes}
    if column_types[name.lower()] not in ("double", "float"):
        return quoted(name)
    # Adding zero normalizes -0.0 to 0.0, which sketches would otherwise count as distinct values.
    return f"if({is_finite_sql(name)}, {quoted(name)} + 0D, NULL)"


def _aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    build_value_sql: Callable[[str], str],
    build_agg_sql: Callable[[str, str], str],
) -> DataFrame:
    """Compute one row of aggregates per column in a single scan.

    ``build_value_sql`` maps SQL for a column's finite values to SQL for the values to aggregate.
    It is applied in a separate projection because Spark cannot use codegen inside a sketch.
    ``build_agg_sql`` returns a SQL list of named aggregates over the raw and transformed columns.
    """
    select_exprs, agg_structs = [], []
    for index, name in enumerate(columns):
        raw_alias = f"stored{index}"
        value_alias = f"value{index}"
        select_exprs += [
            f"{quoted(name)} AS {raw_alias}",
            f"{build_value_sql(_finite_sql(rows, name))} AS {value_alias}",
        ]
        agg_structs.append(expr(f"struct({build_agg_sql(raw_alias, value_alias)})"))
    stats_by_column = map_from_arrays(lit(list(columns)), array(*agg_structs))
    stats_df = (
        rows.selectExpr(*select_exprs)
        .agg(stats_by_column.alias("by_name"))
        .select(explode("by_name"))
    )
    return stats_df.select(col("key").alias(COLUMN_NAME), "value.*")


def _as_double_sql(value: str) -> str:
    return f"double({value})"


def _hashed_sql(value: str) -> str:
    return f"if({value} IS NULL, NULL, xxhash64({value}))"


def _profile_sql(stored: str, value: str) -> str:
    return f"""
        count(*) - count({stored}) AS null_count,
        count({stored}) - count({value}) AS nonfinite_count,
        count({value}) AS finite_count,
        count_if({value} = 0) AS zero_count,
        count_if({value} < 0) AS negative_count,
        min({value}) AS min_value,
        max({value}) AS max_value,
        avg({value}) AS mean_value,
        stddev_samp({value}) AS stddev_value"""


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null counts, non-finite counts and finite-value statistics per numeric column.

    Columns are processed in small batches. Column pruning ensures that each is read only once.
    """
    batches = itertools.batched(columns, _COLUMNS_PER_SCAN)
    return union_all(
        _aggregate_per_column(rows, batch, _as_double_sql, _profile_sql)
        for batch in batches
    )


def estimate_distinct(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``value_count`` and a HyperLogLog ``distinct_estimate`` per column.

    Nulls and non-finite numbers are excluded. Values are hashed first so that the same sketch
    supports every data type.
    """
    return _aggregate_per_column(
        limit_partitions(rows),
        columns,
        _hashed_sql,
        lambda _, value: f"""
            count({value}) AS value_count,
            hll_sketch_estimate(hll_sketch_agg({value}, {_DISTINCT_SKETCH_BITS}))
                AS distinct_estimate""",
    )


def estimate_frequent(
    rows: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find frequent values of numeric columns: ``column_name``, ``value`` and ``count_estimate``.

    Includes every value that makes up at least ``min_support`` of a column's finite values, and
    none below half that. A fixed-size frequent-items sketch keeps the frequency error within a
    fifth of ``min_support``.
    """
    top_k = math.ceil(2 / min_support) + 1
    max_items_tracked = math.ceil(15 / min_support)
    top_k_df = _aggregate_per_column(
        limit_partitions(rows),
        columns,
        _as_double_sql,
        lambda _, value: f"""
            count({value}) AS value_count,
            approx_top_k({value}, {top_k}, {max_items_tracked}) AS candidates""",
    )
    candidates_df = top_k_df.select(
        COLUMN_NAME,
        "value_count",
        inline("candidates").alias("value", "count_estimate"),
    )
    is_frequent = col("count_estimate") >= col("value_count") * (0.75 * min_support)
    return candidates_df.where(isnotnull("value") & is_frequent).drop("value_count")


def rank_values_by_frequency(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each numeric column's distinct values by count descending, then value ascending.

    Returns ``column_name``, ``frequency_rank``, ``value``, ``rows`` and ``is_mode``. Missing values
    are grouped under null, which ranks last on ties and is never the mode.
    """
    value_cols = [finite(name).cast("double").alias(name) for name in columns]
    combinations_df = rows.groupBy(*value_cols).agg(F.count("*").alias(WEIGHT))
    counts_df = (
        combinations_df.unpivot(WEIGHT, None, COLUMN_NAME, "value")
        .groupBy(COLUMN_NAME, "value")
        .agg(F.sum(WEIGHT).alias(WEIGHT))
    )
    freq_table = FrequencyTable.from_counts(counts_df).with_columns(
        {"place": lit(1), "known": isnotnull("value").cast("int")}
    )
    ranked_df = freq_table.running_totals(
        [desc(WEIGHT), asc_nulls_last("value")], [COLUMN_NAME], ["place", "known"]
    )
    return ranked_df.select(
        COLUMN_NAME,
        col(running_total_name("place")).cast("int").alias("frequency_rank"),
        "value",
        col(WEIGHT).alias(ROWS),
        (isnotnull("value") & (col(running_total_name("known")) == 1)).alias("is_mode"),
    )
