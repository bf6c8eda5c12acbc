"""Keyed upserts and inserts whose cost scales with the batch size rather than the table size.

Every update is idempotent, which makes reruns and replayed streaming micro-batches safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from meterline.functions.values import all_of
from meterline.operators.combining import (
    broadcast_if_small,
    join_null_safe,
    latest_per_key,
)
from meterline.sources.stored_table import StoredTable
from meterline.sources.workspace import cached


class KeyedTable:
    """A merge-on-read table that exposes the latest row per ``key``, according to ``order_by``.

    Upserts are append-only. Superseded rows are filtered out on read and permanently removed
    during compaction. Rows that tie on ``key`` and ``order_by`` must be exact duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        self.table = StoredTable(spark, f"{path}/versions")
        self._key, self._order = key, order_by

    def current(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, keeping the latest row per key."""
        return latest_per_key(df, self._key, self._order)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by key. A later version already in the table takes precedence."""
        self.table.append(self.current(df), compact=self.current)

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self.current(self.table.read())


def build_range_filter(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a scan filter limiting each of the integer ``columns`` to its min/max in ``df``."""
    if not columns:
        return lit(True)
    [ranges] = df.agg(*(array(F.min(name), F.max(name)) for name in columns)).collect()
    return all_of(
        col(name).between(*bounds) for name, bounds in zip(columns, ranges, strict=True)
    )


def filter_new_records(
    table: StoredTable,
    df: DataFrame,
    key: Sequence[str],
    range_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in the table. Keys must be unique on both sides.

    A key must determine its row's partition and its non-null ``range_columns``, which are used to
    prune the table scan. The stored keys are then semi-joined with those in ``df``, so that a
    small batch never causes them to be shuffled.
    """
    if not table.exists:
        return df
    partition_counts = table.partitions_of(df)
    row_count = sum(partition_counts.values())
    stored_keys = (
        table.read(partition_counts)
        .where(build_range_filter(df, range_columns))
        .select(*key)
    )
    matched_keys = join_null_safe(
        stored_keys, broadcast_if_small(df.select(*key), row_count), key, "left_semi"
    )
    return join_null_safe(
        df, broadcast_if_small(matched_keys, row_count), key, "left_anti"
    )


def insert_new(
    table: StoredTable,
    df: DataFrame,
    key: Sequence[str],
    range_columns: Sequence[str] = (),
) -> None:
    """Append the rows of ``df`` selected by ``filter_new_records``. Keys must be unique."""
    if not table.exists:
        table.replace(table.clustered(df))
        return
    with cached(df):
        table.append(table.clustered(filter_new_records(table, df, key, range_columns)))
