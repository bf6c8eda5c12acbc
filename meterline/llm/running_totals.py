"""Ranks and running totals within groups that are too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, spark_partition_id, zeroifnull

from meterline.operators.combining import join_null_safe
from meterline.session import get_shuffle_partitions
from meterline.sources.workspace import materialize

_SLICE = "_slice"


def _earlier(group_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned evenly by group and sort key, regardless of group boundaries.

    Running totals are computed within each partition and offset by the same group's total from
    earlier partitions. The result does not depend on the partition boundaries.
    """

    _sliced: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Range-partition ``df`` by group and sort key.

        ``df`` is read twice, so keep it narrow. ``order_by`` must be unique within a group.
        """
        partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(materialize(partitioned).rows, group_by, order_by)

    @property
    def rows(self) -> DataFrame:
        """The input rows, with any columns added so far."""
        return self._sliced.drop(_SLICE)

    def with_total_before(self, name: str, amount: Column) -> Self:
        """Add the running total of ``amount`` within each group, excluding the current row."""
        keys = [_SLICE, *self._by]
        totals = self._sliced.groupBy(*keys).agg(F.sum(amount).alias("_total"))
        offset = F.sum("_total").over(_earlier(self._by, [_SLICE]))
        # At most one row per partition: only its first group can start in an earlier partition.
        offsets = materialize(
            totals.select(*keys, offset.alias("_carry")).dropna(subset="_carry")
        )
        partitioned = self._sliced.repartitionById(
            get_shuffle_partitions(totals.sparkSession), _SLICE
        )
        joined = join_null_safe(partitioned, broadcast(offsets.rows), keys, "left")
        local_total = F.sum(amount).over(_earlier(keys, self._order))
        total = zeroifnull("_carry") + zeroifnull(local_total)
        return replace(self, _sliced=joined.withColumn(name, total).drop("_carry"))

    def with_rank(self, name: str) -> Self:
        """Add each row's zero-based rank within its group."""
        return self.with_total_before(name, lit(1))
