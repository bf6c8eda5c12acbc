"""Reconcile each trip's duplicates, refunds and rebills into a single billed record.

A negative fare is a refund and cancels the trip's records with exactly the opposite fare. The
remaining valid record with the highest fare is billed. Other columns break ties, in column order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from meterline.columns import FARE, TRIP_ID
from meterline.functions.trips import is_valid, rejection_reason
from meterline.functions.values import as_column
from meterline.operators.combining import broadcast_if_small, top_per_group
from meterline.sources.stored_table import StoredTable
from meterline.sources.workspace import materialize

REASON = "reason"

_OUTCOME = "outcome"
_BILLED = "billed"
_UNBILLED = "unbilled"
_CONTESTED = "contested"


class BilledTrips:
    """A table that stores each record once, either as billed or as unbilled with a ``reason``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, [_OUTCOME])

    def resolve(self, trips: DataFrame) -> None:
        """Classify ``trips`` as billed or unbilled and overwrite the table.

        A count by trip id finds the few trips with multiple records. One full scan stages those in
        the contested partition and classifies the rest, so only the staged records are compared.
        """
        counts = trips.groupBy(TRIP_ID).agg(count("*").alias("_records"))
        duplicate_ids = broadcast_if_small(
            *materialize(counts.where(col("_records") > 1))
        )
        columns = list(map(as_column, trips.columns))
        outcome = when(isnotnull("_records"), _CONTESTED).otherwise(
            _billing_outcome(_record_rejection_reason())
        )
        classified = trips.join(duplicate_ids, TRIP_ID, "left").select(
            *columns, _record_rejection_reason(), outcome
        )
        self.table.replace(classified.toDF(*trips.columns, REASON, _OUTCOME))
        resolved = _with_unbilled_reasons(self.table.read({_CONTESTED}).select(columns))
        resolved = resolved.withColumn(_OUTCOME, _billing_outcome(col(REASON)))
        self.table.append(resolved, emptied={_CONTESTED})

    def billed(self) -> DataFrame:
        """Return the billed records unchanged, at most one per trip."""
        return self.table.read({_BILLED}).drop(REASON, _OUTCOME)

    def unbilled(self) -> DataFrame:
        """Return the unbilled records, each with its ``reason``."""
        return self.table.read({_UNBILLED}).drop(_OUTCOME)


def _record_rejection_reason() -> Column:
    return when(col(FARE) < 0, "refund").otherwise(rejection_reason())


def _billing_outcome(reason: Column) -> Column:
    return when(reason.isNull(), _BILLED).otherwise(_UNBILLED)


def _with_unbilled_reasons(duplicates: DataFrame) -> DataFrame:
    """Add ``reason`` (null if billed) without shuffling all of a trip's records to one task."""
    columns = list(map(as_column, duplicates.columns))
    records, _ = materialize(
        duplicates.withColumn("_row", monotonically_increasing_id())
    )
    refunds = records.where(col(FARE) < 0).select(
        TRIP_ID, (-col(FARE)).alias(FARE), lit(True).alias("_cancelled")
    )
    refund_lookup = broadcast_if_small(*materialize(refunds.distinct()))
    flagged = records.join(refund_lookup, [TRIP_ID, FARE], "left")
    billable = flagged.where(is_valid() & isnull("_cancelled"))
    billed = top_per_group(billable, [TRIP_ID], [desc(FARE), *columns], 1, "_place")
    billed_lookup = materialize(
        billed.select(TRIP_ID, "_row", FARE).toDF(TRIP_ID, "_winner", "_billed")
    )
    reason = coalesce(
        _record_rejection_reason(),
        when(col("_cancelled"), "cancelled"),
        when(col(FARE) < col("_billed"), "rebilled"),
        when(col("_row") != col("_winner"), "repeat"),
    )
    joined = flagged.join(broadcast_if_small(*billed_lookup), TRIP_ID, "left")
    return joined.select(*columns, reason.alias(REASON))
