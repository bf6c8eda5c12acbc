"""Apply vendor corrections and cancellations to trips and trip summaries.

The latest amendment for each trip takes effect, with ties broken by highest amendment id. Latest
amendments are persisted, including cancellations, so merges are idempotent and independent of
arrival order and batching.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, hour, isnull, lit, when

from meterline.columns import (
    FARE,
    PICKUP_DATE,
    PICKUP_HOUR,
    PICKUP_TIME,
    REQUIRED_COLUMNS,
    TRIP_COUNT,
    TRIP_ID,
)
from meterline.functions.times import date_of, day_number, is_on_days
from meterline.operators.cleaning import filter_valid_trips
from meterline.operators.combining import broadcast_if_small, union_all
from meterline.operators.demand import AVG_FARE, aggregate_demand
from meterline.operators.upserts import KeyedTable, build_range_filter
from meterline.session import get_shuffle_partitions
from meterline.sources.stored_table import StoredTable
from meterline.sources.workspace import MaterializedResult, materialize

AMENDMENT_ID = "amendment_id"
AMENDED_AT = "amended_at"
IS_VOID = "is_void"
AMENDMENT_COLUMNS = (TRIP_ID, AMENDMENT_ID, AMENDED_AT, IS_VOID)

_HOUR_KEY = (PICKUP_DATE, PICKUP_HOUR)
_ORIGINAL_COUNT = "original_count"


def _open_latest_amendments(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{path}/amendments", [TRIP_ID], [AMENDED_AT, AMENDMENT_ID]
    )


def _find_superseding_amendments(
    target: KeyedTable, amendments: DataFrame
) -> tuple[MaterializedResult, DataFrame]:
    """Return the ``amendments`` newer than those in ``target``, and the ones they supersede."""
    incoming = materialize(target.current(amendments))
    if not target.table.exists:
        return incoming, incoming.rows.limit(0)
    existing, _ = materialize(
        target.current(_join_on_trip_id(target.table.read(), incoming, "left_semi"))
    )
    latest = target.current(union_all([incoming.rows, existing]))
    updates = materialize(
        latest.join(existing, AMENDMENT_ID, "left_anti").select(latest.columns)
    )
    return updates, _join_on_trip_id(existing, updates, "left_semi")


def _join_on_trip_id(df: DataFrame, lookup: MaterializedResult, how: str) -> DataFrame:
    return df.join(
        broadcast_if_small(lookup.rows.select(TRIP_ID), lookup.size), TRIP_ID, how
    )


class AmendableTrips:
    """A merge-on-read trip table that accepts amendments.

    The original trips are written once. A merge upserts only superseding amendments into a
    separate table, and these replace the matching trips at read time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.originals = StoredTable(spark, f"{path}/originals")
        self.winners = _open_latest_amendments(spark, path)

    def create(self, trips: DataFrame) -> None:
        """Write ``trips`` as the original, unamended records."""
        self.originals.replace(trips)

    def merge(self, amendments: DataFrame) -> None:
        """Update, insert and cancel trips."""
        updates, _ = _find_superseding_amendments(self.winners, amendments)
        if updates.size:
            self.winners.upsert(updates.rows)

    def read(self) -> DataFrame:
        """Return all non-cancelled trips with an ``amended`` flag."""
        originals = self.originals.read().withColumn("amended", lit(False))
        if not self.winners.table.exists:
            return originals
        amendments = self.winners.table.read()
        unamended = _join_on_trip_id(
            originals, MaterializedResult(amendments, amendments.count()), "left_anti"
        )
        corrected = (
            self.winners.read().where(~col(IS_VOID)).withColumn("amended", lit(True))
        )
        return union_all([unamended, corrected.drop(AMENDMENT_ID, AMENDED_AT, IS_VOID)])


class DemandSummary:
    """A table of demand by pickup date and hour, refreshed incrementally by date partition.

    Superseding amendments are committed first, along with the affected dates. The summary then
    records the batch as applied. A refresh interrupted in between is completed by the next one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, [PICKUP_DATE])
        self._winners = _open_latest_amendments(spark, path)

    def create(self, trips: DataFrame) -> None:
        """Build the initial summary from the unamended ``trips``."""
        summary = aggregate_demand(
            _valid_trips_with_hour(trips), *_HOUR_KEY
        ).withColumn(_ORIGINAL_COUNT, col(TRIP_COUNT))
        self.table.replace(_repartition_by_date(summary))

    def refresh(self, trips: DataFrame, amendments: DataFrame) -> None:
        """Overwrite the old and new date partitions of trips with superseding ``amendments``.

        Affected dates are recomputed rather than adjusted by deltas, so no change is applied twice
        and removing an extreme fare leaves no floating-point error.
        """
        self._catch_up(trips)
        updates, superseded = _find_superseding_amendments(
            self._winners, amendments.select(*AMENDMENT_COLUMNS, *REQUIRED_COLUMNS)
        )
        if updates.size:
            self._winners.table.properties = {
                "batches": self.table.properties.get("batches", 0) + 1,
                "touched": _find_affected_dates(trips, updates, superseded),
            }
            self._winners.upsert(updates.rows)
            self._catch_up(trips)

    def read(self) -> DataFrame:
        """Return the summary with each hour's ``count_change`` relative to the unamended trips."""
        count_change = col(TRIP_COUNT) - col(_ORIGINAL_COUNT)
        return self.table.read().select(
            PICKUP_DATE,
            PICKUP_HOUR,
            TRIP_COUNT,
            AVG_FARE,
            count_change.alias("count_change"),
        )

    def _catch_up(self, trips: DataFrame) -> None:
        last_batch = self._winners.table.properties
        if last_batch.get("batches") == self.table.properties.get("batches"):
            return
        amendments = self._winners.table.read()
        amended_ids = amendments.select(TRIP_ID, lit(False).alias("after")).distinct()
        date_filter = is_on_days(PICKUP_TIME, last_batch["touched"].values())
        originals = (
            trips.where(date_filter)
            .select(TRIP_ID, *REQUIRED_COLUMNS)
            .join(broadcast_if_small(*materialize(amended_ids)), TRIP_ID, "left")
            .withColumns({"before": lit(True), "after": isnull("after")})
        )
        corrected = self._winners.read().where(date_filter & ~col(IS_VOID))
        hourly_demand = _recompute_demand(
            union_all([originals, corrected.withColumn("after", lit(True))])
        )
        self.table.properties["batches"] = last_batch["batches"]
        self.table.replace_partitions(
            _repartition_by_date(hourly_demand), emptied=last_batch["touched"]
        )


def _valid_trips_with_hour(trips: DataFrame) -> DataFrame:
    time_cols = {PICKUP_DATE: date_of(PICKUP_TIME), PICKUP_HOUR: hour(PICKUP_TIME)}
    return filter_valid_trips(trips).withColumns(time_cols)


def _find_affected_dates(
    trips: DataFrame, updates: MaterializedResult, superseded: DataFrame
) -> dict[str, int]:
    """Return the old and new pickup dates of the trips in ``updates``, mapped to day numbers.

    Reads only ids and pickup times from the original trips, and only for first-time amendments.
    """
    first_amended = materialize(
        updates.rows.select(TRIP_ID).join(superseded, TRIP_ID, "left_anti")
    )
    originals = _join_on_trip_id(
        trips.where(build_range_filter(first_amended.rows, [TRIP_ID])),
        first_amended,
        "left_semi",
    )
    corrections = filter_valid_trips(union_all([updates.rows, superseded])).where(
        ~col(IS_VOID)
    )
    pickups = union_all(
        df.select(PICKUP_TIME) for df in (originals, corrections)
    ).dropna()
    dates = pickups.select(date_of(PICKUP_TIME).cast("string"), day_number(PICKUP_TIME))
    return dict(dates.distinct().collect())


def _recompute_demand(records: DataFrame) -> DataFrame:
    """Aggregate hourly demand from records flagged as counting ``before``/``after`` amendment."""
    return (
        _valid_trips_with_hour(records)
        .groupBy(*_HOUR_KEY)
        .agg(
            count_if("after").alias(TRIP_COUNT),
            avg(when(col("after"), col(FARE))).alias(AVG_FARE),
            count_if("before").alias(_ORIGINAL_COUNT),
        )
    )


def _repartition_by_date(summary: DataFrame) -> DataFrame:
    # Each date has at most 24 rows, so without an explicit partition count AQE would coalesce the
    # write into a single task.
    return summary.repartition(
        get_shuffle_partitions(summary.sparkSession), PICKUP_DATE
    )
