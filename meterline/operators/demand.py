"""Trip count and average fare aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, hour

from meterline.columns import FARE, PICKUP_HOUR, PICKUP_TIME, PICKUP_ZONE, TRIP_COUNT
from meterline.functions.values import ColumnOrName

AVG_FARE = "avg_fare"
DISTRICT = "district"
ZONE_ID = "locationid"
ZONE_NAME = "zone_name"


def aggregate_demand(
    trips: DataFrame, *group_by: ColumnOrName, **averages: str
) -> DataFrame:
    """Compute ``trip_count``, ``avg_fare`` and extra ``averages`` per group. Supports streaming."""
    avg_exprs = [
        avg(column).alias(name)
        for name, column in ({AVG_FARE: FARE} | averages).items()
    ]
    return trips.groupBy(*group_by).agg(count("*").alias(TRIP_COUNT), *avg_exprs)


def aggregate_hourly_demand(trips: DataFrame) -> DataFrame:
    """Aggregate demand across all dates for each ``pickup_hour`` that has trips."""
    return aggregate_demand(trips, hour(PICKUP_TIME).alias(PICKUP_HOUR))


def with_zone_attribute(
    df: DataFrame, zones: DataFrame, zone_col: str, attribute: str, output_col: str
) -> DataFrame:
    """Add the ``attribute`` of the zone in ``zone_col`` as ``output_col``, or null if unmatched.

    No join hint is used. Spark decides whether to broadcast ``zones`` based on its file size.
    """
    lookup = zones.select(
        col(ZONE_ID).alias(zone_col), col(attribute).alias(output_col)
    )
    return df.join(lookup, zone_col, "left")


def with_district(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup zone's ``district``, or 'unknown' if it is null or the zone is unmatched."""
    enriched = with_zone_attribute(df, zones, PICKUP_ZONE, DISTRICT, DISTRICT)
    return enriched.fillna({DISTRICT: "unknown"})
