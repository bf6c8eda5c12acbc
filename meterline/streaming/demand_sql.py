"""DuckDB reference queries for the final results of the demand streams."""

from meterline.plans.shared_sql import IS_VALID, PICKUP_HOUR, fare_center

STREAM_HOURLY_DEMAND = f"""
SELECT {PICKUP_HOUR} AS pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM trip_feed WHERE {IS_VALID} GROUP BY ALL
"""

_IS_TIMELY = """received_at
    BETWEEN tpep_pickup_datetime AND tpep_pickup_datetime + INTERVAL 24 HOUR"""

STREAM_ZONE_WINDOWS = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, pulocationid,
    count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM (SELECT DISTINCT * FROM trip_feed) WHERE {IS_VALID} AND {_IS_TIMELY} GROUP BY ALL
"""

UNTIMELY_TRIPS = (
    f"SELECT DISTINCT * FROM trip_feed WHERE {IS_VALID} AND NOT {_IS_TIMELY}"
)

STREAM_FARE_CENTER = fare_center(
    "district",
    f"""(
    SELECT coalesce(zones.district, 'unknown') AS district, fare_amount
    FROM trip_feed LEFT JOIN zones ON locationid = pulocationid
    WHERE {IS_VALID} AND fare_amount <= 100)""",
)
