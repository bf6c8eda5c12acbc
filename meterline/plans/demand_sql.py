"""DuckDB reference queries for the demand jobs."""

from meterline.plans.shared_sql import (
    DURATION,
    IS_VALID,
    PICKUP_HOUR,
    PICKUP_WEEKDAY,
    quantile_sql,
)

HOURLY_DEMAND = f"""
SELECT {PICKUP_HOUR} AS pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM raw_trips WHERE {IS_VALID} GROUP BY ALL ORDER BY pickup_hour
"""

WEEKDAY_HOUR_DEMAND = f"""
SELECT {PICKUP_WEEKDAY} AS pickup_day_of_week, {PICKUP_HOUR} AS pickup_hour,
    count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
    avg({DURATION}) AS avg_duration_minutes
FROM raw_trips WHERE {IS_VALID} GROUP BY ALL
"""

DISTRICT_HOURLY_DEMAND = f"""
WITH hourly AS (
    SELECT coalesce(zones.district, 'unknown') AS district, {PICKUP_HOUR} AS pickup_hour,
        count(*) AS trip_count, avg(fare_amount) AS avg_fare
    FROM raw_trips LEFT JOIN zones ON locationid = pulocationid WHERE {IS_VALID} GROUP BY ALL)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY district) AS district_share,
    row_number() OVER (PARTITION BY district ORDER BY trip_count DESC, pickup_hour) = 1 AS is_peak
FROM hourly
"""

TOP_ROUTES_BY_HOUR = f"""
WITH routes AS (
    SELECT {PICKUP_HOUR} AS pickup_hour, pulocationid, dolocationid, count(*) AS trip_count,
        avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
    FROM raw_trips WHERE {IS_VALID} GROUP BY ALL)
SELECT pickup_hour,
    row_number() OVER (
        PARTITION BY pickup_hour ORDER BY trip_count DESC, pulocationid, dolocationid
    )::INT AS route_rank,
    pulocationid, dolocationid, pickup.zone_name AS pickup_zone, dropoff.zone_name AS dropoff_zone,
    trip_count, avg_fare, avg_distance
FROM routes
LEFT JOIN zones AS pickup ON pickup.locationid = pulocationid
LEFT JOIN zones AS dropoff ON dropoff.locationid = dolocationid
QUALIFY route_rank <= 10
"""

DEMAND_DISRUPTIONS = f"""
WITH pickups AS (SELECT tpep_pickup_datetime AS pickup FROM raw_trips WHERE {IS_VALID}),
    dates AS (SELECT DISTINCT pickup::DATE AS day FROM pickups),
    covered AS (
        SELECT day + unnest(range(7))::INT AS day FROM dates
        INTERSECT SELECT day - unnest(range(7))::INT FROM dates),
    hours AS (
        SELECT begins, dayofweek(begins) * 24 + hour(begins) AS slot, count(pickup) AS trips
        FROM (SELECT day + to_hours(unnest(range(24))) AS begins FROM covered)
        LEFT JOIN pickups ON date_trunc('hour', pickup) = begins GROUP BY begins),
    usual AS (
        SELECT slot, {quantile_sql("trips", 1, 4)} AS q1, {quantile_sql("trips", 3, 4)} AS q3,
            median(trips) AS middle
        FROM hours GROUP BY slot),
    judged AS (
        SELECT *, CASE WHEN trips < q1 - 1.5 * (q3 - q1) THEN 'low'
            WHEN trips > q3 + 1.5 * (q3 - q1) THEN 'high' END AS direction
        FROM hours JOIN usual USING (slot)),
    runs AS (
        SELECT *,
            begins - to_hours(row_number() OVER (PARTITION BY direction ORDER BY begins)) AS run
        FROM judged WHERE direction IS NOT NULL)
SELECT min(begins) AS first_hour, count(*)::INT AS hour_count, direction,
    sum(trips)::BIGINT AS trip_count, sum(middle) AS usual_count
FROM runs GROUP BY direction, run
"""

TRIPS_IN_PROGRESS = f"""
WITH trips AS (
        SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM raw_trips
        WHERE {IS_VALID} AND dropoff > pickup AND dropoff <= pickup + INTERVAL 180 MINUTE),
    parts AS (
        SELECT hour_start, greatest(pickup, hour_start) AS begins,
            least(dropoff, hour_start + INTERVAL 1 HOUR) AS ends
        FROM (SELECT *, unnest(range(date_trunc('hour', pickup), dropoff, INTERVAL 1 HOUR))
            AS hour_start FROM trips)),
    crowds AS (
        SELECT *, (SELECT count(*) FROM parts AS other WHERE other.hour_start = own.hour_start
            AND other.begins <= own.begins AND own.begins < other.ends) AS under_way
        FROM parts AS own)
SELECT hour_start, count(*) AS active_trips,
    sum(epoch_us(ends) - epoch_us(begins)) / 60e6 AS busy_minutes, max(under_way) AS peak_trips,
    first(begins ORDER BY under_way DESC, begins) AS peak_at
FROM crowds GROUP BY hour_start
"""
