"""DuckDB reference queries for the loading jobs."""

from meterline.plans.shared_sql import IS_VALID, PICKUP_HOUR, finite_sql

COMBINE_TRIP_LAYOUTS = f"""
WITH combined AS (
    SELECT 'raw_trips' AS source, * FROM raw_trips
    UNION ALL BY NAME SELECT 'trip_feed' AS source, * FROM trip_feed
    UNION ALL BY NAME SELECT 'later_trips' AS source, * FROM later_trips)
SELECT source, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
    count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
    avg({finite_sql("passenger_count")}) AS avg_passengers, avg(bag_count) AS avg_bags
FROM combined WHERE {IS_VALID} GROUP BY ALL
"""

LOAD_FEED_BY_DAY = f"""
SELECT received_at::DATE AS received_date, count(*) AS rows_read,
    count(*) FILTER (valid) AS rows_loaded, count(*) FILTER (NOT valid) AS rows_rejected,
    count(DISTINCT tpep_pickup_datetime::DATE) FILTER (valid) AS pickup_days,
    coalesce(sum(fare_amount) FILTER (valid), 0) AS fare_total
FROM (SELECT *, {IS_VALID} AS valid FROM trip_feed) GROUP BY ALL
"""

MERGE_AMENDMENTS = """
WITH winners AS (
    SELECT * FROM trip_amendments
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY amended_at DESC, amendment_id DESC) = 1
)
SELECT *, false AS amended FROM raw_trips ANTI JOIN winners USING (trip_id)
UNION ALL BY NAME
SELECT * EXCLUDE (amendment_id, amended_at, is_void), true AS amended FROM winners WHERE NOT is_void
"""

REFRESH_DEMAND_AFTER_AMENDMENTS = f"""
WITH both_states AS (
    SELECT *, false AS afterwards FROM raw_trips
    UNION ALL BY NAME SELECT *, true AS afterwards FROM ({MERGE_AMENDMENTS}))
SELECT tpep_pickup_datetime::DATE AS pickup_date, {PICKUP_HOUR} AS pickup_hour,
    count(*) FILTER (afterwards) AS trip_count, avg(fare_amount) FILTER (afterwards) AS avg_fare,
    count(*) FILTER (afterwards) - count(*) FILTER (NOT afterwards) AS count_change
FROM both_states WHERE {IS_VALID} GROUP BY ALL
"""
