"""DuckDB reference queries for the final output of the trip streaming jobs."""

from meterline.plans.shared_sql import CLEANED_RECORD, IS_VALID, LATEST_VERSIONS

STREAM_CLEAN_TRIPS = f"""
SELECT trip_id, received_at, {CLEANED_RECORD} FROM trip_feed WHERE {IS_VALID}
"""

STREAM_LATEST_TRIPS = f"""
SELECT trip_id, received_at, tpep_pickup_datetime, pulocationid, trip_distance, fare_amount,
    {IS_VALID} AS is_valid, version_count
FROM ({LATEST_VERSIONS})
JOIN (SELECT trip_id, count(DISTINCT received_at) AS version_count FROM trip_feed GROUP BY ALL)
    USING (trip_id)
"""
