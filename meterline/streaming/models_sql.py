"""DuckDB reference queries for the final results of the model streams."""

from meterline.plans.shared_sql import (
    ACCURACY_METRICS,
    CORRELATION,
    IN_FENCES,
    IN_CHART_RANGE,
    IS_STANDARD_RATE,
    LINE_COEFFICIENTS,
    MODEL_TABLES,
    PREDICTION,
    RESIDUAL,
)

STREAM_SCORE_TRIPS = f"""
WITH {MODEL_TABLES}
SELECT trip_id, received_at, trip_distance, fare_amount, {PREDICTION} AS prediction,
    NOT ({IN_FENCES}) AS is_outlier
FROM trip_feed WHERE {IS_STANDARD_RATE}
"""

STREAM_MODEL_MONITOR = f"""
WITH {MODEL_TABLES}
SELECT tpep_pickup_datetime::DATE AS pickup_date, vendorid, count(*) AS trip_count, {ACCURACY_METRICS}
FROM (SELECT *, {RESIDUAL} AS residual FROM trip_feed WHERE {IS_STANDARD_RATE} AND {IN_FENCES})
GROUP BY pickup_date, vendorid
"""

STREAM_MODEL_REFRESH = f"""
WITH trips AS (SELECT * FROM trip_feed WHERE {IN_CHART_RANGE} AND ratecodeid = 1)
SELECT received_date, count(*) AS train_rows, {LINE_COEFFICIENTS}, {CORRELATION}
FROM (SELECT DISTINCT received_at::DATE AS received_date FROM trips)
JOIN trips ON received_at::DATE <= received_date
GROUP BY received_date
"""
