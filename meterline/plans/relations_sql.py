"""DuckDB SQL reference queries for the distance-fare jobs."""

import itertools

from meterline.plans.shared_sql import (
    CORRELATION,
    DURATION,
    FILLED_RATE_CODE,
    IN_CHART_RANGE,
    LINE_COEFFICIENTS,
    RESIDUAL,
)

DISTANCE_FARE_RELATION = f"""
SELECT count(*) AS trip_count, {CORRELATION}, {LINE_COEFFICIENTS},
    min(trip_distance) AS min_distance, max(trip_distance) AS max_distance
FROM raw_trips WHERE {IN_CHART_RANGE}
"""

TREND_BY_RATE_CODE = f"""
SELECT code AS ratecodeid, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    {CORRELATION}, {LINE_COEFFICIENTS}
FROM (SELECT *, {FILLED_RATE_CODE} AS code FROM raw_trips WHERE {IN_CHART_RANGE}) GROUP BY code
"""

TREND_CONFIDENCE_BAND = f"""
WITH charted AS (SELECT * FROM raw_trips WHERE {IN_CHART_RANGE}),
    fare_line AS (
        SELECT {LINE_COEFFICIENTS}, count(*) AS n, avg(trip_distance) AS centre,
            n * var_pop(trip_distance) AS spread, min(trip_distance) AS lo, max(trip_distance) AS hi
        FROM charted),
    errors AS (SELECT {RESIDUAL} AS e, trip_distance FROM charted),
    points AS (SELECT *, unnest(range(100))::INT AS point FROM fare_line WHERE lo < hi),
    grid AS (SELECT *, lo + (hi - lo) * point / 99 AS distance FROM points),
    band AS (
        SELECT point, distance, intercept + slope * distance AS fitted_fare, (
            SELECT 1.96 * sqrt(sum(pow(
                e * (1 / n + (trip_distance - centre) * (distance - centre) / spread), 2)))
            FROM errors) AS margin
        FROM grid)
SELECT point, distance, fitted_fare, fitted_fare - margin AS band_low,
    fitted_fare + margin AS band_high
FROM band
"""

DISTANCE_FARE_GRID = f"""
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY distance_bin) AS distance_share
FROM (
    SELECT floor(trip_distance)::INT AS distance_bin,
        least(floor(fare_amount / 2), 49)::INT AS fare_bin, count(*) AS trip_count
    FROM raw_trips WHERE {IN_CHART_RANGE} GROUP BY ALL)
"""

_CORRELATION_COLUMNS = (
    "duration_minutes",
    "fare_amount",
    "passenger_count",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "trip_distance",
)

CORRELATION_MATRIX = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
            AS correlation
    FROM (SELECT *, {DURATION} AS duration_minutes FROM raw_trips WHERE {IN_CHART_RANGE})
    WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in itertools.combinations(_CORRELATION_COLUMNS, 2)
)
