"""DuckDB reference queries for the scoring and evaluation jobs."""

from meterline.plans.shared_sql import (
    ACCURACY_METRICS,
    DISTANCE_RANGE,
    IN_FENCES,
    IN_CHART_RANGE,
    IS_STANDARD_RATE,
    IS_VALID,
    LATEST_VERSIONS,
    LINE_COEFFICIENTS,
    LINE_INTERCEPT,
    LINE_SLOPE,
    MODEL_TABLES,
    PICKUP_HOUR,
    PICKUP_WEEKDAY,
    PREDICTION,
    R2,
    RESIDUAL,
    finite_sql,
    quantile_sql,
)

_SCORED_TABLES = f"""{MODEL_TABLES},
    scored AS (
        SELECT *, {RESIDUAL} AS residual FROM trip_feed WHERE {IS_STANDARD_RATE} AND {IN_FENCES})"""

SCORE_FARE_REQUESTS = f"""
WITH {MODEL_TABLES}
SELECT quote_id, planned_distance,
    CASE WHEN usable THEN {LINE_INTERCEPT} + {LINE_SLOPE} * planned_distance END AS prediction,
    usable AND planned_distance BETWEEN {DISTANCE_RANGE} AS in_range
FROM (
    SELECT DISTINCT quote_id, planned_distance, ({finite_sql("planned_distance")} > 0) IS TRUE AS usable
    FROM fare_quotes)
"""

LATER_PERIOD_EVALUATION = f"WITH {MODEL_TABLES}" + " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{scope}' AS scope, count(*) AS trip_count, {ACCURACY_METRICS}
    FROM (SELECT *, {RESIDUAL} AS residual FROM {source} WHERE {IS_STANDARD_RATE} AND {condition})"""
    for source in ("trip_feed", "later_trips")
    for scope, condition in (("all", "true"), ("fenced", IN_FENCES))
)

MODEL_ERROR_BY_SEGMENT = f"WITH {_SCORED_TABLES}" + " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, {segment}::BIGINT AS segment, count(*) AS trip_count,
        avg(residual) AS mean_residual, sqrt(avg(residual * residual)) AS rmse
    FROM scored GROUP BY segment"""
    for dimension, segment in (
        ("pickup_hour", PICKUP_HOUR),
        ("pickup_day_of_week", PICKUP_WEEKDAY),
        ("pulocationid", "pulocationid"),
    )
)

WORST_PREDICTIONS = f"""
WITH {MODEL_TABLES},
    scored AS (
        SELECT tpep_pickup_datetime::DATE AS pickup_date, trip_id, trip_distance, fare_amount,
            {PREDICTION} AS prediction, {RESIDUAL} AS residual
        FROM ({LATEST_VERSIONS}) WHERE {IS_STANDARD_RATE})
SELECT pickup_date,
    row_number() OVER (PARTITION BY pickup_date ORDER BY abs(residual) DESC, trip_id)::INT
        AS error_rank,
    * EXCLUDE (pickup_date)
FROM scored QUALIFY error_rank <= 10
"""

RESIDUAL_DENSITY = f"""
WITH {_SCORED_TABLES},
    summary AS (
        SELECT min(residual) AS lo, max(residual) AS hi,
            stddev_samp(residual) * pow(count(*), -0.2) AS bandwidth
        FROM scored HAVING lo < hi),
    points AS (SELECT *, unnest(range(200))::INT AS point FROM summary),
    grid AS (SELECT *, lo + (hi - lo) * point / 199 AS place FROM points)
SELECT point, place AS residual,
    (SELECT avg(exp(-pow((place - scored.residual) / bandwidth, 2) / 2)) FROM scored)
        / (bandwidth * sqrt(2 * pi())) AS density
FROM grid
"""

PREDICTION_INTERVAL_COVERAGE = f"""
WITH {_SCORED_TABLES},
    intervals AS (
        SELECT floor(trip_distance)::BIGINT AS mile_band, count(*) AS train_rows,
            {quantile_sql("residual", 1, 20)} AS low_offset,
            {quantile_sql("residual", 19, 20)} AS high_offset
        FROM (SELECT *, {RESIDUAL} AS residual FROM model_rows) GROUP BY mile_band)
SELECT intervals.*, count(residual) AS test_rows,
    avg((residual BETWEEN low_offset AND high_offset)::INT) AS coverage
FROM intervals LEFT JOIN scored ON floor(trip_distance) = mile_band GROUP BY ALL
"""

WEEKLY_BACKTEST = f"""
WITH trips AS (
        SELECT *, date_trunc('week', tpep_pickup_datetime)::DATE AS week
        FROM raw_trips WHERE {IS_STANDARD_RATE} AND {IN_CHART_RANGE}),
    fits AS (
        SELECT week_start, count(*) AS train_rows, {LINE_COEFFICIENTS}
        FROM (SELECT DISTINCT week AS week_start FROM trips) JOIN trips ON week < week_start
        GROUP BY week_start HAVING train_rows >= 100 AND slope IS NOT NULL),
    tested AS (
        SELECT *, fare_amount - intercept - slope * trip_distance AS residual
        FROM fits JOIN trips ON week = week_start)
SELECT week_start, train_rows, count(*) AS test_rows, slope, intercept,
    sqrt(avg(residual * residual)) AS rmse, {R2} AS r2
FROM tested GROUP BY ALL
"""

QUOTE_ACCURACY = f"""
WITH trips AS (SELECT * FROM ({LATEST_VERSIONS}) WHERE {IS_VALID} AND fare_amount <= 100),
    quotes AS (SELECT DISTINCT * FROM fare_quotes WHERE isfinite(quoted_fare)),
    pairs AS (
        SELECT estimator, fare_amount, fare_amount - quoted_fare AS residual
        FROM trips JOIN quotes USING (trip_id))
SELECT estimator, count(*) AS quote_count, {ACCURACY_METRICS} FROM pairs GROUP BY estimator
"""
