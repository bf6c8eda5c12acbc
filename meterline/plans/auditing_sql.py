"""DuckDB reference queries for the auditing jobs."""

from meterline.plans.shared_sql import (
    CORRELATION,
    IN_CHART_RANGE,
    IS_STANDARD_RATE,
    IS_VALID,
    LATEST_VERSIONS,
    LINE_COEFFICIENTS,
    LINE_INTERCEPT,
    LINE_SLOPE,
    MODEL_TABLES,
    PICKUP_HOUR,
    RESIDUAL,
    mode_sql,
    trim_outliers_sql,
)


def _histogram_sql(measure: str, table: str, condition: str) -> str:
    bounds_source = f"FROM gross WHERE {condition}"
    padding = "if(min(fare_amount) = max(fare_amount), 0.5, 0)"
    low = f"(SELECT min(fare_amount) - {padding} {bounds_source})"
    high = f"(SELECT max(fare_amount) + {padding} {bounds_source})"
    return f"""SELECT '{measure}', number, count(bin) FROM range(50) AS bins(number)
        LEFT JOIN (
            SELECT least(floor((fare_amount - {low}) * 50 / ({high} - {low})), 49) AS bin
            FROM {table} WHERE {condition}) ON bin = number
        GROUP BY ALL"""


def _metrics_sql(table: str) -> str:
    fares_in_range = f"(SELECT * FROM {table} WHERE fare_amount <= 100)"
    hourly_source = f"""FROM range(24) AS hours(number)
        LEFT JOIN {table} ON {PICKUP_HOUR} = number GROUP BY ALL"""
    single_row_queries = (
        f"""SELECT avg(fare_amount) AS mean_fare, median(fare_amount) AS median_fare,
            {mode_sql("fare_amount", fares_in_range)} AS mode_fare FROM {fares_in_range}""",
        f"SELECT {CORRELATION}, {LINE_COEFFICIENTS} FROM {table} WHERE {IN_CHART_RANGE}",
        f"""SELECT slope AS model_slope, intercept AS model_intercept
            FROM (SELECT {LINE_COEFFICIENTS} FROM {trim_outliers_sql(f"(FROM {table} WHERE {IS_STANDARD_RATE})")})""",
    )
    return " UNION ALL ".join(
        [
            f"SELECT 'hour_trips' AS measure, number, count(trip_id)::DOUBLE AS figure {hourly_source}",
            f"SELECT 'hour_fare', number, avg(fare_amount) {hourly_source}",
            _histogram_sql("fare_histogram", table, "true"),
            _histogram_sql("fare_histogram_0_100", table, "fare_amount <= 100"),
            *(
                f"""SELECT measure, 0, figure
                FROM ({query}) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))"""
                for query in single_row_queries
            ),
        ]
    )


BILLED_TRIPS = f"""
SELECT DISTINCT ON (trip_id) * FROM raw_trips AS trip
WHERE {IS_VALID} AND NOT EXISTS (
    FROM raw_trips AS refund
    WHERE refund.trip_id = trip.trip_id AND refund.fare_amount = -trip.fare_amount)
ORDER BY fare_amount DESC, COLUMNS(*) NULLS FIRST
"""

NET_TRIPS = f"""
WITH gross AS (SELECT * FROM raw_trips WHERE {IS_VALID}), net AS ({BILLED_TRIPS})
SELECT measure, number::INT AS bucket, all_rows.figure AS gross_value, billed.figure AS net_value
FROM ({_metrics_sql("gross")}) AS all_rows JOIN ({_metrics_sql("net")}) AS billed USING (measure, number)
"""

METER_UNIT_FAULTS = f"""
WITH {MODEL_TABLES}, errors AS (
    SELECT *, abs({RESIDUAL}) AS in_miles,
        abs(fare_amount - {LINE_INTERCEPT} - {LINE_SLOPE} * trip_distance / 1.609344) AS in_km
    FROM ({LATEST_VERSIONS}) WHERE {IS_STANDARD_RATE})
SELECT vendorid, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
    median(in_miles) AS error_as_miles, median(in_km) AS error_as_km,
    trip_count >= 10 AND error_as_km < error_as_miles / 2 AS is_km
FROM errors GROUP BY vendorid, pickup_date
"""
