"""DuckDB reference queries for the distribution jobs."""

from meterline.plans.shared_sql import (
    DURATION,
    IN_CHART_RANGE,
    IS_VALID,
    mode_sql,
    fare_center,
)

_VALID_TRIPS = f"(SELECT * FROM raw_trips WHERE {IS_VALID})"
_FARES_UP_TO_100 = f"(SELECT * FROM raw_trips WHERE {IS_VALID} AND fare_amount <= 100)"
_CHART_RANGE_TRIPS = (
    f"(SELECT *, {DURATION} AS duration_minutes FROM raw_trips WHERE {IN_CHART_RANGE})"
)


def _histogram_sql(column: str, table: str, count_alias: str) -> str:
    return f"""
    WITH items AS (SELECT {column} AS x FROM {table} WHERE isfinite({column})),
        ends AS (
            SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
                max(x) + if(min(x) = max(x), 0.5, 0) AS hi
            FROM items HAVING count(*) > 0),
        bins AS (SELECT unnest(range(50))::INT AS bin, lo, hi FROM ends),
        placed AS (
            SELECT x, least(floor(
                (x - (SELECT lo FROM ends)) * 50 / (SELECT hi - lo FROM ends)), 49) AS bin
            FROM items)
    SELECT bins.bin, lo + (hi - lo) * bins.bin / 50 AS bin_low,
        lo + (hi - lo) * (bins.bin + 1) / 50 AS bin_high, count(x) AS {count_alias}
    FROM bins LEFT JOIN placed ON placed.bin = bins.bin GROUP BY ALL"""


FARE_HISTOGRAM = _histogram_sql("fare_amount", _VALID_TRIPS, "trip_count")

FARE_HISTOGRAM_0_100 = f"""
SELECT *, (SELECT avg(fare_amount) FROM {_FARES_UP_TO_100}) AS mean_fare,
    (SELECT median(fare_amount) FROM {_FARES_UP_TO_100}) AS median_fare,
    {mode_sql("fare_amount", _FARES_UP_TO_100)} AS mode_fare
FROM ({_histogram_sql("fare_amount", _FARES_UP_TO_100, "trip_count")})
"""

NUMERIC_HISTOGRAMS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, * FROM ({_histogram_sql(name, _CHART_RANGE_TRIPS, 'value_count')})"
    for name in ("trip_distance", "duration_minutes", "tip_amount", "total_amount")
)

FARE_CENTER_BY_ZONE = fare_center("pulocationid", _FARES_UP_TO_100)

FARE_DISTRIBUTION_SHIFT = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{name}' AS column_name,
        count(*) FILTER (in_base) AS base_count, count(*) FILTER (NOT in_base) AS source_count,
        avg(x) FILTER (in_base) AS base_mean, avg(x) FILTER (NOT in_base) AS source_mean,
        median(x) FILTER (in_base) AS base_median, median(x) FILTER (NOT in_base) AS source_median,
        max(abs(base_share - source_share)) AS max_gap
    FROM (
        SELECT *,
            sum(in_base::INT) OVER (ORDER BY x) / nullif(sum(in_base::INT) OVER (), 0)
                AS base_share,
            sum(1 - in_base::INT) OVER (ORDER BY x) / nullif(sum(1 - in_base::INT) OVER (), 0)
                AS source_share
        FROM (SELECT {name} AS x, true AS in_base FROM {_VALID_TRIPS}
            UNION ALL SELECT {name}, false FROM {source} WHERE {IS_VALID}))"""
    for source in ("trip_feed", "later_trips")
    for name in ("fare_amount", "trip_distance")
)
