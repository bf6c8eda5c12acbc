"""DuckDB reference queries for the outlier jobs."""

from meterline.plans.shared_sql import IS_VALID, MODEL_TABLES, finite_sql, quantile_sql

TRIM_OUTLIERS = (
    f"WITH {MODEL_TABLES} SELECT trip_id, fare_amount, trip_distance FROM model_rows"
)

_STAGES = {
    "raw": "raw_trips",
    "positive": f"raw_trips WHERE {finite_sql('fare_amount')} > 0 AND {finite_sql('trip_distance')} > 0",
    "complete": f"raw_trips WHERE {IS_VALID}",
    "standard_rate": "standard",
    "fare_fences": "fair_priced",
    "distance_fences": "model_rows",
}
_STAGE_COUNTS = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{stage}' AS stage, count(*) AS rows_kept,
        avg({finite_sql("fare_amount")}) AS avg_fare FROM {relation}"""
    for step, (stage, relation) in enumerate(_STAGES.items(), start=1)
)

CLEANING_FUNNEL = f"""
WITH {MODEL_TABLES}
SELECT step, stage, rows_kept,
    coalesce(lag(rows_kept) OVER (ORDER BY step) - rows_kept, 0) AS rows_lost, avg_fare
FROM ({_STAGE_COUNTS})
"""

ROUTE_FARE_OUTLIERS = f"""
WITH trips AS (SELECT * FROM raw_trips WHERE {IS_VALID}),
    quartiles AS (
        SELECT pulocationid, dolocationid, {quantile_sql("fare_amount", 1, 4)} AS q1,
            {quantile_sql("fare_amount", 3, 4)} AS q3
        FROM trips GROUP BY pulocationid, dolocationid HAVING count(*) >= 10)
SELECT trip_id, pulocationid, dolocationid, fare_amount,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM trips JOIN quartiles USING (pulocationid, dolocationid)
WHERE fare_amount < lower_fence OR fare_amount > upper_fence
"""
