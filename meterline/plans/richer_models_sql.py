"""DuckDB SQL reference queries for the extended fare models that have a closed-form solution."""

from meterline.plans.shared_sql import (
    LINE_COEFFICIENTS,
    LINE_INTERCEPT,
    LINE_SLOPE,
    MODEL_TABLES,
    RESIDUAL,
)

ZONE_FARE_MODELS = f"""
WITH {MODEL_TABLES},
    fits AS (
        SELECT pulocationid, {LINE_COEFFICIENTS}, count(*) >= 30 AND slope IS NOT NULL AS own_line
        FROM model_rows GROUP BY pulocationid),
    chosen AS (
        SELECT pulocationid, own_line, if(own_line, fits.slope, {LINE_SLOPE}) AS slope,
            if(own_line, fits.intercept, {LINE_INTERCEPT}) AS intercept
        FROM fits)
SELECT pulocationid, count(*) AS trip_count, own_line, slope, intercept,
    sqrt(avg(pow(fare_amount - intercept - slope * trip_distance, 2))) AS rmse,
    sqrt(avg(pow(residual, 2))) AS citywide_rmse
FROM (SELECT *, {RESIDUAL} AS residual FROM model_rows) JOIN chosen USING (pulocationid)
GROUP BY ALL
"""
