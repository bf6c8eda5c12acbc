"""DuckDB SQL reference queries for the training jobs that involve no random sampling."""

from meterline.plans.shared_sql import CORRELATION, MODEL_TABLES

ELASTIC_NET_GRID_FITS = f"""
WITH {MODEL_TABLES},
    summary AS (
        SELECT count(*) AS n, {CORRELATION}, avg(trip_distance) AS mx, avg(fare_amount) AS my,
            stddev_pop(trip_distance) AS sx, stddev_pop(fare_amount) AS sy
        FROM model_rows HAVING n > 0),
    strengths AS (SELECT *, unnest([0.001, 0.01, 0.1])::DOUBLE AS l FROM summary),
    penalties AS (SELECT *, unnest([0, 0.5, 1])::DOUBLE AS a FROM strengths),
    fits AS (
        SELECT l, a, n,
            coalesce(sign(correlation) * greatest(abs(correlation) - a * l / sy, 0)
                / (1 + (1 - a) * l / sy) * sy / sx, 0) AS slope,
            my - slope * mx AS intercept
        FROM penalties)
SELECT l AS reg_param, a AS elastic_net_param, n AS model_rows, slope, intercept,
    (SELECT sqrt(avg(pow(fare_amount - intercept - slope * trip_distance, 2))) FROM model_rows)
        AS rmse
FROM fits
"""
