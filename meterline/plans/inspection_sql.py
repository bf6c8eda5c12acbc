"""DuckDB reference queries for the inspection jobs."""

from meterline.plans.shared_sql import CHARGES

_CATEGORICAL_COLUMNS = ("ratecodeid", "payment_type", "passenger_count")
_NUMERIC_COLUMNS = (
    *_CATEGORICAL_COLUMNS,
    *CHARGES,
    "vendorid",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "fare_amount",
)


def _unpivot_sql(columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name}::DOUBLE AS stored,"
        " CASE WHEN isfinite(stored) THEN stored END AS value FROM raw_trips"
        for name in columns
    )


INSPECT_TRIPS = """
SELECT ordinal_position::INT AS position, column_name,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
    (SELECT count(*) FROM raw_trips) AS row_count
FROM information_schema.columns WHERE table_name = 'raw_trips'
"""

PREVIEW_TRIPS = "SELECT * FROM raw_trips ORDER BY ALL NULLS FIRST LIMIT 20"

COLUMN_PROFILE = f"""
WITH names AS (SELECT unnest({list(_NUMERIC_COLUMNS)}) AS column_name),
    cells AS (SELECT *, true AS present FROM ({_unpivot_sql(_NUMERIC_COLUMNS)}))
SELECT column_name, count(present) - count(stored) AS null_count,
    count(stored) - count(value) AS nonfinite_count, count(value) AS finite_count,
    count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value
FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name
"""

VALUE_FREQUENCIES = f"""
WITH ranked AS (
    SELECT column_name,
        row_number() OVER (
            PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST
        )::INT AS frequency_rank,
        value, count(*) AS trip_count
    FROM ({_unpivot_sql(_CATEGORICAL_COLUMNS)}) GROUP BY column_name, value)
SELECT *, frequency_rank IS NOT DISTINCT FROM
    min(frequency_rank) FILTER (value IS NOT NULL) OVER (PARTITION BY column_name) AS is_mode
FROM ranked
"""
