"""DuckDB SQL fragments shared by the reference queries of several jobs.

The queries favour readability, operate on individual rows, and share no code with the Spark jobs.
"""

IS_VALID = """coalesce(
    tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    AND isfinite(fare_amount) AND fare_amount > 0
    AND isfinite(trip_distance) AND trip_distance > 0, false)"""

IN_CHART_RANGE = f"{IS_VALID} AND fare_amount <= 100 AND trip_distance < 50"

DURATION = """date_diff('second', date_trunc('second', tpep_pickup_datetime),
    date_trunc('second', tpep_dropoff_datetime)) / 60"""
PICKUP_HOUR = "hour(tpep_pickup_datetime)::INT"
PICKUP_WEEKDAY = "(dayofweek(tpep_pickup_datetime) + 1)::INT"
TIME_FEATURES = f"""{DURATION} AS duration_minutes, {PICKUP_HOUR} AS pickup_hour,
    {PICKUP_WEEKDAY} AS pickup_day_of_week"""

CHARGES = (
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)


def finite_sql(column: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column} END"


def known(column: str) -> str:
    """Build an expression that nulls out the values that cleaning treats as missing."""
    if column == "passenger_count":
        return (
            f"CASE WHEN {column} BETWEEN -2147483648 AND 2147483647 THEN {column} END"
        )
    return finite_sql(column)


def mode_sql(expr: str, table: str) -> str:
    """Build a subquery for the mode of the non-null values, taking the smallest on ties."""
    return f"""(SELECT v FROM (SELECT {expr} AS v FROM {table}) WHERE v IS NOT NULL
        GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)"""


def fill_with_mode_sql(column: str, history_table: str) -> str:
    """Build an expression that imputes missing values with the mode in ``history_table``."""
    return f"coalesce({known(column)}, {mode_sql(known(column), history_table)})"


def fill_with_mean_sql(column: str, history_table: str) -> str:
    """Build an expression that imputes missing values with the mean in ``history_table``."""
    return (
        f"coalesce({known(column)}, (SELECT avg({known(column)}) FROM {history_table}))"
    )


def quantile_sql(column: str, numerator: int, denominator: int) -> str:
    """Build an aggregate for the nearest-rank quantile at ``numerator / denominator``."""
    rank = f"ceil({numerator} * count(*) / {denominator})::BIGINT"
    return f"list({column} ORDER BY {column})[{rank}]"


def fences(column: str, table: str) -> str:
    """Build a query for the ``low`` and ``high`` IQR outlier fences of a column."""
    return f"""SELECT q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM (SELECT {quantile_sql(column, 1, 4)} AS q1, {quantile_sql(column, 3, 4)} AS q3
            FROM {table})"""


def within_fences_sql(column: str, table: str) -> str:
    """Build a subquery that filters ``table`` to rows within its IQR fences on ``column``."""
    low, high = (
        f"(SELECT {bound} FROM ({fences(column, table)}))" for bound in ("low", "high")
    )
    return f"(SELECT * FROM {table} WHERE {column} >= {low} AND {column} <= {high})"


def trim_outliers_sql(table: str) -> str:
    """Build a subquery that removes IQR outliers from ``table``, by fare and then by distance."""
    return within_fences_sql("trip_distance", within_fences_sql("fare_amount", table))


FILLED_RATE_CODE = fill_with_mode_sql("ratecodeid", "raw_trips")
IS_STANDARD_RATE = f"{IS_VALID} AND {FILLED_RATE_CODE} = 1"

CLEANED_RECORD = f"""tpep_pickup_datetime, tpep_dropoff_datetime,
    trunc({fill_with_mode_sql("passenger_count", "raw_trips")})::INT AS passenger_count,
    trip_distance, {FILLED_RATE_CODE} AS ratecodeid, pulocationid, dolocationid,
    {fill_with_mode_sql("payment_type", "raw_trips")} AS payment_type, fare_amount,
    {", ".join(f"{fill_with_mean_sql(charge, 'raw_trips')} AS {charge}" for charge in CHARGES)},
    {TIME_FEATURES}"""

SLOPE = """CASE WHEN count(DISTINCT trip_distance) < 2 THEN NULL
    WHEN count(DISTINCT fare_amount) = 1 THEN 0
    ELSE regr_slope(fare_amount, trip_distance) END"""
LINE_COEFFICIENTS = (
    f"{SLOPE} AS slope, avg(fare_amount) - ({SLOPE}) * avg(trip_distance) AS intercept"
)
CORRELATION = """CASE WHEN count(DISTINCT trip_distance) > 1 AND count(DISTINCT fare_amount) > 1
    THEN corr(fare_amount, trip_distance) END AS correlation"""

IN_FARE_FENCES = """fare_amount
    BETWEEN (SELECT low FROM fare_fences) AND (SELECT high FROM fare_fences)"""
DISTANCE_RANGE = (
    "(SELECT low FROM distance_fences) AND (SELECT high FROM distance_fences)"
)
IN_FENCES = f"{IN_FARE_FENCES} AND trip_distance BETWEEN {DISTANCE_RANGE}"

MODEL_TABLES = f"""
    standard AS (SELECT * FROM raw_trips WHERE {IS_STANDARD_RATE}),
    fare_fences AS ({fences("fare_amount", "standard")}),
    fair_priced AS (SELECT * FROM standard WHERE {IN_FARE_FENCES}),
    distance_fences AS ({fences("trip_distance", "fair_priced")}),
    model_rows AS (SELECT * FROM standard WHERE {IN_FENCES}),
    fare_line AS (SELECT {LINE_COEFFICIENTS} FROM model_rows)"""

LINE_SLOPE = "(SELECT slope FROM fare_line)"
LINE_INTERCEPT = "(SELECT intercept FROM fare_line)"
PREDICTION = f"({LINE_INTERCEPT} + {LINE_SLOPE} * trip_distance)"
RESIDUAL = f"(fare_amount - {PREDICTION})"

R2 = """CASE WHEN count(DISTINCT fare_amount) > 1
    THEN 1 - avg(residual * residual) / var_pop(fare_amount) END"""
ACCURACY_METRICS = f"""avg(residual) AS mean_residual, sqrt(avg(residual * residual)) AS rmse, {R2} AS r2,
    CASE WHEN {R2} >= 0.7 THEN 'good' WHEN {R2} >= 0.5 THEN 'acceptable' ELSE 'poor' END
    AS verdict"""

LATEST_VERSIONS = """SELECT * FROM trip_feed
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1"""


def fare_center(group_key: str, table: str) -> str:
    """Build a query for the trip count and the mean, median and mode fare per group."""
    return f"""SELECT {group_key}, count(*) AS trip_count, avg(fare_amount) AS mean_fare,
            median(fare_amount) AS median_fare,
            first(fare_amount ORDER BY times DESC, fare_amount) AS mode_fare
        FROM (SELECT *, count(*) OVER (PARTITION BY {group_key}, fare_amount) AS times FROM {table})
        GROUP BY {group_key}"""
