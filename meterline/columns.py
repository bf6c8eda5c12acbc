"""Column names for trips, fare quotes and derived values.

Matching is case-insensitive, so ``PULocationID`` in the source data resolves to ``pulocationid``.
"""

TRIP_ID = "trip_id"
RECEIVED_AT = "received_at"
VENDOR = "vendorid"
PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
RATE_CODE = "ratecodeid"
FORWARD_FLAG = "store_and_fwd_flag"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"
PAYMENT_TYPE = "payment_type"
FARE = "fare_amount"
TIP = "tip_amount"
TOLLS = "tolls_amount"
TOTAL = "total_amount"
CONGESTION_SURCHARGE = "congestion_surcharge"
AIRPORT_FEE = "airport_fee"

QUOTE_ID = "quote_id"
QUOTED_AT = "quoted_at"
ESTIMATOR = "estimator"
QUOTED_FARE = "quoted_fare"
PLANNED_DISTANCE = "planned_distance"

DURATION = "duration_minutes"
PICKUP_DATE = "pickup_date"
PICKUP_HOUR = "pickup_hour"
PICKUP_WEEKDAY = "pickup_day_of_week"
RECEIVED_DATE = "received_date"
PREDICTION = "prediction"
RESIDUAL = "residual"
TRIP_COUNT = "trip_count"
COLUMN_NAME = "column_name"

ROUTE_KEY = (PICKUP_ZONE, DROPOFF_ZONE)

# Identifies one version of a trip in the feed. Rows with the same key are duplicates.
VERSION_KEY = (TRIP_ID, RECEIVED_AT)

# Cleaning rules by column. Numeric columns not listed here are imputed with their mean.
REQUIRED_COLUMNS = (
    PICKUP_TIME,
    DROPOFF_TIME,
    PICKUP_ZONE,
    DROPOFF_ZONE,
    FARE,
    DISTANCE,
)
DROPPED_COLUMNS = (VENDOR, FORWARD_FLAG)
MODE_IMPUTED_COLUMNS = (RATE_CODE, PAYMENT_TYPE, PASSENGERS)
