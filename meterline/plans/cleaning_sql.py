"""DuckDB reference queries for the cleaning jobs."""

from meterline.plans.shared_sql import (
    CHARGES,
    CLEANED_RECORD,
    IS_VALID,
    TIME_FEATURES,
    mode_sql,
    finite_sql,
    known,
    fill_with_mean_sql,
    fill_with_mode_sql,
)

CLEAN_TRIPS = f"SELECT trip_id, {CLEANED_RECORD} FROM raw_trips WHERE {IS_VALID}"

PREVIEW_CLEANED_TRIPS = f"{CLEAN_TRIPS} ORDER BY ALL NULLS FIRST LIMIT 20"

EXPORT_CLEANED_CSV = CLEAN_TRIPS

_LATER_CHARGES = (
    *(charge for charge in CHARGES if charge != "total_amount"),
    "total_amount",
    "booking_fee",
)

CLEAN_OPEN_SCHEMA = f"""
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    {fill_with_mode_sql("ratecodeid", "later_trips")} AS ratecodeid,
    {fill_with_mode_sql("passenger_count", "later_trips")}::INT AS passenger_count, trip_distance,
    {fill_with_mode_sql("payment_type", "later_trips")} AS payment_type, fare_amount,
    {", ".join(f"{fill_with_mean_sql(name, 'later_trips')} AS {name}" for name in _LATER_CHARGES)},
    trunc({fill_with_mean_sql("bag_count", "later_trips")})::INT AS bag_count, driver_note,
    {TIME_FEATURES}
FROM later_trips WHERE {IS_VALID}
"""

_IMPUTATION_SPECS = [
    *(
        (name, "mode", mode_sql(known(name), "raw_trips"))
        for name in ("ratecodeid", "payment_type", "passenger_count")
    ),
    *((name, "mean", f"avg({known(name)})") for name in CHARGES),
]

FILL_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{method}' AS method, {value}::DOUBLE AS fill_value,
        count(*) FILTER ({known(name)} IS NULL) AS missing_count,
        count(*) FILTER ({known(name)} IS NULL AND {IS_VALID}) AS filled_count
    FROM raw_trips""" for name, method, value in _IMPUTATION_SPECS)

_SAME_ZONE_TRIPS = "raw_trips WHERE pulocationid = trip.pulocationid"
_ZONE_IMPUTED_COLUMNS = [
    *(
        f"""coalesce({finite_sql(name)}, {mode_sql(finite_sql(name), _SAME_ZONE_TRIPS)},
            {mode_sql(finite_sql(name), "raw_trips")}) AS {name}"""
        for name in ("ratecodeid", "passenger_count")
    ),
    *(
        f"""coalesce({finite_sql(name)}, (SELECT avg({finite_sql(name)}) FROM {_SAME_ZONE_TRIPS}),
            (SELECT avg({finite_sql(name)}) FROM raw_trips)) AS {name}"""
        for name in ("congestion_surcharge", "airport_fee")
    ),
]

IMPUTE_BY_ZONE = f"""
SELECT trip_id, pulocationid, {", ".join(_ZONE_IMPUTED_COLUMNS)} FROM raw_trips AS trip WHERE {IS_VALID}
"""

QUARANTINE_REJECTED_TRIPS = f"""
SELECT trip_id, vendorid, tpep_pickup_datetime, fare_amount, trip_distance,
    CASE WHEN ({finite_sql("fare_amount")} > 0) IS NOT TRUE THEN 'bad_fare'
        WHEN ({finite_sql("trip_distance")} > 0) IS NOT TRUE THEN 'bad_distance'
        WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
        ELSE 'missing_location' END AS reason
FROM raw_trips WHERE NOT {IS_VALID}
"""

DAILY_VENDOR_QUALITY = f"""
SELECT received_at::DATE AS received_date, vendorid, count(*) AS row_count,
    count(*) FILTER (NOT valid) AS rejected_count, rejected_count / row_count AS rejected_share,
    count(*) FILTER (valid AND ({finite_sql("ratecodeid")} IS NULL OR payment_type IS NULL
        OR {finite_sql("passenger_count")} IS NULL)) AS mode_filled_count,
    count(*) FILTER (valid AND tpep_dropoff_datetime <= tpep_pickup_datetime) AS backwards_count,
    count(*) FILTER (valid AND received_at > tpep_dropoff_datetime + INTERVAL 1 HOUR) AS late_count
FROM (SELECT *, {IS_VALID} AS valid FROM trip_feed) GROUP BY received_date, vendorid
"""
