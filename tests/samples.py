"""Builders for small test tables. All trips, quotes, notes and locations are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

NAN, INF = math.nan, math.inf
NOON = datetime(2022, 3, 1, 12)

_TIME = pa.timestamp("us")
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_CHARGE_COLUMNS = (
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)
_TRIP_FIELDS = {
    "vendorid": _LONG,
    "tpep_pickup_datetime": _TIME,
    "tpep_dropoff_datetime": _TIME,
    "passenger_count": _DOUBLE,
    "trip_distance": _DOUBLE,
    "ratecodeid": _DOUBLE,
    "store_and_fwd_flag": _TEXT,
    "pulocationid": _LONG,
    "dolocationid": _LONG,
    "payment_type": _LONG,
    "fare_amount": _DOUBLE,
    **dict.fromkeys(
        (*_CHARGE_COLUMNS, "total_amount", "congestion_surcharge", "airport_fee"),
        _DOUBLE,
    ),
}
_EVOLVED_TRIP_FIELDS = {
    "vendorid": _LONG,
    "tpep_pickup_datetime": _TIME,
    "tpep_dropoff_datetime": _TIME,
    "pulocationid": _LONG,
    "dolocationid": _LONG,
    "ratecodeid": _LONG,
    "passenger_count": _LONG,
    "trip_distance": _DOUBLE,
    "payment_type": pa.int32(),
    "fare_amount": _DOUBLE,
    **dict.fromkeys(
        (*_CHARGE_COLUMNS, "congestion_surcharge", "airport_fee", "total_amount"),
        _DOUBLE,
    ),
    "booking_fee": _DOUBLE,
    "bag_count": pa.int32(),
    "driver_note": _TEXT,
}
_AMENDMENT_FIELDS = {
    "amendment_id": _LONG,
    "trip_id": _LONG,
    "amended_at": _TIME,
    "is_void": pa.bool_(),
}
_QUOTE_FIELDS = {
    "quote_id": _LONG,
    "trip_id": _LONG,
    "quoted_at": _TIME,
    "estimator": _TEXT,
    "pulocationid": _LONG,
    "dolocationid": _LONG,
    "planned_distance": _DOUBLE,
    "quoted_fare": _DOUBLE,
}
_ZONE_FIELDS = {
    "locationid": _LONG,
    "district": _TEXT,
    "zone_name": _TEXT,
    "service_area": _TEXT,
}

SCHEMAS = {
    "raw_trips": pa.schema({"trip_id": _LONG} | _TRIP_FIELDS),
    "trip_feed": pa.schema({"trip_id": _LONG, "received_at": _TIME} | _TRIP_FIELDS),
    "trip_amendments": pa.schema(_AMENDMENT_FIELDS | _TRIP_FIELDS),
    "later_trips": pa.schema({"trip_id": _LONG} | _EVOLVED_TRIP_FIELDS),
    "fare_quotes": pa.schema(_QUOTE_FIELDS),
    "zones": pa.schema(_ZONE_FIELDS),
}

EDGE_CASE_NOTES = (
    None,
    "",
    " ",
    "NULL",
    "  padded\t",
    'said "keep it", left',
    '"',
    '""',
    "two\nlines",
    "carriage\r\nreturn\r",
    "back\\slash\\",
    '\\"',
    "#hash",
    "荷物, Île",
    "long " * 5000,
)


def trip(trip_id: int = 1, **overrides: object) -> dict:
    """Build a valid standard-rate trip record with ``overrides`` applied."""
    return {
        "trip_id": trip_id,
        "received_at": NOON + timedelta(minutes=15),
        "vendorid": 1,
        "tpep_pickup_datetime": NOON,
        "tpep_dropoff_datetime": NOON + timedelta(minutes=10),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 8.0,
    } | overrides


def make_priced_trips(distances_and_fares: list[tuple[float, float]]) -> list[dict]:
    """Build one trip record per (distance, fare) pair, with sequential IDs."""
    return [
        trip(trip_id, trip_distance=distance, fare_amount=fare)
        for trip_id, (distance, fare) in enumerate(distances_and_fares, start=1)
    ]


def create_table_df(
    spark: SparkSession, rows: list[dict], table_name: str = "raw_trips"
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    schema = from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]), schema
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all six tables to ``output_dir`` and return its path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet", row_group_size=200)
    return str(output_dir)


_EDGE_CASE_PICKUP_TIMES = (
    datetime(1969, 12, 31, 23, 59, 58, 500000),
    datetime(2022, 3, 13, 1, 50),
    datetime(2022, 3, 13, 2, 30, 0, 900000),
    datetime(2022, 11, 6, 1, 55),
    datetime(2022, 3, 7),
    datetime(2041, 6, 18, 23, 59, 59, 999999),
)
_EDGE_CASE_VALUES = {
    "vendorid": (None, 6),
    "tpep_pickup_datetime": (None,),
    "tpep_dropoff_datetime": (None,),
    "passenger_count": (None, NAN, INF, 0.0, 1.9, -1.5, 3e9),
    "trip_distance": (None, NAN, INF, 0.0, -1.0, 50.0, 49.99, 2900.0),
    "ratecodeid": (None, NAN, -INF, 99.0, 1.5),
    "store_and_fwd_flag": (None, "", "n", "N "),
    "pulocationid": (None, 270, -4),
    "dolocationid": (None, 270),
    "payment_type": (None, 0),
    "fare_amount": (None, NAN, INF, -INF, 0.0, -8.0, 100.0, 100.01, 950.0),
    "tip_amount": (None, NAN, INF, -0.0, -2.0),
    "total_amount": (None, NAN, -INF),
    "congestion_surcharge": (None, NAN),
    "airport_fee": (None, INF),
}


def _make_edge_case_trip(rng: random.Random, trip_id: int) -> dict:
    """Build a random trip with occasional edge-case values. About a third of trips share one route."""
    pickup = NOON + timedelta(seconds=rng.randrange(35 * 86400))
    pickup += timedelta(milliseconds=rng.choice((0, 900)))
    if rng.random() < 0.05:
        pickup = rng.choice(_EDGE_CASE_PICKUP_TIMES)
    distance = round(0.3 + rng.expovariate(0.5), 1)
    has_plausible_duration = rng.random() < 0.9
    minutes = (
        distance * rng.uniform(2, 6)
        if has_plausible_duration
        else rng.choice((0, -3, 180, 1440))
    )
    rate_code = rng.choice((1, 1, 1, 1, 1, 1, 1, 2, 5))
    route = (1, 2) if rng.random() < 1 / 3 else (rng.randint(1, 7), rng.randint(1, 7))
    metered_fare = 2.5 + 1.7 * distance + 0.4 * min(abs(minutes), 40) + 0.2 * route[0]
    fare = 55.0 if rate_code == 2 else round(metered_fare * 2) / 2
    tip = rng.choice((0.0, 0.0, 1.0, round(fare * 0.2, 2)))
    record = trip(
        trip_id,
        received_at=pickup
        + timedelta(minutes=rng.choice((20, 30, 45, 90, 0, -5, 1440, 1441))),
        vendorid=rng.randint(1, 2),
        tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=pickup + timedelta(minutes=minutes),
        passenger_count=rng.choice((1, 1, 2, 2, 3)),
        trip_distance=distance,
        ratecodeid=rate_code,
        pulocationid=route[0],
        dolocationid=route[1],
        payment_type=rng.randint(1, 2),
        fare_amount=fare,
        extra=rng.choice((0.0, 0.5, None)),
        tip_amount=tip,
        tolls_amount=0.1,
        improvement_surcharge=0.35,
        total_amount=fare + tip,
        congestion_surcharge=rng.choice((0.0, 2.25)),
        airport_fee=None if route[0] == 7 else 1.5 * (route[0] == 3),
    )
    for name, values in _EDGE_CASE_VALUES.items():
        if rng.random() < 0.008 * len(values):
            record[name] = rng.choice(values)
    return record


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _to_evolved_schema(rng: random.Random, record: dict) -> dict:
    def to_int_or_none(value: float | None) -> int | None:
        return int(value) if value is not None and math.isfinite(value) else None

    return record | {
        "ratecodeid": to_int_or_none(record["ratecodeid"]),
        "passenger_count": to_int_or_none(record["passenger_count"]),
        "bag_count": rng.choice((None, 0, 2, 3, 3)),
        "driver_note": rng.choice(EDGE_CASE_NOTES),
    }


def _make_amendment(rng: random.Random, amendment_id: int) -> dict:
    trip_id = rng.randint(820, 920)
    is_void = rng.random() < 0.3
    metadata = {
        "amendment_id": amendment_id,
        "trip_id": trip_id,
        "amended_at": NOON + timedelta(days=rng.randint(40, 43)),
        "is_void": is_void,
    }
    return metadata if is_void else _make_edge_case_trip(rng, trip_id) | metadata


def _make_quote(rng: random.Random, quote_id: int, trip_record: dict) -> dict:
    lead_time_us = rng.choice((0, -1, 600e6, 3600e6, 86400e6, 86400e6 + 1))
    return {
        "quote_id": quote_id,
        "trip_id": rng.choice((None, 1, *[trip_record["trip_id"]] * 8)),
        "quoted_at": trip_record["received_at"] - timedelta(microseconds=lead_time_us),
        "estimator": rng.choice(("grid", "Grid", "route", None)),
        "planned_distance": rng.choice(
            (None, NAN, INF, 0.0, -1.0, 999.9, 1.2, 2.0, 3.5)
        ),
        "quoted_fare": rng.choice((None, NAN, INF, 7.0, 9.5, 12.0, 14.0, 20.0)),
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all six tables with edge cases, satisfying only the constraints the real data guarantees."""
    rng = random.Random(seed)
    raw_trips = [_make_edge_case_trip(rng, rng.randint(1, 900)) for _ in range(1200)]
    feed_candidates = [
        _make_edge_case_trip(rng, rng.randint(1000, 1400)) for _ in range(500)
    ]
    feed_trips = list(
        {
            (record["trip_id"], record["received_at"]): record
            for record in feed_candidates
        }.values()
    )
    evolved_trips = [
        _to_evolved_schema(rng, _make_edge_case_trip(rng, 2000 + i)) for i in range(200)
    ]
    zones = (
        ("North", "Mill"),
        ("north", "Mill"),
        ("Île", "O'Dell, Upper "),
        (None, None),
        ("unknown", "Pier"),
        ("North", "mill"),
    )
    return {
        "raw_trips": _add_duplicates(rng, raw_trips),
        "trip_feed": _add_duplicates(rng, feed_trips),
        "later_trips": _add_duplicates(rng, evolved_trips),
        "trip_amendments": _add_duplicates(
            rng, [_make_amendment(rng, i) for i in range(200)]
        ),
        "fare_quotes": _add_duplicates(
            rng, [_make_quote(rng, i, rng.choice(feed_trips)) for i in range(400)]
        ),
        "zones": [
            {"locationid": location_id, "district": district, "zone_name": name}
            for location_id, (district, name) in enumerate(zones, start=1)
        ],
    }


def make_skewed_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build the edge-case tables, skewing four of them with 50% more rows for one hot trip ID.

    Half of the added rows are distinct, and the rest are duplicates of one of them.
    """
    rng = random.Random(seed)
    tables = make_edge_case_tables(seed)
    hot_trip_id = 830

    def make_trip_version(version: int) -> dict:
        return _make_edge_case_trip(rng, hot_trip_id) | {
            "received_at": NOON + timedelta(hours=version)
        }

    row_factories = {
        "raw_trips": make_trip_version,
        "trip_feed": make_trip_version,
        "trip_amendments": lambda i: _make_amendment(rng, 1000 + i),
        "fare_quotes": lambda i: _make_quote(rng, 1000 + i, make_trip_version(i)),
    }
    for name, make_row in row_factories.items():
        hot_key_rows = [
            make_row(i) | {"trip_id": hot_trip_id}
            for i in range(len(tables[name]) // 4)
        ]
        tables[name] += hot_key_rows + hot_key_rows[-1:] * len(hot_key_rows)
        rng.shuffle(tables[name])
    tables["trip_feed"].append(trip(hot_trip_id, received_at=NOON + timedelta(days=30)))
    return tables


_LEAST_ID, _GREATEST_ID = -(2**63), 2**63 - 1
_EXTREME_TIMES = (
    datetime(1, 1, 8, 0, 0, 0, 1),
    datetime(1582, 10, 10),
    datetime(9999, 12, 30, 23),
)
_EXTREME_VALUES = {
    "trip_id": (_LEAST_ID, -1, _GREATEST_ID),
    "vendorid": (_LEAST_ID,),
    "tpep_pickup_datetime": _EXTREME_TIMES,
    "tpep_dropoff_datetime": _EXTREME_TIMES,
    "received_at": _EXTREME_TIMES,
    "passenger_count": (2.0**31 - 1, 2.0**31, -(2.0**31), 1e18),
    "trip_distance": (5e-324, 1e-9, 1e15),
    "ratecodeid": (-0.0, 0.0, 1e18),
    "pulocationid": (_LEAST_ID,),
    "dolocationid": (_GREATEST_ID,),
    "payment_type": (_LEAST_ID,),
    "fare_amount": (5e-324, 1e-9, 1e15),
    "tip_amount": (-1e15, 1e30),
}


def make_extreme_value_tables() -> dict[str, list[dict]]:
    """Build the edge-case tables, adding a trip, an amendment and a quote for each extreme value."""
    tables = make_edge_case_tables()
    overrides = [
        {name: value} for name, values in _EXTREME_VALUES.items() for value in values
    ]
    for record_id, override in enumerate(overrides, start=5000):
        record = trip(record_id) | override
        received_at = record["received_at"]
        tables["raw_trips"].append(record)
        tables["trip_feed"].append(record)
        tables["trip_amendments"].append(
            record
            | {"amendment_id": record_id, "amended_at": received_at, "is_void": False}
        )
        tables["fare_quotes"].append(
            record
            | {"quote_id": record_id, "quoted_at": received_at, "quoted_fare": 9.0}
        )
    return tables
