"""Small made-up raw trip files for boundary tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from tripstar.schema import RAW_TRIP_SCHEMA

BASE = dict(
    VendorID=1,
    tpep_pickup_datetime=dt.datetime(2024, 1, 5, 10, 0, 0),
    tpep_dropoff_datetime=dt.datetime(2024, 1, 5, 10, 15, 0),
    passenger_count=1.0,
    trip_distance=2.5,
    RatecodeID=1.0,
    store_and_fwd_flag="N",
    PULocationID=1,
    DOLocationID=2,
    payment_type=1,
    fare_amount=10.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=2.0,
    tolls_amount=0.0,
    improvement_surcharge=1.0,
    total_amount=15.0,
    congestion_surcharge=2.5,
    Airport_fee=0.0,
)

# One base trip and one case per row; the comment names the rules the row fails.
BOUNDARY_CASES = [
    {},  # none: 15.00 minutes, date key 20240105
    {},  # none: an exact copy, kept with the same hash
    {"fare_amount": None},  # none: no rule covers the fare
    {"tpep_pickup_datetime": dt.datetime(2024, 1, 1), "tpep_dropoff_datetime": dt.datetime(2024, 1, 1, 0, 0, 7, 500000)},
    {"tpep_pickup_datetime": dt.datetime(2024, 1, 6, 23, 50), "tpep_dropoff_datetime": dt.datetime(2024, 1, 7, 0, 10)},
    {"total_amount": 0.0},  # none: a zero total is valid
    {"VendorID": 6, "payment_type": 0, "PULocationID": 264, "DOLocationID": 265},
    {"payment_type": 5, "DOLocationID": 999},
    {"tpep_dropoff_datetime": dt.datetime(2024, 1, 5, 10, 0, 0)},  # time order
    {"tpep_pickup_datetime": None},  # time order only
    {"tpep_pickup_datetime": dt.datetime(2023, 12, 31, 23, 55), "tpep_dropoff_datetime": dt.datetime(2024, 1, 1, 0, 5)},
    {"tpep_pickup_datetime": dt.datetime(2024, 1, 31, 23, 50), "tpep_dropoff_datetime": dt.datetime(2024, 2, 1)},
    {"trip_distance": 0.0, "VendorID": 2, "PULocationID": 3},  # distance
    {"trip_distance": float("nan")},  # distance: NaN counts as NULL
    {"total_amount": -0.01},  # total amount
    {"passenger_count": None},  # passengers
    {"payment_type": None},  # required ids
    {
        "tpep_pickup_datetime": None,
        "tpep_dropoff_datetime": dt.datetime(2024, 2, 2),
        "trip_distance": None,
        "total_amount": None,
        "passenger_count": 0.0,
    },  # time order, date window, distance, total amount, passengers
]


def boundary_rows(cases=BOUNDARY_CASES) -> list[tuple]:
    names = RAW_TRIP_SCHEMA.fieldNames()
    return [tuple({**BASE, **case}[n] for n in names) for case in cases]


_ARROW_TYPES = {
    "IntegerType": pa.int32(),
    "LongType": pa.int64(),
    "DoubleType": pa.float64(),
    "StringType": pa.string(),
    "TimestampNTZType": pa.timestamp("us"),
}


def write_trips(spark, rows, path: str, schema=RAW_TRIP_SCHEMA) -> str:
    """Write rows as one Parquet file, the way trip files arrive."""
    arrow_schema = pa.schema([(f.name, _ARROW_TYPES[type(f.dataType).__name__]) for f in schema.fields])
    columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    table = pa.table([pa.array(list(c), type=t.type) for c, t in zip(columns, arrow_schema)], schema=arrow_schema)
    pq.write_table(table, path)
    return path


def write_lookup(spark, path: str, rows=None) -> str:
    """A made-up zone lookup in the shape of the hand-kept CSV, written as Parquet."""
    if rows is None:
        rows = []
        for i in range(1, 266):
            borough = {264: "Unknown", 265: "N/A"}.get(i, f"Borough {i % 6}")
            zone = {264: "N/A", 265: "Outside"}.get(i, f"Zone {i}")
            service = "N/A" if i >= 264 else f"Service {i % 4}"
            rows.append((i, borough, zone, service))
    spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string").coalesce(
        1
    ).write.parquet(path)
    return path
