"""Late arrivals per file, ids in odd text, equal fares, and models on hardly any trips."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import LOAD_TS
from trip_rows import BASE
from tripstar.functions.coerce import coerce_integer
from tripstar.operators.keys import with_content_numbers
from tripstar.plans import quality
from tripstar.plans.analytics import fare_per_mile_outliers
from tripstar.plans.staging import stage_files
from tripstar.plans.star import fact_rows, valid_trips


def staged(spark, folder, files):
    """Staging of made-up trip files: name -> changes to the base trip, one per row."""
    for name, rows in files.items():
        pq.write_table(pa.Table.from_pylist([BASE | r for r in rows]), f"{folder}/{name}")
    return stage_files(spark, [f"{folder}/{name}" for name in files], LOAD_TS)


def picked_up(day):
    return {"tpep_pickup_datetime": dt.datetime(2024, 1, day, 9), "tpep_dropoff_datetime": dt.datetime(2024, 1, day, 10)}


def test_late_trips(spark, scratch):
    staging = staged(
        spark,
        scratch,
        {
            "a.parquet": [picked_up(5), picked_up(5), picked_up(7), picked_up(9), picked_up(3) | {"trip_distance": 0.0}],
            "b.parquet": [picked_up(7)],
            "c.parquet": [picked_up(1) | {"VendorID": None}],
        },
    )
    report = spark.createDataFrame([(20240107,), (20240102,)], "date_id long")
    rows = {r.source_file: tuple(r)[1:] for r in quality.late_trips_by_file(staging, report).collect()}
    assert rows == {"a.parquet": (4, 2, Decimal(30)), "b.parquet": (1, 0, Decimal(0)), "c.parquet": (0, 0, Decimal(0))}
    rows = quality.late_trips_by_file(staging, report.limit(0)).collect()
    assert {r.late_trips for r in rows} == {0}


def test_ids_with_a_type_suffix_are_junk(spark):
    texts = ["1d", "2f", "3", " 4.0", "5e0", "+6", ".", "", "NaN", "0x1p3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_integer(F.col("t"), T.StringType(), "t")).collect()]
    assert got == [None, None, 3, 4, 5, 6, None, None, None, None]


@pytest.mark.parametrize("partitions", [1, 5, 11])
def test_equal_fares_have_no_outliers(spark, partitions):
    trip = ["'h' AS source_row_hash", "timestamp_ntz'2024-01-01' AS pickup_datetime", "1 AS pickup_location_id"]
    same = spark.range(1001).selectExpr(*trip, "CAST(0.7 AS DECIMAL(18,4)) AS trip_distance", "CAST(0.1 AS DECIMAL(18,4)) AS fare_amount")
    assert fare_per_mile_outliers(same.repartition(partitions)).isEmpty()


def test_numbers_do_not_depend_on_shuffle_partitions(spark):
    df = spark.range(3000).select((F.col("id") % 700).alias("a"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = []
        for partitions in ("8", "12"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            got.append(sorted(map(tuple, with_content_numbers(df, "n").collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got[0] == got[1]
