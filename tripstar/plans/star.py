"""The star schema: valid trips, the date, vendor, payment type and location dimensions,
the trip fact and the daily report.

Every builder is a lazy DataFrame transform. Date keys, durations, labels and hashes are
computed from the row itself, so building the fact needs no join. Dimensions are
distinct values with partial aggregation, and the daily report aggregates the fact
before it meets dim_date, so only one row per date reaches that join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.bits import interleave_bits
from tripstar.functions.dates import (
    date_from_key,
    date_key,
    day_name,
    day_of_week,
    duration_minutes,
    is_weekend,
    ntz_literal,
    to_date,
)
from tripstar.functions.text import coalesce_default, concat_label, decode_label, row_hash
from tripstar.operators.keys import with_content_numbers
from tripstar.operators.setops import insert_if_absent, union_distinct
from tripstar.plans.rules import valid_condition
from tripstar.plans.staging import STAGING_RAW_SQL
from tripstar.schema import (
    DEFAULT_WINDOW,
    NA_TOKENS,
    PAYMENT_FALLBACK,
    PAYMENT_LABELS,
    ROW_HASH_COLUMNS,
    ROW_HASH_SEPARATOR,
    STAGING_SCHEMA,
    UNKNOWN,
    VENDOR_FALLBACK_PREFIX,
    VENDOR_LABELS,
)


def valid_trips(staging: DataFrame, window=DEFAULT_WINDOW) -> DataFrame:
    """Staged trips that pass every quality rule, repeats kept, columns unchanged."""
    return staging.where(valid_condition(window))


def date_attributes(full_date) -> list:
    d = F.col(full_date) if isinstance(full_date, str) else full_date
    return [
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    ]


def dim_date(valid: DataFrame) -> DataFrame:
    """One row per pickup or dropoff date of valid trips, from one scan of both columns."""
    dates = union_distinct(
        valid, [to_date("tpep_pickup_datetime"), to_date("tpep_dropoff_datetime")], "full_date"
    )
    return dates.select(*date_attributes("full_date"))


def dim_date_from_fact(fact: DataFrame) -> DataFrame:
    """The same dimension read off the fact's two date keys (small int columns)."""
    keys = union_distinct(fact, ["pickup_date_id", "dropoff_date_id"], "date_id")
    return keys.select(*date_attributes(date_from_key("date_id")))


def vendor_name(c) -> F.Column:
    return decode_label(c, VENDOR_LABELS, concat_label(VENDOR_FALLBACK_PREFIX, c))


def payment_type_name(c) -> F.Column:
    return decode_label(c, PAYMENT_LABELS, PAYMENT_FALLBACK)


def dim_vendor(staging: DataFrame) -> DataFrame:
    """One row per vendor id seen anywhere in staging, valid trip or not."""
    ids = staging.select("vendor_id").where(F.col("vendor_id").isNotNull()).distinct()
    return ids.select("vendor_id", vendor_name(F.col("vendor_id")).alias("vendor_name"))


def dim_payment_type(staging: DataFrame) -> DataFrame:
    """One row per payment type id seen anywhere in staging."""
    ids = staging.select("payment_type_id").where(F.col("payment_type_id").isNotNull()).distinct()
    return ids.select(
        "payment_type_id", payment_type_name(F.col("payment_type_id")).alias("payment_type_name")
    )


def zone_attributes(lookup: DataFrame) -> DataFrame:
    """One row per lookup id with NULL attributes read as Unknown.

    Where the lookup lists an id twice, the row that sorts first by borough, zone and
    service zone (binary order) wins. A min over a struct does that as an ordinary
    aggregate, partially combined before the shuffle.
    """
    best = F.min(
        F.struct(
            coalesce_default(F.col("borough"), UNKNOWN).alias("borough"),
            coalesce_default(F.col("zone"), UNKNOWN).alias("zone"),
            coalesce_default(F.col("service_zone"), UNKNOWN).alias("service_zone"),
        )
    )
    return (
        lookup.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(best.alias("a"))
        .select("location_id", "a.borough", "a.zone", "a.service_zone")
    )


def label_locations(df: DataFrame, id_col: str, attributes: DataFrame, prefix: str = "") -> DataFrame:
    """Attach borough, zone and service zone for an id column; ids the lookup lacks get Unknown.

    The attribute side holds one row per lookup id, so Spark broadcasts it when its
    estimated size is under the broadcast threshold and falls back to a shuffle join if not.
    """
    a = attributes.select(
        F.col("location_id").alias("_lid"),
        F.col("borough").alias(f"{prefix}borough"),
        F.col("zone").alias(f"{prefix}zone"),
        F.col("service_zone").alias(f"{prefix}service_zone"),
    )
    joined = df.join(a, df[id_col] == a["_lid"], "left").drop("_lid")
    for c in ("borough", "zone", "service_zone"):
        joined = joined.withColumn(f"{prefix}{c}", coalesce_default(F.col(f"{prefix}{c}"), UNKNOWN))
    return joined


def location_ids(staging: DataFrame) -> DataFrame:
    """Distinct non-NULL pickup or dropoff ids of staging, from one scan."""
    return union_distinct(staging, ["pickup_location_id", "dropoff_location_id"], "location_id")


def dim_location(staging: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per location id used in staging, with lookup attributes or Unknown."""
    return label_locations(location_ids(staging), "location_id", zone_attributes(lookup)).select(
        "location_id", "borough", "zone", "service_zone"
    )


def merge_dim_location(existing: DataFrame, staging: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the ids of a new load to an existing location dimension; existing rows never change."""
    current = existing.select(
        F.col("location_id").cast("int").alias("location_id"), "borough", "zone", "service_zone"
    )
    return insert_if_absent(current, dim_location(staging, lookup), "location_id")


def source_row_hash() -> F.Column:
    """MD5 of the ten identifying staging columns joined by |, NULLs skipped."""
    return row_hash([(F.col(c), STAGING_SCHEMA[c].dataType) for c in ROW_HASH_COLUMNS], ROW_HASH_SEPARATOR)


def with_packed_hash(trips: DataFrame) -> DataFrame:
    """Trips with the source row hash as 16 bytes, half its text, for a shuffle; both sort alike."""
    return trips.withColumn("source_row_hash", F.unhex("source_row_hash"))


def with_hash_text(trips: DataFrame) -> DataFrame:
    """Inverse of with_packed_hash."""
    return trips.withColumn("source_row_hash", F.lower(F.hex("source_row_hash")))


def fact_rows(valid: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """The fact's columns for each valid trip, without the surrogate key."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return valid.select(
        "vendor_id",
        date_key(to_date(p)).alias("pickup_date_id"),
        date_key(to_date(d)).alias("dropoff_date_id"),
        "payment_type_id",
        "pickup_location_id",
        "dropoff_location_id",
        p.alias("pickup_datetime"),
        d.alias("dropoff_datetime"),
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
        duration_minutes(p, d).alias("trip_duration_minutes"),
        source_row_hash().alias("source_row_hash"),
        ntz_literal(load_ts).alias("load_datetime"),
    )


# Columns that identify a fact row's content: the hash covers every source column of a
# valid trip but tip and tolls, and the remaining fact columns derive from hashed ones.
FACT_CONTENT_KEY = ["source_row_hash", "tip_amount", "tolls_amount"]


def fact_order() -> dict[str, Column]:
    """The order of the stored fact: date, payment type, both locations alike, then content.

    The bits of the two locations are interleaved, so a stretch of rows covers few pickup
    zones and few dropoff zones, and a filter on either skips most files.
    """
    near = interleave_bits("pickup_location_id", "dropoff_location_id")
    return {c: F.col(c) for c in ("pickup_date_id", "payment_type_id")} | {"_near": near} | {c: F.col(c) for c in FACT_CONTENT_KEY}


def fact_cells() -> tuple[dict[str, Column], list[Column]]:
    """Stretches of that order, and how they follow each other: date, payment type, 16 x 16 locations."""
    blocks = {f"_{c}": F.expr(f"shiftright({c} & 65535, 4)") for c in ("pickup_location_id", "dropoff_location_id")}
    cells = {f"_{c}": F.col(c) for c in ("pickup_date_id", "payment_type_id")} | blocks
    return cells, [F.col("_pickup_date_id"), F.col("_payment_type_id"), interleave_bits(*blocks)]


def fact_trips(valid: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """One row per valid trip, repeats kept, with trip_id numbering the rows 1 to N.

    trip_id follows the order of the stored fact, which depends on the trips' content alone,
    so it is the same on every rerun over the same trips however staging happens to be laid out.
    """
    return with_content_numbers(fact_rows(valid, load_ts), "trip_id", list(fact_order().values()))


def daily_report(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per pickup date: trips, revenue and average amount, distance and rounded duration.

    The fact is aggregated by its date key first; only one row per date meets dim_date.
    """
    per_day = fact.groupBy("pickup_date_id").agg(
        F.count(F.lit(1)).alias("trips_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_trip_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )
    d = dates.select("date_id", "full_date")
    return (
        per_day.join(d, per_day["pickup_date_id"] == d["date_id"])
        .select(
            F.col("full_date").alias("report_date"),
            "trips_count",
            "total_revenue",
            "avg_trip_amount",
            "avg_trip_distance",
            "avg_trip_duration_minutes",
        )
        .orderBy("report_date")
    )


# The published report as a SQL view over the fact_trips and dim_date tables; it is
# evaluated again on every read.
DAILY_REPORT_VIEW_SQL = """
SELECT dd.full_date AS report_date,
       f.trips_count,
       f.total_revenue,
       f.avg_trip_amount,
       f.avg_trip_distance,
       f.avg_trip_duration_minutes
FROM (
    SELECT pickup_date_id,
           COUNT(*) AS trips_count,
           SUM(total_amount) AS total_revenue,
           AVG(total_amount) AS avg_trip_amount,
           AVG(trip_distance) AS avg_trip_distance,
           AVG(trip_duration_minutes) AS avg_trip_duration_minutes
    FROM {fact}
    GROUP BY pickup_date_id
) f
JOIN {dim_date} dd ON f.pickup_date_id = dd.date_id
ORDER BY report_date
"""

# Reference SQL (DuckDB) for the same tables over the raw trip file; run timestamps and
# the surrogate key are left out because they differ from run to run.
VALID_TRIPS_CONDITION_SQL = """
tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
AND tpep_pickup_datetime < tpep_dropoff_datetime
AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
AND tpep_dropoff_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2024-02-01 00:00:00'
AND trip_distance > 0 AND total_amount >= 0 AND passenger_count > 0
AND vendor_id IS NOT NULL AND payment_type_id IS NOT NULL
AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
"""


def _duckdb_decimal_text(column: str) -> str:
    stripped = f"regexp_replace(CAST({column} AS VARCHAR), '(\\.\\d*?)0+$', '\\1')"
    return f"regexp_replace({stripped}, '\\.$', '.0')"


DUCKDB_ROW_HASH_SQL = (
    "md5(concat_ws('|', CAST(vendor_id AS VARCHAR), CAST(tpep_pickup_datetime AS VARCHAR), "
    "CAST(tpep_dropoff_datetime AS VARCHAR), "
    f"{_duckdb_decimal_text('passenger_count')}, {_duckdb_decimal_text('trip_distance')}, "
    "CAST(pickup_location_id AS VARCHAR), CAST(dropoff_location_id AS VARCHAR), "
    "CAST(payment_type_id AS VARCHAR), "
    f"{_duckdb_decimal_text('fare_amount')}, {_duckdb_decimal_text('total_amount')}))"
)

# Fact rows over the valid trips of a `staging` relation, without trip_id and load_datetime.
FACT_ROWS_SQL = f"""
SELECT vendor_id,
       CAST(strftime(tpep_pickup_datetime, '%Y%m%d') AS INTEGER) AS pickup_date_id,
       CAST(strftime(tpep_dropoff_datetime, '%Y%m%d') AS INTEGER) AS dropoff_date_id,
       payment_type_id, pickup_location_id, dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount,
       CAST(CAST((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) + 300000) // 600000
                 AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS trip_duration_minutes,
       {DUCKDB_ROW_HASH_SQL} AS source_row_hash
FROM staging
WHERE {VALID_TRIPS_CONDITION_SQL}
"""


def duckdb_exact_avg(column: str, in_scale: int, out_scale: int, out_precision: int) -> str:
    """DuckDB text for an average rounded half away from zero to out_scale, in exact integers."""
    units = f"SUM(CAST({column} * {10 ** in_scale} AS HUGEINT)) * {10 ** (out_scale - in_scale)}"
    n = f"CAST(COUNT({column}) AS HUGEINT)"
    rounded = (
        f"(CASE WHEN {units} >= 0 THEN ({units} * 2 + {n}) // (2 * {n}) "
        f"ELSE -((-({units}) * 2 + {n}) // (2 * {n})) END)"
    )
    unit = f"CAST('{1 / 10 ** out_scale:.{out_scale}f}' AS DECIMAL({out_scale + 1},{out_scale}))"
    return f"CAST(CAST({rounded} AS DECIMAL(38,0)) * {unit} AS DECIMAL({out_precision},{out_scale}))"


def reference_relations(staging_sql: str) -> str:
    """The WITH-clause relations (staging, fact, zones) every reference query starts from."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

    def clean(c: str) -> str:
        return f"COALESCE(CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END, 'Unknown')"

    return f"""
staging AS ({staging_sql}),
fact AS ({FACT_ROWS_SQL}),
zones AS (
    SELECT location_id, a.borough AS borough, a.zone AS zone, a.service_zone AS service_zone FROM (
        SELECT location_id, min({{'borough': borough, 'zone': zone, 'service_zone': service_zone}}) AS a
        FROM (
            SELECT CAST(LocationID AS INTEGER) AS location_id,
                   {clean("Borough")} AS borough,
                   {clean("Zone")} AS zone,
                   {clean("service_zone")} AS service_zone
            FROM zone_lookup WHERE LocationID IS NOT NULL
        ) GROUP BY location_id
    )
)
"""


# The reference relations over the raw trip file.
RAW_RELATIONS_SQL = reference_relations(STAGING_RAW_SQL)


DIM_DATE_SQL = f"""
WITH {RAW_RELATIONS_SQL},
d AS (
    SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS full_date FROM staging WHERE {VALID_TRIPS_CONDITION_SQL}
    UNION SELECT DISTINCT CAST(tpep_dropoff_datetime AS DATE) FROM staging WHERE {VALID_TRIPS_CONDITION_SQL}
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day,
       CAST(dayofweek(full_date) AS INTEGER) AS day_of_week, rpad(dayname(full_date), 9, ' ') AS day_name,
       dayofweek(full_date) IN (0, 6) AS is_weekend
FROM d
"""

DIM_VENDOR_SQL = f"""
WITH {RAW_RELATIONS_SQL}
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
            ELSE 'Unknown vendor ' || CAST(vendor_id AS VARCHAR) END AS vendor_name
FROM staging WHERE vendor_id IS NOT NULL
"""

DIM_PAYMENT_TYPE_SQL = f"""
WITH {RAW_RELATIONS_SQL}
SELECT DISTINCT payment_type_id,
       CASE payment_type_id WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Other' END AS payment_type_name
FROM staging WHERE payment_type_id IS NOT NULL
"""

_LOCATION_IDS_SQL = """
ids AS (
    SELECT pickup_location_id AS location_id FROM staging WHERE pickup_location_id IS NOT NULL
    UNION SELECT dropoff_location_id FROM staging WHERE dropoff_location_id IS NOT NULL
)
"""

DIM_LOCATION_SQL = f"""
WITH {RAW_RELATIONS_SQL}, {_LOCATION_IDS_SQL}
SELECT i.location_id, COALESCE(z.borough, 'Unknown') AS borough, COALESCE(z.zone, 'Unknown') AS zone,
       COALESCE(z.service_zone, 'Unknown') AS service_zone
FROM ids i LEFT JOIN zones z ON i.location_id = z.location_id
"""

DIM_LOCATION_WITHOUT_LOOKUP_SQL = f"""
WITH {RAW_RELATIONS_SQL}, {_LOCATION_IDS_SQL}
SELECT location_id, 'Unknown' AS borough, 'Unknown' AS zone, 'Unknown' AS service_zone FROM ids
"""

DIM_LOCATION_INSERT_IF_ABSENT_SQL = f"""
WITH {RAW_RELATIONS_SQL}, {_LOCATION_IDS_SQL},
prior AS (SELECT CAST(location_id AS INTEGER) AS location_id, borough, zone, service_zone FROM zone_dim_prior)
SELECT * FROM prior
UNION ALL
SELECT i.location_id, COALESCE(z.borough, 'Unknown'), COALESCE(z.zone, 'Unknown'), COALESCE(z.service_zone, 'Unknown')
FROM ids i LEFT JOIN zones z ON i.location_id = z.location_id
WHERE i.location_id NOT IN (SELECT location_id FROM prior)
"""
