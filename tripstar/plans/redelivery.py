"""Telling which trips of a delivery the published fact already holds.

The source row hashes of the fact are kept in a table of their own, in hash buckets. A delivery is
shuffled to these buckets; the stored side, far larger, is read where it lies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.plans import star
from tripstar.plans.staging import STAGING_RAW_SQL, STAGING_TEXT_SQL
from tripstar.plans.warehouse import Warehouse

TRIP_HASHES = "fact_trip_hashes"


def _bucket_count(spark: SparkSession) -> int:
    # With fewer buckets than shuffle partitions, Spark would shuffle the stored side as well.
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _hash_rows(trips: DataFrame, buckets: int) -> DataFrame:
    """One row per hash, so that repeated trips never crowd a bucket; one task per bucket."""
    per_hash = trips.groupBy("source_row_hash").agg(
        F.min("pickup_datetime").alias("pickup_datetime"), F.count(F.lit(1)).alias("published_rows")
    )
    return per_hash.repartition(buckets, "source_row_hash")


def store_trip_hashes(wh: Warehouse, fact: DataFrame, buckets: int | None = None) -> None:
    """Keep the hashes of a published fact, replacing those kept before.

    To be called again after trips were replaced or an earlier load was returned to. Choose at least
    as many buckets as later comparisons have shuffle partitions, which is the default.
    """
    spark, name = wh.spark, wh.names.of(TRIP_HASHES)
    buckets = buckets or _bucket_count(spark)
    spark.sql(f"DROP TABLE IF EXISTS {name}_next")
    spark.sql(
        f"CREATE TABLE {name}_next (source_row_hash string, pickup_datetime timestamp_ntz, published_rows bigint) "
        f"USING parquet CLUSTERED BY (source_row_hash) INTO {buckets} BUCKETS LOCATION '{wh.new_path(TRIP_HASHES)}'"
    )
    _hash_rows(fact, buckets).write.insertInto(f"{name}_next")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {name}_next RENAME TO {name}")


def add_trip_hashes(wh: Warehouse, trips: DataFrame, buckets: int | None = None) -> None:
    """Add the hashes of trips that a further load appended; kept ones are neither read nor moved."""
    _hash_rows(trips, buckets or _bucket_count(wh.spark)).write.insertInto(wh.names.of(TRIP_HASHES))


def redelivered_trips(wh: Warehouse, delivery: DataFrame) -> DataFrame:
    """Delivered trips that the fact already holds, per source file and hash, with their number on both sides.

    `delivery` is staged, valid trips. Tips and tolls are no part of the hash, so a trip whose tip was
    corrected counts as delivered again.
    """
    delivered = (
        delivery.select("source_file", star.source_row_hash().alias("source_row_hash"))
        .groupBy("source_file", "source_row_hash")
        .agg(F.count(F.lit(1)).alias("delivered_rows"))
    )
    published = (
        wh.spark.table(wh.names.of(TRIP_HASHES))
        .groupBy("source_row_hash")
        .agg(F.min("pickup_datetime").alias("pickup_datetime"), F.sum("published_rows").alias("published_rows"))
    )
    return delivered.join(published, "source_row_hash").select(
        "source_file", "source_row_hash", "pickup_datetime", "delivered_rows", "published_rows"
    )


# The first half of January, as an earlier load published it.
EARLIER_WINDOW = (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 16))

# Trips of the raw file and of the text export that the raw file's first half of January holds.
REDELIVERED_TRIPS_SQL = f"""
WITH raw AS (WITH {star.reference_relations(STAGING_RAW_SQL)} SELECT * FROM fact),
export AS (WITH {star.reference_relations(STAGING_TEXT_SQL)} SELECT * FROM fact),
published AS (
    SELECT source_row_hash, min(pickup_datetime) AS pickup_datetime, COUNT(*) AS published_rows
    FROM raw WHERE dropoff_datetime < TIMESTAMP '2024-01-16' GROUP BY source_row_hash
),
delivered AS (
    SELECT 'taxi_trips_raw.parquet' AS source_file, source_row_hash FROM raw
    UNION ALL SELECT 'taxi_trips_text.parquet', source_row_hash FROM export
)
SELECT source_file, source_row_hash, pickup_datetime, COUNT(*) AS delivered_rows, published_rows
FROM delivered JOIN published USING (source_row_hash)
GROUP BY source_file, source_row_hash, pickup_datetime, published_rows
"""
