"""Trip analytics over the fact, staging and the daily report.

Every analysis aggregates first and labels after: trips are reduced by their ids with
map-side partial aggregation, and only the small per-id result meets the zone lookup.
Vendor and payment labels are the dimensions' own rules applied to the id, which gives
the dimension's label without a join. Each function has its reference SQL (DuckDB, over
the raw tables as views) beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.dates import day_of_week, elapsed_micros, in_window, is_weekend, to_date
from tripstar.operators.quality import any_fails
from tripstar.plans.rules import rules_except
from tripstar.plans.staging import STAGING_RAW_SQL
from tripstar.plans.star import (
    VALID_TRIPS_CONDITION_SQL,
    duckdb_exact_avg,
    label_locations,
    payment_type_name,
    reference_relations,
    vendor_name,
)
from tripstar.schema import AIRPORT_SERVICE_ZONE, DEFAULT_WINDOW, PAYMENT_LABELS, UNKNOWN

REVENUE = "decimal(28,4)"
_RELATIONS = reference_relations(STAGING_RAW_SQL)


def _n() -> F.Column:
    return F.count(F.lit(1))


def _pickup_date() -> F.Column:
    return to_date("pickup_datetime")


def _payment_label_sql(column: str) -> str:
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_LABELS.items())
    return f"CASE {column} {cases} ELSE 'Other' END"


# --------------------------------------------------------------------------- zones


def vendor_share_by_zone(fact: DataFrame) -> DataFrame:
    """Each vendor's share of the pickups in every pickup zone."""
    counts = fact.groupBy("pickup_location_id", "vendor_id").agg(_n().alias("trips_count"))
    zone_total = F.sum("trips_count").over(Window.partitionBy("pickup_location_id"))
    return counts.select(
        "pickup_location_id",
        "vendor_id",
        "trips_count",
        (F.col("trips_count") / zone_total).cast("double").alias("zone_share"),
    )


VENDOR_SHARE_BY_ZONE_SQL = f"""
WITH {_RELATIONS}
SELECT pickup_location_id, vendor_id, COUNT(*) AS trips_count,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY pickup_location_id) AS zone_share
FROM fact GROUP BY pickup_location_id, vendor_id
"""


def cross_borough_share(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough: trips, and how many end in another borough."""
    pairs = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(_n().alias("n"))
    labeled = label_locations(pairs, "pickup_location_id", zones, "pickup_")
    labeled = label_locations(labeled, "dropoff_location_id", zones, "dropoff_")
    crossing = F.col("pickup_borough") != F.col("dropoff_borough")
    out = labeled.groupBy("pickup_borough").agg(
        F.sum("n").cast("long").alias("trips_count"),
        F.sum(F.when(crossing, F.col("n")).otherwise(0)).cast("long").alias("cross_trips"),
    )
    return out.withColumn("cross_share", (F.col("cross_trips") / F.col("trips_count")).cast("double"))


CROSS_BOROUGH_SHARE_SQL = f"""
WITH {_RELATIONS},
t AS (
    SELECT COALESCE(zp.borough, 'Unknown') AS pb, COALESCE(zd.borough, 'Unknown') AS db
    FROM fact f
    LEFT JOIN zones zp ON f.pickup_location_id = zp.location_id
    LEFT JOIN zones zd ON f.dropoff_location_id = zd.location_id
)
SELECT pb AS pickup_borough, COUNT(*) AS trips_count,
       CAST(SUM(CASE WHEN pb <> db THEN 1 ELSE 0 END) AS BIGINT) AS cross_trips,
       CAST(SUM(CASE WHEN pb <> db THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS cross_share
FROM t GROUP BY pb
"""


def _ends(df: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Per location id: trips starting and ending there, from one scan."""
    e = F.explode(
        F.array(
            F.struct(F.col(pickup).alias("location_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
            F.struct(F.col(dropoff).alias("location_id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
        )
    )
    return (
        df.select(e.alias("e"))
        .select("e.*")
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.sum("p").cast("long").alias("pickups"), F.sum("d").cast("long").alias("dropoffs"))
    )


def zone_activity(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every zone in the lookup or used by a trip, with pickups, dropoffs and idle zones."""
    ends = _ends(fact, "pickup_location_id", "dropoff_location_id")
    known = (
        lookup.select("location_id").where(F.col("location_id").isNotNull()).distinct()
        .withColumn("in_lookup", F.lit(True))
    )
    joined = ends.join(known, "location_id", "full")
    pickups = F.coalesce(F.col("pickups"), F.lit(0)).cast("long")
    dropoffs = F.coalesce(F.col("dropoffs"), F.lit(0)).cast("long")
    return joined.select(
        "location_id",
        pickups.alias("pickups"),
        dropoffs.alias("dropoffs"),
        F.coalesce(F.col("in_lookup"), F.lit(False)).alias("in_lookup"),
        ((pickups == 0) & (dropoffs == 0)).alias("idle"),
    )


ZONE_ACTIVITY_SQL = f"""
WITH {_RELATIONS},
ends AS (
    SELECT pickup_location_id AS id, 1 AS p, 0 AS d FROM fact
    UNION ALL SELECT dropoff_location_id, 0, 1 FROM fact
),
agg AS (SELECT id, SUM(p) AS pickups, SUM(d) AS dropoffs FROM ends GROUP BY id),
known AS (SELECT DISTINCT CAST(LocationID AS INTEGER) AS id FROM zone_lookup WHERE LocationID IS NOT NULL)
SELECT COALESCE(a.id, k.id) AS location_id,
       CAST(COALESCE(a.pickups, 0) AS BIGINT) AS pickups,
       CAST(COALESCE(a.dropoffs, 0) AS BIGINT) AS dropoffs,
       k.id IS NOT NULL AS in_lookup,
       COALESCE(a.pickups, 0) = 0 AND COALESCE(a.dropoffs, 0) = 0 AS idle
FROM agg a FULL JOIN known k ON a.id = k.id
"""


def unknown_location_trips(staging: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids whose location dimension borough is Unknown, with staged pickups and dropoffs."""
    ends = _ends(staging, "pickup_location_id", "dropoff_location_id")
    z = zones.select(F.col("location_id").alias("_lid"), F.col("borough").alias("_b"))
    joined = ends.join(z, ends["location_id"] == z["_lid"], "left")
    return joined.where(F.coalesce(F.col("_b"), F.lit(UNKNOWN)) == UNKNOWN).select(
        "location_id", "pickups", "dropoffs", F.col("_lid").isNotNull().alias("in_lookup")
    )


UNKNOWN_LOCATION_TRIPS_SQL = f"""
WITH {_RELATIONS},
ends AS (
    SELECT pickup_location_id AS id, 1 AS p, 0 AS d FROM staging
    UNION ALL SELECT dropoff_location_id, 0, 1 FROM staging
),
agg AS (SELECT id, SUM(p) AS pickups, SUM(d) AS dropoffs FROM ends WHERE id IS NOT NULL GROUP BY id)
SELECT a.id AS location_id, CAST(a.pickups AS BIGINT) AS pickups, CAST(a.dropoffs AS BIGINT) AS dropoffs,
       z.location_id IS NOT NULL AS in_lookup
FROM agg a LEFT JOIN zones z ON a.id = z.location_id
WHERE COALESCE(z.borough, 'Unknown') = 'Unknown'
"""


def zone_pair_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup-dropoff pair, with zone names."""
    pairs = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _n().alias("trips_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )
    labeled = label_locations(pairs, "pickup_location_id", zones, "pickup_")
    labeled = label_locations(labeled, "dropoff_location_id", zones, "dropoff_")
    return labeled.select(
        "pickup_location_id",
        "dropoff_location_id",
        "pickup_zone",
        "dropoff_zone",
        "trips_count",
        "total_revenue",
        "avg_trip_distance",
    )


ZONE_PAIR_FLOWS_SQL = f"""
WITH {_RELATIONS},
p AS (
    SELECT pickup_location_id, dropoff_location_id, COUNT(*) AS trips_count,
           CAST(SUM(total_amount) AS DECIMAL(28,4)) AS total_revenue,
           {duckdb_exact_avg("trip_distance", 4, 8, 22)} AS avg_trip_distance
    FROM fact GROUP BY pickup_location_id, dropoff_location_id
)
SELECT p.pickup_location_id, p.dropoff_location_id,
       COALESCE(zp.zone, 'Unknown') AS pickup_zone, COALESCE(zd.zone, 'Unknown') AS dropoff_zone,
       trips_count, total_revenue, avg_trip_distance
FROM p
LEFT JOIN zones zp ON p.pickup_location_id = zp.location_id
LEFT JOIN zones zd ON p.dropoff_location_id = zd.location_id
"""


def _pickup_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_location_id").agg(
        F.sum("total_amount").alias("total_revenue"), _n().alias("trips_count")
    )


def top_pickup_zones_by_revenue(fact: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup zones with the most revenue, ties to the smaller id, with names and trips."""
    top = _pickup_revenue(fact).orderBy(F.desc("total_revenue"), F.asc("pickup_location_id")).limit(k)
    ranked = top.withColumn(
        "revenue_rank",
        F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("pickup_location_id"))).cast("int"),
    )
    labeled = label_locations(ranked, "pickup_location_id", zones)
    return labeled.select(
        "revenue_rank", "pickup_location_id", "zone", "borough", "total_revenue", "trips_count"
    )


TOP_PICKUP_ZONES_BY_REVENUE_SQL = f"""
WITH {_RELATIONS},
r AS (
    SELECT pickup_location_id, CAST(SUM(total_amount) AS DECIMAL(28,4)) AS total_revenue, COUNT(*) AS trips_count
    FROM fact GROUP BY pickup_location_id
),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, pickup_location_id ASC) AS INTEGER) AS revenue_rank
    FROM r
)
SELECT revenue_rank, pickup_location_id, COALESCE(z.zone, 'Unknown') AS zone,
       COALESCE(z.borough, 'Unknown') AS borough, total_revenue, trips_count
FROM ranked LEFT JOIN zones z ON ranked.pickup_location_id = z.location_id
WHERE revenue_rank <= 10
"""


def zone_revenue_rank_in_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Every pickup zone ranked by revenue within its borough, with its share of the borough."""
    labeled = label_locations(_pickup_revenue(fact), "pickup_location_id", zones)
    by_borough = Window.partitionBy("borough")
    return labeled.select(
        "pickup_location_id",
        "borough",
        "zone",
        "total_revenue",
        F.rank().over(by_borough.orderBy(F.desc("total_revenue"))).cast("int").alias("rank_in_borough"),
        (F.col("total_revenue").cast("double") / F.sum("total_revenue").over(by_borough).cast("double")).alias(
            "borough_share"
        ),
    )


ZONE_REVENUE_RANK_IN_BOROUGH_SQL = f"""
WITH {_RELATIONS},
r AS (
    SELECT pickup_location_id, CAST(SUM(total_amount) AS DECIMAL(28,4)) AS total_revenue
    FROM fact GROUP BY pickup_location_id
),
l AS (
    SELECT r.*, COALESCE(z.borough, 'Unknown') AS borough, COALESCE(z.zone, 'Unknown') AS zone
    FROM r LEFT JOIN zones z ON r.pickup_location_id = z.location_id
)
SELECT pickup_location_id, borough, zone, total_revenue,
       CAST(RANK() OVER (PARTITION BY borough ORDER BY total_revenue DESC) AS INTEGER) AS rank_in_borough,
       CAST(total_revenue AS DOUBLE) / CAST(SUM(total_revenue) OVER (PARTITION BY borough) AS DOUBLE) AS borough_share
FROM l
"""


def borough_daily_revenue(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and pickup borough."""
    per_zone = fact.groupBy(_pickup_date().alias("report_date"), "pickup_location_id").agg(
        _n().alias("n"), F.sum("total_amount").alias("rev")
    )
    labeled = label_locations(per_zone, "pickup_location_id", zones)
    return labeled.groupBy("report_date", "borough").agg(
        F.sum("n").cast("long").alias("trips_count"), F.sum("rev").cast(REVENUE).alias("total_revenue")
    )


BOROUGH_DAILY_REVENUE_SQL = f"""
WITH {_RELATIONS}
SELECT CAST(f.pickup_datetime AS DATE) AS report_date, COALESCE(z.borough, 'Unknown') AS borough,
       COUNT(*) AS trips_count, CAST(SUM(total_amount) AS DECIMAL(28,4)) AS total_revenue
FROM fact f LEFT JOIN zones z ON f.pickup_location_id = z.location_id
GROUP BY 1, 2
"""


def airport_trips_daily(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup date: airport pickups, airport dropoffs, and revenue of trips touching an airport."""
    per_pair = fact.groupBy(_pickup_date().alias("report_date"), "pickup_location_id", "dropoff_location_id").agg(
        _n().alias("n"), F.sum("total_amount").alias("rev")
    )
    airports = zones.where(F.col("service_zone") == AIRPORT_SERVICE_ZONE).select(
        F.col("location_id").alias("_aid"), F.lit(True).alias("_a")
    )
    pu = airports.select(F.col("_aid").alias("_pu"), F.col("_a").alias("_pa"))
    do = airports.select(F.col("_aid").alias("_do"), F.col("_a").alias("_da"))
    j = per_pair.join(pu, per_pair["pickup_location_id"] == pu["_pu"], "left")
    j = j.join(do, j["dropoff_location_id"] == do["_do"], "left")
    at_pickup = F.col("_pa").isNotNull()
    at_dropoff = F.col("_da").isNotNull()
    return j.groupBy("report_date").agg(
        F.sum(F.when(at_pickup, F.col("n")).otherwise(0)).cast("long").alias("airport_pickups"),
        F.sum(F.when(at_dropoff, F.col("n")).otherwise(0)).cast("long").alias("airport_dropoffs"),
        F.coalesce(F.sum(F.when(at_pickup | at_dropoff, F.col("rev"))), F.lit(0)).cast(REVENUE).alias(
            "airport_revenue"
        ),
    )


AIRPORT_TRIPS_DAILY_SQL = f"""
WITH {_RELATIONS},
t AS (
    SELECT CAST(f.pickup_datetime AS DATE) AS report_date, f.total_amount,
           COALESCE(zp.service_zone = 'Airports', FALSE) AS pa, COALESCE(zd.service_zone = 'Airports', FALSE) AS da
    FROM fact f
    LEFT JOIN zones zp ON f.pickup_location_id = zp.location_id
    LEFT JOIN zones zd ON f.dropoff_location_id = zd.location_id
)
SELECT report_date,
       CAST(SUM(CASE WHEN pa THEN 1 ELSE 0 END) AS BIGINT) AS airport_pickups,
       CAST(SUM(CASE WHEN da THEN 1 ELSE 0 END) AS BIGINT) AS airport_dropoffs,
       CAST(COALESCE(SUM(CASE WHEN pa OR da THEN total_amount END), 0) AS DECIMAL(28,4)) AS airport_revenue
FROM t GROUP BY report_date
"""


# --------------------------------------------------------------------------- trips


def passenger_count_distribution(fact: DataFrame) -> DataFrame:
    """Trips, share of trips and mean amount per passenger count."""
    counts = fact.groupBy("passenger_count").agg(
        _n().alias("trips_count"), F.avg("total_amount").alias("avg_trip_amount")
    )
    total = F.sum("trips_count").over(Window.partitionBy())
    return counts.select(
        "passenger_count",
        "trips_count",
        (F.col("trips_count") / total).cast("double").alias("trip_share"),
        "avg_trip_amount",
    )


PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
WITH {_RELATIONS}
SELECT passenger_count, COUNT(*) AS trips_count,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS trip_share,
       {duckdb_exact_avg("total_amount", 4, 8, 22)} AS avg_trip_amount
FROM fact GROUP BY passenger_count
"""


def surcharge_totals_daily(valid: DataFrame) -> DataFrame:
    """Per pickup date of valid trips: the fare parts the fact leaves out."""
    parts = ["extra", "mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee"]
    return valid.groupBy(to_date("tpep_pickup_datetime").alias("report_date")).agg(
        _n().alias("trips_count"), *[F.sum(c).cast(REVENUE).alias(c) for c in parts]
    )


SURCHARGE_TOTALS_DAILY_SQL = f"""
WITH {_RELATIONS}
SELECT CAST(tpep_pickup_datetime AS DATE) AS report_date, COUNT(*) AS trips_count,
       CAST(SUM(extra) AS DECIMAL(28,4)) AS extra, CAST(SUM(mta_tax) AS DECIMAL(28,4)) AS mta_tax,
       CAST(SUM(improvement_surcharge) AS DECIMAL(28,4)) AS improvement_surcharge,
       CAST(SUM(congestion_surcharge) AS DECIMAL(28,4)) AS congestion_surcharge,
       CAST(SUM(airport_fee) AS DECIMAL(28,4)) AS airport_fee
FROM staging WHERE {VALID_TRIPS_CONDITION_SQL}
GROUP BY 1
"""


def store_and_forward_share(staging: DataFrame) -> DataFrame:
    """Per vendor (NULL included): trips stored before sending, sent directly, or unflagged."""
    flag = F.col("store_and_fwd_flag")
    return staging.groupBy("vendor_id").agg(
        F.count_if(flag == "Y").alias("stored_trips"),
        F.count_if(flag == "N").alias("direct_trips"),
        F.count_if(flag.isNull() | ~flag.isin("Y", "N")).alias("unflagged_trips"),
    )


STORE_AND_FORWARD_SHARE_SQL = f"""
WITH {_RELATIONS}
SELECT vendor_id,
       COUNT(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS stored_trips,
       COUNT(*) FILTER (WHERE store_and_fwd_flag = 'N') AS direct_trips,
       COUNT(*) FILTER (WHERE store_and_fwd_flag IS NULL OR store_and_fwd_flag NOT IN ('Y', 'N')) AS unflagged_trips
FROM staging GROUP BY vendor_id
"""


def duplicate_trip_groups(fact: DataFrame) -> DataFrame:
    """Source row hashes held by several fact rows, with copies and distinct tips.

    The distinct count is rewritten by Spark into two partial aggregations, so a hash held
    by a third of all rows is combined map-side instead of landing whole in one task.
    """
    return (
        fact.groupBy("source_row_hash")
        .agg(_n().alias("copies"), F.countDistinct("tip_amount").alias("distinct_tips"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_TRIP_GROUPS_SQL = f"""
WITH {_RELATIONS}
SELECT source_row_hash, COUNT(*) AS copies, COUNT(DISTINCT tip_amount) AS distinct_tips
FROM fact GROUP BY source_row_hash HAVING COUNT(*) > 1
"""


def revenue_by_payment_type(fact: DataFrame) -> DataFrame:
    """Trips, revenue, tips and mean amount per payment type, with its label."""
    out = fact.groupBy("payment_type_id").agg(
        _n().alias("trips_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("tip_amount").alias("total_tips"),
        F.avg("total_amount").alias("avg_trip_amount"),
    )
    return out.select(
        "payment_type_id",
        payment_type_name(F.col("payment_type_id")).alias("payment_type_name"),
        "trips_count",
        "total_revenue",
        "total_tips",
        "avg_trip_amount",
    )


REVENUE_BY_PAYMENT_TYPE_SQL = f"""
WITH {_RELATIONS}
SELECT payment_type_id, {_payment_label_sql("payment_type_id")} AS payment_type_name,
       COUNT(*) AS trips_count, CAST(SUM(total_amount) AS DECIMAL(28,4)) AS total_revenue,
       CAST(SUM(tip_amount) AS DECIMAL(28,4)) AS total_tips,
       {duckdb_exact_avg("total_amount", 4, 8, 22)} AS avg_trip_amount
FROM fact GROUP BY payment_type_id
"""


def double_mean(column: str) -> F.Column:
    """Mean as a double: the exact decimal sum, as a double, over the count of values."""
    return F.sum(column).cast("double") / F.count(column)


def tip_rate() -> F.Column:
    """Sum of tips over sum of fares, for trips with a positive fare; NULL when there are none."""
    paid = F.col("fare_amount") > 0
    tips = F.sum(F.when(paid, F.col("tip_amount")))
    fares = F.sum(F.when(paid, F.col("fare_amount")))
    return (tips.cast("double") / fares.cast("double")).cast("double")


def tip_share_by_payment_type(fact: DataFrame) -> DataFrame:
    """How often and how much riders tip, per payment type."""
    out = fact.groupBy("payment_type_id").agg(
        _n().alias("trips_count"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        tip_rate().alias("tip_rate"),
    )
    return out.select(
        "payment_type_id",
        payment_type_name(F.col("payment_type_id")).alias("payment_type_name"),
        "trips_count",
        "tipped_trips",
        (F.col("tipped_trips") / F.col("trips_count")).cast("double").alias("tipped_share"),
        "tip_rate",
    )


TIP_SHARE_BY_PAYMENT_TYPE_SQL = f"""
WITH {_RELATIONS}
SELECT payment_type_id, {_payment_label_sql("payment_type_id")} AS payment_type_name,
       COUNT(*) AS trips_count, COUNT(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       CAST(COUNT(*) FILTER (WHERE tip_amount > 0) AS DOUBLE) / COUNT(*) AS tipped_share,
       CAST(SUM(tip_amount) FILTER (WHERE fare_amount > 0) AS DOUBLE)
         / CAST(SUM(fare_amount) FILTER (WHERE fare_amount > 0) AS DOUBLE) AS tip_rate
FROM fact GROUP BY payment_type_id
"""


def trips_by_vendor_day(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and vendor, with the vendor's label."""
    out = fact.groupBy(_pickup_date().alias("report_date"), "vendor_id").agg(
        _n().alias("trips_count"), F.sum("total_amount").alias("total_revenue")
    )
    return out.select(
        "report_date",
        "vendor_id",
        vendor_name(F.col("vendor_id")).alias("vendor_name"),
        "trips_count",
        "total_revenue",
    )


TRIPS_BY_VENDOR_DAY_SQL = f"""
WITH {_RELATIONS}
SELECT CAST(pickup_datetime AS DATE) AS report_date, vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
            ELSE 'Unknown vendor ' || CAST(vendor_id AS VARCHAR) END AS vendor_name,
       COUNT(*) AS trips_count, CAST(SUM(total_amount) AS DECIMAL(28,4)) AS total_revenue
FROM fact GROUP BY 1, 2
"""


def hourly_demand_profile(fact: DataFrame) -> DataFrame:
    """Trips, mean duration and mean distance for each of the 168 weekday-hours."""
    return fact.groupBy(
        day_of_week(_pickup_date()).alias("day_of_week"), F.hour("pickup_datetime").alias("pickup_hour")
    ).agg(
        _n().alias("trips_count"),
        double_mean("trip_duration_minutes").alias("avg_duration_minutes"),
        double_mean("trip_distance").alias("avg_trip_distance"),
    )


HOURLY_DEMAND_PROFILE_SQL = f"""
WITH {_RELATIONS}
SELECT CAST(dayofweek(pickup_datetime) AS INTEGER) AS day_of_week, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       COUNT(*) AS trips_count,
       CAST(SUM(trip_duration_minutes) AS DOUBLE) / COUNT(trip_duration_minutes) AS avg_duration_minutes,
       CAST(SUM(trip_distance) AS DOUBLE) / COUNT(trip_distance) AS avg_trip_distance
FROM fact GROUP BY 1, 2
"""


def weekend_weekday_summary(fact: DataFrame) -> DataFrame:
    """Weekend against weekday trips: counts, mean amount and distance, tip rate."""
    return fact.groupBy(is_weekend(_pickup_date()).alias("is_weekend")).agg(
        _n().alias("trips_count"),
        double_mean("total_amount").alias("avg_trip_amount"),
        double_mean("trip_distance").alias("avg_trip_distance"),
        tip_rate().alias("tip_rate"),
    )


WEEKEND_WEEKDAY_SUMMARY_SQL = f"""
WITH {_RELATIONS}
SELECT dayofweek(pickup_datetime) IN (0, 6) AS is_weekend, COUNT(*) AS trips_count,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(total_amount) AS avg_trip_amount,
       CAST(SUM(trip_distance) AS DOUBLE) / COUNT(trip_distance) AS avg_trip_distance,
       CAST(SUM(tip_amount) FILTER (WHERE fare_amount > 0) AS DOUBLE)
         / CAST(SUM(fare_amount) FILTER (WHERE fare_amount > 0) AS DOUBLE) AS tip_rate
FROM fact GROUP BY 1
"""


# Duration buckets: label, lower bound inclusive, upper bound exclusive (None: no bound).
DURATION_BUCKETS = [
    ("0-5", 0, 5),
    ("5-10", 5, 10),
    ("10-20", 10, 20),
    ("20-30", 20, 30),
    ("30-60", 30, 60),
    ("60+", 60, None),
]


def trip_duration_histogram(fact: DataFrame) -> DataFrame:
    """Trips and revenue per duration bucket; all six buckets, empty ones with 0."""
    d = F.col("trip_duration_minutes")
    bucket = None
    for label, lo, hi in DURATION_BUCKETS:
        cond = d >= lo if hi is None else (d >= lo) & (d < hi)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    counts = fact.groupBy(bucket.alias("duration_bucket")).agg(
        _n().alias("n"), F.sum("total_amount").alias("rev")
    )
    spark = fact.sparkSession
    labels = spark.createDataFrame(
        [(label, i) for i, (label, _, _) in enumerate(DURATION_BUCKETS)], "duration_bucket string, _order int"
    )
    return (
        labels.join(counts, "duration_bucket", "left")
        .select(
            "duration_bucket",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("trips_count"),
            F.coalesce(F.col("rev"), F.lit(0)).cast(REVENUE).alias("total_revenue"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


TRIP_DURATION_HISTOGRAM_SQL = f"""
WITH {_RELATIONS},
b AS (
    SELECT CASE WHEN trip_duration_minutes >= 0 AND trip_duration_minutes < 5 THEN '0-5'
                WHEN trip_duration_minutes >= 5 AND trip_duration_minutes < 10 THEN '5-10'
                WHEN trip_duration_minutes >= 10 AND trip_duration_minutes < 20 THEN '10-20'
                WHEN trip_duration_minutes >= 20 AND trip_duration_minutes < 30 THEN '20-30'
                WHEN trip_duration_minutes >= 30 AND trip_duration_minutes < 60 THEN '30-60'
                WHEN trip_duration_minutes >= 60 THEN '60+' END AS duration_bucket, total_amount
    FROM fact
),
labels AS (SELECT * FROM (VALUES ('0-5'), ('5-10'), ('10-20'), ('20-30'), ('30-60'), ('60+')) t(duration_bucket))
SELECT l.duration_bucket, COUNT(b.duration_bucket) AS trips_count,
       CAST(COALESCE(SUM(b.total_amount), 0) AS DECIMAL(28,4)) AS total_revenue
FROM labels l LEFT JOIN b ON l.duration_bucket = b.duration_bucket
GROUP BY l.duration_bucket
"""


def avg_speed_by_hour(fact: DataFrame) -> DataFrame:
    """Per pickup hour: trips and mean speed, total miles over total exact hours."""
    micros = elapsed_micros("pickup_datetime", "dropoff_datetime")
    return fact.groupBy(F.hour("pickup_datetime").alias("pickup_hour")).agg(
        _n().alias("trips_count"),
        (F.sum("trip_distance").cast("double") / (F.sum(micros).cast("double") / 3.6e9)).alias("avg_mph"),
    )


AVG_SPEED_BY_HOUR_SQL = f"""
WITH {_RELATIONS}
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trips_count,
       CAST(SUM(trip_distance) AS DOUBLE)
         / (CAST(SUM(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) AS DOUBLE) / 3.6e9) AS avg_mph
FROM fact GROUP BY 1
"""


def fare_per_mile_outliers(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Trips whose fare per mile lies more than `threshold` population deviations from the mean.

    The mean and deviation are one aggregate; the two numbers come back to the driver and
    filter the trips as literals, so no trip is joined or shuffled.
    """
    considered = fact.where(F.col("fare_amount").isNotNull()).withColumn(
        "fare_per_mile", (F.col("fare_amount").cast("double") / F.col("trip_distance").cast("double"))
    )
    value = F.col("fare_per_mile")
    low, high, mean, sd = considered.agg(F.min(value), F.max(value), F.avg(value), F.stddev_pop(value)).first()
    cols = ["source_row_hash", "pickup_datetime", "pickup_location_id", "trip_distance", "fare_amount", "fare_per_mile"]
    if low == high:  # rounding can leave a tiny deviation between equal values
        return considered.select(*cols, F.lit(None).cast("double").alias("z_score")).limit(0)
    z = (F.col("fare_per_mile") - F.lit(mean)) / F.lit(sd)
    return considered.select(*cols, z.alias("z_score")).where(F.abs(F.col("z_score")) > threshold)


FARE_PER_MILE_OUTLIERS_SQL = f"""
WITH {_RELATIONS},
c AS (
    SELECT source_row_hash, pickup_datetime, pickup_location_id, trip_distance, fare_amount,
           CAST(fare_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE) AS fare_per_mile
    FROM fact WHERE fare_amount IS NOT NULL
),
s AS (SELECT AVG(fare_per_mile) AS m, STDDEV_POP(fare_per_mile) AS sd FROM c)
SELECT c.*, (fare_per_mile - s.m) / s.sd AS z_score
FROM c, s WHERE s.sd > 0 AND ABS((fare_per_mile - s.m) / s.sd) > 3
"""

# Output column per payment type label, in label order.
PAYMENT_PIVOT_COLUMNS = {
    "Credit card": "credit_card",
    "Cash": "cash",
    "No charge": "no_charge",
    "Dispute": "dispute",
    "Unknown": "unknown",
    "Voided trip": "voided_trip",
    "Other": "other",
}


def payment_revenue_pivot(fact: DataFrame) -> DataFrame:
    """Daily revenue with one column per payment type label; 0 where a day has none."""
    label = payment_type_name(F.col("payment_type_id"))
    return fact.groupBy(_pickup_date().alias("report_date")).agg(
        *[
            F.coalesce(F.sum(F.when(label == name, F.col("total_amount"))), F.lit(0)).cast(REVENUE).alias(col)
            for name, col in PAYMENT_PIVOT_COLUMNS.items()
        ]
    )


PAYMENT_REVENUE_PIVOT_SQL = f"""
WITH {_RELATIONS},
l AS (SELECT CAST(pickup_datetime AS DATE) AS report_date, {_payment_label_sql("payment_type_id")} AS label, total_amount FROM fact)
SELECT report_date,
{", ".join(f"CAST(COALESCE(SUM(total_amount) FILTER (WHERE label = '{n}'), 0) AS DECIMAL(28,4)) AS {c}" for n, c in PAYMENT_PIVOT_COLUMNS.items())}
FROM l GROUP BY report_date
"""


def out_of_window_trips(staging: DataFrame, window=DEFAULT_WINDOW) -> DataFrame:
    """Staged pickups outside the window, per pickup month, and how many pass every other rule."""
    p = F.col("tpep_pickup_datetime")
    outside = staging.where(p.isNotNull() & ~in_window(p, *window))
    otherwise_valid = ~any_fails(rules_except("dq_date_window", window))
    return outside.groupBy(F.date_format(p, "yyyy-MM").alias("pickup_month")).agg(
        _n().alias("trips"), F.count_if(otherwise_valid).alias("valid_otherwise")
    )


OUT_OF_WINDOW_TRIPS_SQL = f"""
WITH {_RELATIONS}
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime IS NOT NULL AND tpep_pickup_datetime < tpep_dropoff_datetime
                         AND trip_distance > 0 AND total_amount >= 0 AND passenger_count > 0
                         AND vendor_id IS NOT NULL AND payment_type_id IS NOT NULL
                         AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL) AS valid_otherwise
FROM staging
WHERE tpep_pickup_datetime IS NOT NULL
  AND (tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2024-02-01 00:00:00')
GROUP BY 1
"""


FARE_PARTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee",
]


def fare_total_audit(valid: DataFrame) -> DataFrame:
    """Valid trips whose charged total isn't the sum of their fare parts, to the last decimal."""
    parts = sum((F.coalesce(F.col(c), F.lit(0)) for c in FARE_PARTS), F.lit(0)).cast(REVENUE)
    audited = valid.select(
        "vendor_id",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "pickup_location_id",
        "payment_type_id",
        "total_amount",
        parts.alias("parts_total"),
        (F.col("total_amount") - parts).cast(REVENUE).alias("difference"),
    )
    return audited.where(F.col("difference") != 0)


_PARTS_TOTAL_SQL = " + ".join(f"COALESCE({c}, 0)" for c in FARE_PARTS)

FARE_TOTAL_AUDIT_SQL = f"""
WITH {_RELATIONS}
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_location_id, payment_type_id, total_amount,
       CAST({_PARTS_TOTAL_SQL} AS DECIMAL(28,4)) AS parts_total,
       CAST(total_amount - ({_PARTS_TOTAL_SQL}) AS DECIMAL(28,4)) AS difference
FROM staging
WHERE {VALID_TRIPS_CONDITION_SQL} AND total_amount <> {_PARTS_TOTAL_SQL}
"""


# --------------------------------------------------------------------------- daily report


# The report over any relation named fact.
REPORT_OF_FACT_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS report_date, COUNT(*) AS trips_count,
       CAST(SUM(total_amount) AS DECIMAL(28,4)) AS total_revenue,
       {duckdb_exact_avg("total_amount", 4, 8, 22)} AS avg_trip_amount,
       {duckdb_exact_avg("trip_distance", 4, 8, 22)} AS avg_trip_distance,
       {duckdb_exact_avg("trip_duration_minutes", 2, 6, 22)} AS avg_trip_duration_minutes
FROM fact GROUP BY 1 ORDER BY 1
"""
DAILY_REPORT_SQL = f"WITH {_RELATIONS} {REPORT_OF_FACT_SQL}"


def cumulative_daily_revenue(report: DataFrame) -> DataFrame:
    """Each report date's revenue and the running total from the first report date.

    The report holds one row per day, so an unpartitioned running window over it is small.
    """
    w = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.select(
        "report_date", "total_revenue", F.sum("total_revenue").over(w).cast("decimal(38,4)").alias("cumulative_revenue")
    )


CUMULATIVE_DAILY_REVENUE_SQL = f"""
WITH report AS ({DAILY_REPORT_SQL})
SELECT report_date, total_revenue,
       CAST(SUM(total_revenue) OVER (ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS cumulative_revenue
FROM report
"""


def revenue_day_over_day(report: DataFrame) -> DataFrame:
    """Each day's trips and revenue against the report row of the previous calendar day."""
    prev = report.select(
        F.date_add("report_date", 1).alias("report_date"),
        F.col("total_revenue").alias("prev_revenue"),
        F.col("trips_count").alias("prev_trips"),
    )
    j = report.join(prev, "report_date", "left")
    change = (F.col("total_revenue") - F.col("prev_revenue")).cast("decimal(29,4)")
    pct = F.when(F.col("prev_revenue") != 0, change.cast("double") / F.col("prev_revenue").cast("double"))
    return j.select(
        "report_date",
        "total_revenue",
        "prev_revenue",
        change.alias("revenue_change"),
        pct.alias("revenue_change_pct"),
        (F.col("trips_count") - F.col("prev_trips")).cast("long").alias("trips_change"),
    )


REVENUE_DAY_OVER_DAY_SQL = f"""
WITH report AS ({DAILY_REPORT_SQL})
SELECT r.report_date, r.total_revenue, p.total_revenue AS prev_revenue,
       CAST(r.total_revenue - p.total_revenue AS DECIMAL(29,4)) AS revenue_change,
       CASE WHEN p.total_revenue <> 0 THEN CAST(r.total_revenue - p.total_revenue AS DOUBLE) / CAST(p.total_revenue AS DOUBLE) END AS revenue_change_pct,
       r.trips_count - p.trips_count AS trips_change
FROM report r LEFT JOIN report p ON p.report_date = r.report_date - INTERVAL 1 DAY
"""


def rolling_7day_trips(report: DataFrame, days: int = 7) -> DataFrame:
    """Trailing seven-calendar-day sums of trips and revenue; missing days count as zero."""
    day = F.datediff(F.col("report_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.orderBy(day).rangeBetween(-(days - 1), 0)
    return report.select(
        "report_date",
        F.sum("trips_count").over(w).cast("long").alias("trips_7d"),
        F.sum("total_revenue").over(w).cast("decimal(38,4)").alias("revenue_7d"),
        (F.sum("trips_count").over(w) / F.lit(float(days))).cast("double").alias("avg_daily_trips_7d"),
    )


ROLLING_7DAY_TRIPS_SQL = f"""
WITH report AS ({DAILY_REPORT_SQL})
SELECT r.report_date, CAST(SUM(p.trips_count) AS BIGINT) AS trips_7d,
       CAST(SUM(p.total_revenue) AS DECIMAL(38,4)) AS revenue_7d,
       CAST(SUM(p.trips_count) AS DOUBLE) / 7 AS avg_daily_trips_7d
FROM report r JOIN report p ON p.report_date BETWEEN r.report_date - INTERVAL 6 DAY AND r.report_date
GROUP BY r.report_date
"""


# --------------------------------------------------------------------------- estimates


def approx_distinct_zones_daily(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup date, HyperLogLog++ estimates of distinct pickup and dropoff zones."""
    return fact.groupBy(_pickup_date().alias("report_date")).agg(
        F.approx_count_distinct("pickup_location_id", rsd).cast("double").alias("est_pickup_zones"),
        F.approx_count_distinct("dropoff_location_id", rsd).cast("double").alias("est_dropoff_zones"),
    )


def approx_duration_quantiles_daily(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup date, approximate 50th, 90th and 99th percentile durations (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("trip_duration_minutes").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy(_pickup_date().alias("report_date")).agg(q.alias("q")).select(
        "report_date",
        F.col("q")[0].alias("p50_minutes"),
        F.col("q")[1].alias("p90_minutes"),
        F.col("q")[2].alias("p99_minutes"),
    )


def approx_top_pickup_zones(fact: DataFrame, min_share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Pickup zones holding at least `min_share` of trips, found in bounded memory.

    A frequent-items pass keeps at most 1/support counters per partition and returns every
    zone above the support (with some false positives). Those few candidates, at most
    1/support of them, are then counted exactly and the ones over the threshold are kept.
    """
    support = min_share - slack
    candidates = (
        fact.select("pickup_location_id")
        .stat.freqItems(["pickup_location_id"], support)
        .select(F.explode("pickup_location_id_freqItems").alias("pickup_location_id"))
    )
    total = fact.agg(_n().alias("t"))
    counted = fact.join(F.broadcast(candidates), "pickup_location_id", "left_semi").groupBy(
        "pickup_location_id"
    ).agg(_n().alias("n"))
    t = total.first()["t"]
    if not t:
        return counted.select("pickup_location_id", F.lit(None).cast("double").alias("est_share")).limit(0)
    return counted.select("pickup_location_id", (F.col("n") / F.lit(float(t))).alias("est_share")).where(
        F.col("est_share") >= min_share
    )


def sampled_daily_revenue(fact: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Daily trips and revenue estimated from a Bernoulli sample of trips (each kept with p=fraction)."""
    sample = fact.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy(_pickup_date().alias("report_date")).agg(
        (F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("est_trips"),
        (F.sum(F.col("total_amount").cast("double")) / F.lit(fraction)).alias("est_revenue"),
    )


def approx_distinct_trips(fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct source row hashes, with the exact fact row count."""
    return fact.agg(
        F.approx_count_distinct("source_row_hash", rsd).cast("double").alias("est_distinct_hashes"),
        _n().alias("fact_rows"),
    )
