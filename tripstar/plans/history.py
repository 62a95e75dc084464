"""Versions of the location dimension: what each zone was called, and from when to when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.plans.star import DIM_LOCATION_SQL

ATTRIBUTES = ["borough", "zone", "service_zone"]
CHANGE_DATE = dt.date(2024, 1, 1)


def location_history(dimension: DataFrame) -> DataFrame:
    """A dimension without history as one open version per id, valid since ever."""
    return dimension.select(
        F.col("location_id").cast("long").alias("location_id"),
        *ATTRIBUTES,
        F.lit(None).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )


def apply_location_state(history: DataFrame, state: DataFrame, change_date: dt.date = CHANGE_DATE) -> DataFrame:
    """The history after the dimension took a new state on a date.

    Where an id's attributes differ in any character, its open version ends on that date and a
    new one starts. Ids that the state lacks keep their open version, and new ids start theirs on the
    date. So every id has one open version, and applying a state twice changes nothing. A
    version that would start and end on one date is replaced; a date before the start of an
    open version that changes fails the job.
    """
    new = state.select(
        F.col("location_id").cast("long").alias("_id"), F.struct(*ATTRIBUTES).alias("_new")
    )
    joined = history.join(new, (F.col("location_id") == F.col("_id")) & F.col("valid_to").isNull(), "full_outer")
    changed = F.col("location_id").isNotNull() & F.col("_id").isNotNull() & ~F.struct(*ATTRIBUTES).eqNullSafe(F.col("_new"))
    day = F.lit(change_date).cast("date")
    late = F.when(changed & (F.col("valid_from") > day), F.raise_error(F.lit(f"a version starts after {change_date}")))
    stored = F.struct(
        "location_id",
        *ATTRIBUTES,
        "valid_from",
        F.when(changed, F.coalesce(late.cast("date"), day)).otherwise(F.col("valid_to")).alias("valid_to"),
    )
    opened = F.struct(
        F.col("_id").alias("location_id"),
        *[F.col(f"_new.{c}").alias(c) for c in ATTRIBUTES],
        day.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    keeps_stored = F.col("location_id").isNotNull() & ~(changed & F.col("valid_from").eqNullSafe(day))
    versions = F.array_compact(
        F.array(F.when(keeps_stored, stored), F.when(F.col("location_id").isNull() | changed, opened))
    )
    return joined.select(F.inline(versions))


DIM_LOCATION_HISTORY_SQL = f"""
WITH prior AS (SELECT * FROM zone_dim_prior),
state AS ({DIM_LOCATION_SQL}),
both_sides AS (
    SELECT p.location_id AS old_id, s.location_id AS new_id, p.borough, p.zone, p.service_zone,
           s.borough AS new_borough, s.zone AS new_zone, s.service_zone AS new_service_zone,
           (p.borough, p.zone, p.service_zone) IS DISTINCT FROM (s.borough, s.zone, s.service_zone) AS differs
    FROM prior p FULL JOIN state s ON p.location_id = s.location_id
)
SELECT CAST(old_id AS BIGINT) AS location_id, borough, zone, service_zone, CAST(NULL AS DATE) AS valid_from,
       CASE WHEN new_id IS NOT NULL AND differs THEN DATE '{CHANGE_DATE}' END AS valid_to
FROM both_sides WHERE old_id IS NOT NULL
UNION ALL
SELECT CAST(new_id AS BIGINT), new_borough, new_zone, new_service_zone, DATE '{CHANGE_DATE}', NULL
FROM both_sides WHERE new_id IS NOT NULL AND (old_id IS NULL OR differs)
"""


def revenue_by_zone_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone under the version that was valid on the pickup date.

    Trips are reduced to one row per zone and date first. Versions of an id don't overlap, so
    each of those rows meets at most one; without any, the zone is Unknown.
    """
    per_day = fact.groupBy("pickup_location_id", F.to_date("pickup_datetime").alias("_day")).agg(
        F.count(F.lit(1)).alias("_trips"), F.sum("total_amount").alias("_revenue")
    )
    valid = (
        (F.col("pickup_location_id") == F.col("location_id"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("_day")))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_day")))
    )
    labelled = per_day.join(history, valid, "left").select(
        "pickup_location_id",
        F.when(F.col("location_id").isNotNull(), F.col("valid_from")).alias("valid_from"),
        *[F.when(F.col("location_id").isNull(), "Unknown").otherwise(F.col(c)).alias(c) for c in ("borough", "zone")],
        F.col("location_id").isNull().alias("_missing"),
        "_trips",
        "_revenue",
    )
    return labelled.groupBy("pickup_location_id", "valid_from", "borough", "zone", "_missing").agg(
        F.sum("_trips").alias("trips_count"), F.sum("_revenue").cast("decimal(28,4)").alias("total_revenue")
    ).drop("_missing")
