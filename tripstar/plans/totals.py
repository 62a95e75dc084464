"""Stored sums and counts behind the daily report, which each load updates by its own trips.

One row per pair of pickup and dropoff date. Sums and counts add up without rounding, so
a report taken from them equals one computed anew over the whole fact, while a load reads
only the trips that it adds. The rows also tell the highest trip_id so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.dates import date_from_key

DAILY_TOTALS = "fact_daily_totals"

DATES = ["pickup_date_id", "dropoff_date_id"]
# Measures of the report and the decimal places of their averages.
AVERAGED = {"total_amount": 8, "trip_distance": 8, "trip_duration_minutes": 6}
AVERAGE_PRECISION = 22


def _combined(rows: DataFrame, trips: Column, value: str, last: str) -> DataFrame:
    """Rows of trips, or of totals, as totals; `value` names the column of a measure."""
    scale = {c: 2 if c == "trip_duration_minutes" else 4 for c in AVERAGED}
    return rows.groupBy(*DATES).agg(
        trips.cast("long").alias("trips_count"),
        *[F.sum(value.format(c)).cast(f"decimal(28,{scale[c]})").alias(f"{c}_sum") for c in AVERAGED],
        F.max(last).alias("last_trip_id"),
    )


def daily_totals(fact: DataFrame) -> DataFrame:
    """Trips, sums of the report's measures and the highest trip_id per pair of dates, in one scan."""
    return _combined(fact, F.count(F.lit(1)), "{}", "trip_id")


def add_totals(totals: DataFrame, added: DataFrame) -> DataFrame:
    """Two tables of totals as one."""
    return _combined(totals.unionByName(added), F.sum("trips_count"), "{}_sum", "last_trip_id")


def exact_average(total: Column, count: Column, scale: int) -> Column:
    """total / count for values that are not negative, rounded half up once, at `scale` places."""
    unit = F.lit(10**scale).cast("decimal(20,0)")
    doubled = (total * unit * 2).cast("decimal(38,0)") + count
    rounded = F.call_function("div", doubled, (count * 2).cast("decimal(20,0)"))
    return (rounded.cast("decimal(20,0)") / unit).cast(f"decimal({AVERAGE_PRECISION},{scale})")


def report_from_totals(totals: DataFrame) -> DataFrame:
    """The daily report, one row per pickup date with trips, without reading any trip."""
    per_day = totals.groupBy("pickup_date_id").agg(
        F.sum("trips_count").alias("trips_count"), *[F.sum(f"{c}_sum").alias(c) for c in AVERAGED]
    )
    averages = [
        exact_average(F.col(c), F.col("trips_count"), scale).alias("avg_" + (c if c.startswith("trip_") else "trip_amount"))
        for c, scale in AVERAGED.items()
    ]
    return per_day.select(
        date_from_key("pickup_date_id").alias("report_date"),
        "trips_count",
        F.col("total_amount").cast("decimal(28,4)").alias("total_revenue"),
        *averages,
    ).orderBy("report_date")
