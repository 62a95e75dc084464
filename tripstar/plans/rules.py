"""The six trip quality rules and the valid-trip filter they imply.

A staged trip is valid exactly when it fails none of the rules. The valid filter is kept
as a plain conjunction of column comparisons so that the time bounds and NOT NULL tests
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.functions.dates import ntz_literal
from tripstar.operators.quality import Rule
from tripstar.schema import DEFAULT_WINDOW

LoadWindow = tuple[dt.datetime, dt.datetime]

# Column names of the per-rule failure counts, in rule order.
FAILED_COLUMNS = [
    "failed_time_order",
    "failed_date_window",
    "failed_distance",
    "failed_total_amount",
    "failed_passengers",
    "failed_required_ids",
]


def trip_rules(window: LoadWindow = DEFAULT_WINDOW) -> list[Rule]:
    """The rules in check order; each `fails` is true, never NULL, for a failing row."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    lo, hi = ntz_literal(window[0]), ntz_literal(window[1])
    return [
        Rule(
            "dq_time_order",
            "fails_time_order",
            p.isNull() | d.isNull() | F.coalesce(p >= d, F.lit(False)),
            "Pickup time must be set and before the dropoff time",
        ),
        Rule(
            "dq_date_window",
            "fails_date_window",
            F.coalesce(p < lo, F.lit(False))
            | F.coalesce(p >= hi, F.lit(False))
            | F.coalesce(d < lo, F.lit(False))
            | F.coalesce(d >= hi, F.lit(False)),
            "Pickup and dropoff must lie inside the load window",
        ),
        Rule(
            "dq_distance",
            "fails_distance",
            F.col("trip_distance").isNull() | F.coalesce(F.col("trip_distance") <= 0, F.lit(False)),
            "Trip distance must be above zero",
        ),
        Rule(
            "dq_total_amount",
            "fails_total_amount",
            F.col("total_amount").isNull() | F.coalesce(F.col("total_amount") < 0, F.lit(False)),
            "Total amount must not be negative",
        ),
        Rule(
            "dq_passengers",
            "fails_passengers",
            F.col("passenger_count").isNull() | F.coalesce(F.col("passenger_count") <= 0, F.lit(False)),
            "Passenger count must be above zero",
        ),
        Rule(
            "dq_required_ids",
            "fails_required_ids",
            F.col("vendor_id").isNull()
            | F.col("payment_type_id").isNull()
            | F.col("pickup_location_id").isNull()
            | F.col("dropoff_location_id").isNull(),
            "Vendor, payment type and both locations must be set",
        ),
    ]


def valid_condition(window: LoadWindow = DEFAULT_WINDOW) -> Column:
    """True exactly for rows failing no rule, as one conjunction of simple predicates."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    lo, hi = ntz_literal(window[0]), ntz_literal(window[1])
    return (
        p.isNotNull()
        & d.isNotNull()
        & (p < d)
        & (p >= lo)
        & (p < hi)
        & (d >= lo)
        & (d < hi)
        & (F.col("trip_distance") > 0)
        & (F.col("total_amount") >= 0)
        & (F.col("passenger_count") > 0)
        & F.col("vendor_id").isNotNull()
        & F.col("payment_type_id").isNotNull()
        & F.col("pickup_location_id").isNotNull()
        & F.col("dropoff_location_id").isNotNull()
    )


def rules_except(name: str, window: LoadWindow = DEFAULT_WINDOW) -> list[Rule]:
    return [r for r in trip_rules(window) if r.name != name]
