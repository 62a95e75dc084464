"""Trip quality: the results table, the quarantine of rejected rows, and failure breakdowns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.dates import date_key, to_date
from tripstar.operators.quality import any_fails, failures_by, quality_report, with_rule_flags
from tripstar.plans.rules import FAILED_COLUMNS, trip_rules, valid_condition
from tripstar.plans.staging import STAGED_FILES_SQL, STAGING_RAW_SQL
from tripstar.plans.star import reference_relations
from tripstar.schema import DEFAULT_WINDOW


def data_quality_results(staging: DataFrame, checked_at: dt.datetime, window=DEFAULT_WINDOW) -> DataFrame:
    """Seven rows: the staging row count, then PASS or FAIL for each of the six rules.

    One scan of staging computes every count.
    """
    return quality_report(staging, trip_rules(window), checked_at)


def rejected_trips(staging: DataFrame, window=DEFAULT_WINDOW) -> DataFrame:
    """Staged rows failing at least one rule, with a flag per rule and the number failed."""
    rules = trip_rules(window)
    return with_rule_flags(staging, rules, "failed_rules").where(any_fails(rules))


def dq_failures_by_day(staging: DataFrame, window=DEFAULT_WINDOW) -> DataFrame:
    """Rule failures per pickup date (NULL pickups form their own row)."""
    return failures_by(staging, [to_date("tpep_pickup_datetime").alias("pickup_date")], trip_rules(window), FAILED_COLUMNS)


def dq_failures_by_vendor(staging: DataFrame, window=DEFAULT_WINDOW) -> DataFrame:
    """Rule failures per vendor id (NULL vendors form their own row), to see which
    meters send defective rows."""
    return failures_by(staging, ["vendor_id"], trip_rules(window), FAILED_COLUMNS)


def dq_failures_by_source_file(staging: DataFrame, window=DEFAULT_WINDOW) -> DataFrame:
    """Rule failures per staged source file."""
    return failures_by(staging, ["source_file"], trip_rules(window), FAILED_COLUMNS)


_RELATIONS = reference_relations(STAGING_RAW_SQL)

# Reference SQL (DuckDB): the fail condition of each rule, in check order.
RULE_CONDITIONS_SQL = [
    "tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR tpep_pickup_datetime >= tpep_dropoff_datetime",
    "COALESCE(tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2024-02-01 00:00:00'"
    " OR tpep_dropoff_datetime < TIMESTAMP '2024-01-01 00:00:00' OR tpep_dropoff_datetime >= TIMESTAMP '2024-02-01 00:00:00', FALSE)",
    "trip_distance IS NULL OR trip_distance <= 0",
    "total_amount IS NULL OR total_amount < 0",
    "passenger_count IS NULL OR passenger_count <= 0",
    "vendor_id IS NULL OR payment_type_id IS NULL OR pickup_location_id IS NULL OR dropoff_location_id IS NULL",
]


def failures_sql(key: str, key_name: str, staging_relation: str = "staging") -> str:
    counts = ",\n".join(
        f"COUNT(*) FILTER (WHERE {c}) AS {n}" for c, n in zip(RULE_CONDITIONS_SQL, FAILED_COLUMNS)
    )
    none = " OR ".join(f"({c})" for c in RULE_CONDITIONS_SQL)
    return (
        f"SELECT {key} AS {key_name}, COUNT(*) AS checked_rows,\n{counts},\n"
        f"COUNT(*) FILTER (WHERE NOT ({none})) AS valid_rows\nFROM {staging_relation} GROUP BY 1"
    )


DQ_FAILURES_BY_VENDOR_SQL = f"""
WITH {_RELATIONS}
{failures_sql("vendor_id", "vendor_id")}
"""

DQ_FAILURES_BY_DAY_SQL = f"""
WITH {_RELATIONS}
{failures_sql("CAST(tpep_pickup_datetime AS DATE)", "pickup_date")}
"""


DQ_FAILURES_BY_SOURCE_FILE_SQL = f"""
WITH staging AS ({STAGED_FILES_SQL})
{failures_sql("source_file", "source_file")}
"""


def late_trips_by_file(staging: DataFrame, report: DataFrame, window=DEFAULT_WINDOW) -> DataFrame:
    """Valid trips per source file, and those picked up before the newest date in the report.

    A file without valid trips has a row of zeros. With an empty report no trip is late.
    """
    newest = report.agg(F.max("date_id")).first()[0]
    valid = F.coalesce(valid_condition(window), F.lit(False))
    late = valid & F.coalesce(date_key(to_date("tpep_pickup_datetime")) < F.lit(newest), F.lit(False))
    return staging.groupBy("source_file").agg(
        F.count_if(valid).alias("valid_trips"),
        F.count_if(late).alias("late_trips"),
        F.coalesce(F.sum(F.when(late, F.col("total_amount"))), F.lit(0)).cast("decimal(28,4)").alias("late_revenue"),
    )
