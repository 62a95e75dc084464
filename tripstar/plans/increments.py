"""Loads that change part of a warehouse: further files, redelivered days, month by month.

Each load writes only the trips that it brings, as a new folder of the fact, and publishes it
beside the folders that stay. Stored trips are neither read nor rewritten: the totals per date
tell the highest trip_id and are updated by the new trips alone. Checks run before the one
publish that makes all tables live, so a load that fails at any step changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.setops import insert_if_absent
from tripstar.plans import star
from tripstar.plans.analytics import REPORT_OF_FACT_SQL
from tripstar.plans.load import (
    DIMENSION_IDS,
    WAREHOUSE_TABLES,
    require_sound_keys,
    write_fact,
)
from tripstar.plans.quality import data_quality_results
from tripstar.plans.staging import STAGING_RAW_SQL, STAGING_TEXT_SQL, stage_files
from tripstar.plans.totals import DAILY_TOTALS, add_totals, daily_totals, report_from_totals
from tripstar.plans.warehouse import Warehouse
from tripstar.schema import DEFAULT_WINDOW
from tripstar.session import run_timestamp

Days = tuple[dt.date, dt.date]
Window = tuple[dt.datetime, dt.datetime]


def day_keys(days: Days) -> tuple[int, int]:
    return tuple(int(f"{d:%Y%m%d}") for d in days)


def extend_warehouse(
    wh: Warehouse,
    staging: DataFrame,
    lookup: DataFrame,
    window: Window = DEFAULT_WINDOW,
    run_ts: dt.datetime | None = None,
    days: Days | None = None,
    also: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the valid trips of `staging` to the published warehouse and return the whole fact.

    New trips are numbered on from the highest trip_id. Dimensions gain the keys they lack, and
    existing rows stay. With `days` (first and last pickup date, both included), the new
    trips of those dates replace the stored ones, other new trips are ignored, and dimensions gain only
    keys that the added trips use. Folders in `also` go live in the same publish. An empty
    warehouse is started.
    """
    run_ts = run_ts or run_timestamp()
    live = wh.current_paths()
    trips = star.fact_rows(star.valid_trips(staging, window), run_ts)
    totals = wh.read_path(live[DAILY_TOTALS]) if DAILY_TOTALS in live else None
    kept = live.get("fact_trips", [])
    highest = (totals.agg(F.max("last_trip_id")).first()[0] or 0) if totals else 0
    if days:
        first, last = day_keys(days)
        trips = trips.where(F.col("pickup_date_id").between(first, last))
        kept = wh.without_partitions(kept, "pickup_date_id", lambda value: first <= int(value) <= last)
        totals = totals.where(~F.col("pickup_date_id").between(first, last)) if totals else None

    versions: dict[str, str | Sequence[str]] = dict(also or {})
    part = write_fact(wh, trips, after=highest)
    versions["fact_trips"] = [*kept, part]
    added = wh.read_path(part)
    added_totals = daily_totals(added)
    versions[DAILY_TOTALS] = wh.write(DAILY_TOTALS, add_totals(totals, added_totals) if totals else added_totals)
    versions["data_quality_results"] = wh.write("data_quality_results", data_quality_results(staging, run_ts, window))

    ids = (added if days else staging).select(*DIMENSION_IDS).distinct()
    new_rows = {
        "dim_date": (star.dim_date_from_fact(wh.read_path(versions[DAILY_TOTALS])), "date_id"),
        "dim_vendor": (star.dim_vendor(ids), "vendor_id"),
        "dim_payment_type": (star.dim_payment_type(ids), "payment_type_id"),
        "dim_location": (star.dim_location(ids, lookup), "location_id"),
    }
    for name, (rows, key) in new_rows.items():
        merged = insert_if_absent(wh.read_path(live[name]), rows, key) if name in live else rows
        versions[name] = wh.write(name, merged)

    tables = {n: wh.read_path(versions[n]) for n in WAREHOUSE_TABLES}
    # Stored trips passed these checks when they were loaded, and no key was taken away since.
    require_sound_keys(wh.spark, {**tables, "fact_trips": added})
    wh.publish(versions, load=True)
    return tables["fact_trips"]


def load_further_files(
    wh: Warehouse,
    paths: Sequence[str],
    lookup: DataFrame,
    window: Window = DEFAULT_WINDOW,
    run_ts: dt.datetime | None = None,
    days: Days | None = None,
) -> DataFrame:
    """Stage trip files and add their valid trips, or replace the given pickup dates with them.

    The staging table, too, changes only when everything else does.
    """
    run_ts = run_ts or run_timestamp()
    staged = wh.write("staging", stage_files(wh.spark, paths, run_ts), in_place=True)
    return extend_warehouse(wh, wh.read_path(staged), lookup, window, run_ts, days, {"staging": staged})


def months_between(first: str, last: str) -> list[Window]:
    """The window of each calendar month from `first` to `last`, both yyyy-MM and included."""
    year, month = map(int, first.split("-"))
    stop = tuple(map(int, last.split("-")))
    out = []
    while (year, month) <= stop:
        start = dt.datetime(year, month, 1)
        year, month = year + month // 12, month % 12 + 1
        out.append((start, dt.datetime(year, month, 1)))
    return out


def load_months(
    wh: Warehouse, staging: DataFrame, lookup: DataFrame, months: Sequence[Window], run_ts: dt.datetime | None = None
) -> None:
    """Load each month within its own window, replacing that month's trips and no others.

    Months are loads of their own: after a failure the earlier ones stay, and the run can be repeated.
    """
    for start, end in months:
        extend_warehouse(wh, staging, lookup, (start, end), run_ts, (start.date(), (end - dt.timedelta(days=1)).date()))


def month_summary(report: DataFrame, months: Sequence[Window]) -> DataFrame:
    """Trips, report dates and revenue of each month, months without trips included."""
    names = report.sparkSession.createDataFrame([(f"{start:%Y-%m}",) for start, _ in months], "load_month string")
    per_month = report.groupBy(F.date_format("report_date", "yyyy-MM").alias("load_month")).agg(
        F.sum("trips_count").alias("fact_rows"),
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return names.join(per_month, "load_month", "left").select(
        "load_month",
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce("report_rows", F.lit(0)).cast("long").alias("report_rows"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(28,4)").alias("total_revenue"),
    )


def return_to_previous_load(wh: Warehouse, keep: int = 3) -> DataFrame:
    """Make the load before the latest current again; row counts per table before and after.

    Nothing is computed anew. Data that only loads older than the `keep` newest ones use is
    removed where this warehouse object wrote it. Without an earlier load the call fails and
    changes nothing.
    """
    latest = wh.current_paths()
    earlier = wh.restore_previous()
    wh.remove_old_loads(keep)
    rows = None
    for name in WAREHOUSE_TABLES:
        before = wh.read_path(latest[name]).agg(F.count(F.lit(1)).alias("latest_rows"))
        after = wh.read_path(earlier.paths[name]).agg(F.count(F.lit(1)).alias("restored_rows"))
        row = before.join(after).select(F.lit(name).alias("table_name"), "latest_rows", "restored_rows")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def report_changes(wh: Warehouse) -> DataFrame:
    """Report dates that the latest load added, removed or changed, with trips and revenue before and after.

    Both reports come from the totals that each load stored; no trip is read. Before the first
    load the report was empty.
    """
    loads = {load.load_id: load for load in wh.loads()}
    latest = list(loads.values())[-1]
    now = report_from_totals(wh.read_path(latest.paths[DAILY_TOTALS]))
    earlier = loads.get(latest.previous)
    was = report_from_totals(wh.read_path(earlier.paths[DAILY_TOTALS])) if earlier else now.limit(0)
    rows = [df.select("report_date", F.struct(*df.columns).alias(side)) for df, side in ((was, "was"), (now, "now"))]
    changed = rows[0].join(rows[1], "report_date", "full").where(~F.col("was").eqNullSafe(F.col("now")))
    return changed.select(
        "report_date",
        F.col("was.trips_count").alias("trips_before"),
        F.col("now.trips_count").alias("trips_after"),
        F.col("was.total_revenue").alias("revenue_before"),
        F.col("now.total_revenue").alias("revenue_after"),
    )


_TEXT_FACT_SQL = f"WITH {star.reference_relations(STAGING_TEXT_SQL)} SELECT * FROM fact"
_RAW_FACT_SQL = f"WITH {star.reference_relations(STAGING_RAW_SQL)} SELECT * FROM fact"

# The fact, but for ids and load times, after a load of the text export on top of the raw file,
EXTENDED_FACT_SQL = f"SELECT * FROM ({_RAW_FACT_SQL}) UNION ALL SELECT * FROM ({_TEXT_FACT_SQL})"

# and after the text export replaced a week of the raw file's trips.
REPLACED_WEEK = (dt.date(2024, 1, 8), dt.date(2024, 1, 14))
_IN_WEEK_SQL = "pickup_date_id BETWEEN {} AND {}".format(*day_keys(REPLACED_WEEK))
REPLACED_DAYS_FACT_SQL = f"""
SELECT * FROM ({_RAW_FACT_SQL}) WHERE NOT {_IN_WEEK_SQL}
UNION ALL SELECT * FROM ({_TEXT_FACT_SQL}) WHERE {_IN_WEEK_SQL}
"""

# What that replacement changed in the daily report.
REPORT_CHANGES_SQL = f"""
WITH was AS (WITH fact AS ({_RAW_FACT_SQL}) {REPORT_OF_FACT_SQL}),
now AS (WITH fact AS ({REPLACED_DAYS_FACT_SQL}) {REPORT_OF_FACT_SQL})
SELECT COALESCE(w.report_date, n.report_date) AS report_date, w.trips_count AS trips_before, n.trips_count AS trips_after,
       w.total_revenue AS revenue_before, n.total_revenue AS revenue_after
FROM was w FULL JOIN now n ON w.report_date = n.report_date
WHERE w IS DISTINCT FROM n
"""
