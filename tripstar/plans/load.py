"""The load jobs: stage trip files, refresh the warehouse, gate the result, and the whole run.

staging -> quality results, dimensions, fact -> key and foreign-key checks -> publish
-> report view -> post-load gate. Each step reads what the previous one published, so
a failed step leaves earlier published tables in place and a rerun starts cleanly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators.keys import with_numbers_by_cell
from tripstar.operators.quality import ForeignKey, KeySpec, key_checks, orphan_keys, post_load_gate
from tripstar.plans import star
from tripstar.plans.quality import data_quality_results
from tripstar.plans.totals import DAILY_TOTALS, daily_totals
from tripstar.plans.staging import stage_files, stage_trip_file
from tripstar.plans.warehouse import Warehouse
from tripstar.schema import DEFAULT_WINDOW
from tripstar.session import drop_checkpoint, ensure_checkpoint_dir, run_timestamp

WAREHOUSE_TABLES = [
    "data_quality_results",
    "dim_date",
    "dim_vendor",
    "dim_payment_type",
    "dim_location",
    "fact_trips",
]

# Staging columns whose ids make up the vendor, payment type and location dimensions.
DIMENSION_IDS = ["vendor_id", "payment_type_id", "pickup_location_id", "dropoff_location_id"]


class WarehouseCheckError(RuntimeError):
    """A built table broke a key or foreign-key check; nothing was published."""


def write_fact(wh: Warehouse, trips: DataFrame, rows_per_file: int | None = None, after: int = 0) -> str:
    """Number fact rows and store them one folder per pickup date, in the order of their numbers.

    One shuffle puts the rows in the order that both the files and trip_id follow. Each file
    then covers few payment types and locations, so date filters read only their folders and
    filters on the others skip most files. Numbers start behind `after`.
    """
    packed = star.with_packed_hash(trips)
    fact, used = with_numbers_by_cell(packed, "trip_id", star.fact_order(), *star.fact_cells(), rows_per_file, after)
    path = wh.write("fact_trips", star.with_hash_text(fact), partition_by="pickup_date_id", clustered=True)
    for checkpoint in used:
        drop_checkpoint(checkpoint)
    return path


def fact_files(fact: DataFrame) -> DataFrame:
    """Path, rows and bytes of each file of a stored fact, without reading any of its columns.

    `fact` must be a scan of the stored fact.
    """
    return (
        fact.select("pickup_date_id", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"))
        .groupBy("pickup_date_id", "_file")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size"))
    )


def fact_date_layout(fact: DataFrame) -> DataFrame:
    """Rows, files and bytes per pickup-date folder of a stored fact, from file metadata."""
    return fact_files(fact).groupBy("pickup_date_id").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("_size").cast("long").alias("bytes"),
    )


def stage_to_warehouse(
    wh: Warehouse,
    paths: Sequence[str],
    load_ts: dt.datetime | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Stage trip files and publish them as the staging table, replacing the previous one.

    A missing file fails before anything is written; a conversion error fails the write,
    and the previous staging table stays live. Staging is a map-only job: each input
    split is converted and written by its own task, with no shuffle.
    """
    load_ts = load_ts or run_timestamp()
    if len(paths) == 1:
        staged = stage_trip_file(wh.spark, paths[0], load_ts, cap)
    else:
        staged = stage_files(wh.spark, paths, load_ts, cap)
    return wh.replace("staging", staged, in_place=True)


def key_specs(tables: dict[str, DataFrame]) -> list[KeySpec]:
    return [
        KeySpec("dim_date", tables["dim_date"], "date_id",
                ["date_id", "full_date", "year", "quarter", "month", "day", "day_of_week"]),
        KeySpec("dim_vendor", tables["dim_vendor"], "vendor_id", ["vendor_id", "vendor_name"]),
        KeySpec("dim_payment_type", tables["dim_payment_type"], "payment_type_id",
                ["payment_type_id", "payment_type_name"]),
        KeySpec("dim_location", tables["dim_location"], "location_id", ["location_id"]),
        KeySpec("fact_trips", tables["fact_trips"], "trip_id", ["trip_id", "pickup_datetime", "dropoff_datetime"]),
        KeySpec("data_quality_results", tables["data_quality_results"], "check_id",
                ["check_id", "check_name", "check_status"]),
    ]


def foreign_keys(tables: dict[str, DataFrame]) -> list[ForeignKey]:
    return [
        ForeignKey("vendor_id", "dim_vendor", tables["dim_vendor"], "vendor_id"),
        ForeignKey("pickup_date_id", "dim_date", tables["dim_date"], "date_id"),
        ForeignKey("dropoff_date_id", "dim_date", tables["dim_date"], "date_id"),
        ForeignKey("payment_type_id", "dim_payment_type", tables["dim_payment_type"], "payment_type_id"),
        ForeignKey("pickup_location_id", "dim_location", tables["dim_location"], "location_id"),
        ForeignKey("dropoff_location_id", "dim_location", tables["dim_location"], "location_id"),
    ]


def warehouse_key_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return key_checks(spark, key_specs(tables))


def fact_orphan_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return orphan_keys(spark, tables["fact_trips"], foreign_keys(tables))


def published_tables(wh: Warehouse, names: Sequence[str] = WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    paths = wh.current_paths()
    return {n: wh.read_path(paths[n], n) for n in names}


def refresh_warehouse(
    wh: Warehouse,
    staging: DataFrame,
    lookup: DataFrame,
    window: tuple[dt.datetime, dt.datetime] = DEFAULT_WINDOW,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild the six warehouse tables from staging and the lookup, check, then publish.

    The fact is written first; one scan of it gives the totals per date, and those give
    dim_date. The other dimensions share one scan of staging for its distinct ids. Key and
    foreign-key checks run on the written folders; any violation raises and nothing is
    published. Otherwise all tables go live in one publish, and the report follows them.
    """
    run_ts = run_ts or run_timestamp()
    versions = {}
    versions["data_quality_results"] = wh.write("data_quality_results", data_quality_results(staging, run_ts, window))
    versions["fact_trips"] = write_fact(wh, star.fact_rows(star.valid_trips(staging, window), run_ts))
    fact = wh.read_path(versions["fact_trips"], "fact_trips")
    versions[DAILY_TOTALS] = wh.write(DAILY_TOTALS, daily_totals(fact))
    totals = wh.read_path(versions[DAILY_TOTALS], DAILY_TOTALS)
    versions["dim_date"] = wh.write("dim_date", star.dim_date_from_fact(totals))
    ensure_checkpoint_dir(wh.spark)
    ids = staging.select(*DIMENSION_IDS).distinct().checkpoint()
    versions["dim_vendor"] = wh.write("dim_vendor", star.dim_vendor(ids))
    versions["dim_payment_type"] = wh.write("dim_payment_type", star.dim_payment_type(ids))
    versions["dim_location"] = wh.write("dim_location", star.dim_location(ids, lookup))
    drop_checkpoint(ids)

    tables = {n: wh.read_path(versions[n], n) for n in WAREHOUSE_TABLES}
    require_sound_keys(wh.spark, tables)
    wh.publish(versions, load=True)
    return table_counts(tables)


def require_sound_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Raise unless the tables pass every key and foreign-key check."""
    broken = [
        f"{r['table_name']}.{r['check_name']}={r['violations']}"
        for r in warehouse_key_checks(spark, tables).where(F.col("violations") > 0).collect()
    ]
    broken += [
        f"orphan {r['foreign_key']}={r['orphans']}"
        for r in fact_orphan_keys(spark, tables).where(F.col("orphans") > 0).collect()
    ]
    if broken:
        raise WarehouseCheckError("warehouse checks failed, nothing published: " + ", ".join(broken))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, all counted by one job."""
    counts = [
        tables[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"))
        for n in WAREHOUSE_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def report_view(wh: Warehouse) -> DataFrame:
    """The published daily report view, evaluated again on every read.

    Reading changes no names. Only where this catalog has none for the warehouse yet, as in a
    new application without a lasting catalog, are they set up first.
    """
    if not wh.spark.catalog.tableExists(wh.names.report):
        wh.show(wh.current_paths())
    return wh.spark.table(wh.names.report)


def gate(wh: Warehouse, window: tuple[dt.datetime, dt.datetime] = DEFAULT_WINDOW) -> DataFrame:
    """The post-load gate over the published staging, fact, report and quality results."""
    tables = published_tables(wh, ["staging", "fact_trips", "data_quality_results"])
    return post_load_gate(
        wh.spark,
        tables["staging"],
        tables["fact_trips"],
        report_view(wh),
        tables["data_quality_results"],
        "report_date",
        window,
    )


def full_load(
    wh: Warehouse,
    trip_paths: Sequence[str],
    lookup: DataFrame,
    window: tuple[dt.datetime, dt.datetime] = DEFAULT_WINDOW,
    cap: int | None = None,
) -> DataFrame:
    """Stage, refresh, gate; the first failing step raises and later steps do not start.

    Staging that was published stays published when a later step fails, and every step
    can simply be run again.
    """
    run_ts = run_timestamp()
    staging = stage_to_warehouse(wh, trip_paths, run_ts, cap)
    refresh_warehouse(wh, staging, lookup, window, run_ts)
    return gate(wh, window)
