"""Surrogate keys, one-pass quality scoring and physical plan properties."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from conftest import LOAD_TS
from pyspark.sql import functions as F

from tripstar.operators.keys import in_total_order, with_content_numbers, with_numbers_by_cell, with_row_numbers
from tripstar.operators.quality import ForeignKey, orphan_keys
from tripstar.plans import analytics, load, quality, star
from tripstar.plans.dataset import TripTables
from tripstar.plans.warehouse import Warehouse


def _plan(df) -> str:
    """The formatted physical plan, as df.explain("formatted") prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_row_numbers_are_dense_and_stable(spark):
    df = spark.range(0, 10_000, numPartitions=7).selectExpr("id * 3 AS v")
    first = {r["v"]: r["n"] for r in with_row_numbers(df, "n").collect()}
    second = {r["v"]: r["n"] for r in with_row_numbers(df, "n").collect()}
    assert sorted(first.values()) == list(range(1, 10_001))
    assert first == second


def test_fact_trip_ids_on_real_file(spark, small_dir):
    t = TripTables(spark, small_dir, load_ts=LOAD_TS)
    ids = [r["trip_id"] for r in t.fact_trips().select("trip_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_content_numbers_ignore_layout(spark):
    # Made-up rows with many exact copies, laid out in two different ways.
    base = spark.range(0, 3000).selectExpr("id % 97 AS a", "CAST(id % 5 AS STRING) AS b")
    first = with_content_numbers(base.repartition(3), "n")
    second = with_content_numbers(base.orderBy(F.desc("a")).repartition(11), "n")
    rows_1 = sorted(tuple(r) for r in first.collect())
    rows_2 = sorted(tuple(r) for r in second.collect())
    assert rows_1 == rows_2
    assert sorted(r[0] for r in rows_1) == list(range(1, 3001))


def test_ordered_ranges_split_large_copy_groups(spark):
    # Made-up input: one row copied 5000 times next to a few singletons.
    df = spark.range(5004).selectExpr("IF(id < 5000, 1, id) AS a", "IF(id < 5000, 'hot', 'cold') AS b")
    ordered = in_total_order(df, [F.col("a"), F.col("b")], rows=250)
    sizes = [r["count"] for r in ordered.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5004 and max(sizes) < 1000
    got = with_row_numbers(ordered, "n").collect()
    assert sorted(r["n"] for r in got) == list(range(1, 5005))
    assert {r["n"] for r in got if r["b"] == "hot"} == set(range(1, 5001))


def test_stored_fact_files_cover_few_zones_and_payment_types(spark, tmp_path):
    # Made-up trips of one day, spread evenly over four payment types and all zones.
    trips = spark.range(16_000).selectExpr(
        "20240105 AS pickup_date_id",
        "CAST(pmod(hash(id, 1), 4) + 1 AS INT) AS payment_type_id",
        "CAST(pmod(hash(id, 2), 256) AS INT) AS pickup_location_id",
        "CAST(pmod(hash(id, 3), 256) AS INT) AS dropoff_location_id",
        "md5(string(id)) AS source_row_hash", "0 AS tip_amount", "0 AS tolls_amount",
    )
    checkpoints = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = {p.name for p in checkpoints.glob("rdd-*")}
    wh = Warehouse(spark, str(tmp_path / "wh"))
    fact = wh.read_path(load.write_fact(wh, trips, rows_per_file=80))
    assert {p.name for p in checkpoints.glob("rdd-*")} <= before
    assert fact.agg(F.min("trip_id"), F.max("trip_id"), F.count_distinct("trip_id")).first()[:] == (1, 16_000, 16_000)
    for column, value in [("payment_type_id", 3), ("pickup_location_id", 100), ("dropoff_location_id", 100)]:
        files = fact.groupBy(F.col("_metadata.file_path")).agg(
            F.min(column).alias("low"), F.max(column).alias("high"), F.count("*").alias("rows")
        )
        read = files.where((F.col("low") <= value) & (F.col("high") >= value)).agg(F.sum("rows")).first()[0]
        assert 0 < read < 16_000 * 0.45, column


def test_fact_is_numbered_with_one_shuffle_of_its_rows(spark, small_dir):
    trips = TripTables(spark, small_dir, load_ts=LOAD_TS).fact()
    fact, used = with_numbers_by_cell(trips, "trip_id", star.fact_order(), *star.fact_cells())
    plan = _plan(fact)
    # Rows come straight from the files, not from a stored copy; the only other input is the small plan.
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1 and len(used) == 1
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    expected = star.fact_trips(TripTables(spark, small_dir, load_ts=LOAD_TS).valid(), LOAD_TS)
    assert fact.exceptAll(expected).count() == 0 and fact.count() == expected.count()


def test_numbers_by_cell_spread_many_copies(spark, tmp_path):
    # Made-up trips: one trip copied 3000 times, one payment type missing, the rest in small cells.
    trips = spark.range(9_000).selectExpr(
        "IF(id < 3000, -1, id) AS k"
    ).selectExpr(
        "CAST(20240105 + pmod(k, 3) AS INT) AS pickup_date_id",
        "CAST(IF(k % 4 = 0, NULL, pmod(k, 4)) AS INT) AS payment_type_id",
        "CAST(pmod(hash(k, 2), 256) AS INT) AS pickup_location_id",
        "CAST(pmod(hash(k, 3), 256) AS INT) AS dropoff_location_id",
        "md5(string(k)) AS source_row_hash", "0 AS tip_amount", "0 AS tolls_amount",
    )
    fact, used = with_numbers_by_cell(trips, "trip_id", star.fact_order(), *star.fact_cells(), rows=500, after=7)
    expected = with_content_numbers(trips, "trip_id", list(star.fact_order().values())).withColumn("trip_id", F.col("trip_id") + 7)
    assert sorted(map(str, fact.collect())) == sorted(map(str, expected.collect()))
    assert len(used) == 2
    assert max(r["count"] for r in fact.groupBy(F.spark_partition_id()).count().collect()) < 1500
    stored = Warehouse(spark, str(tmp_path / "wh"))
    assert stored.read_path(load.write_fact(stored, trips, 500, 7)).exceptAll(expected.select("trip_id", *trips.columns)).count() == 0


def test_quality_report_scans_staging_once(spark, small_dir):
    t = TripTables(spark, small_dir, load_ts=LOAD_TS)
    plan = _plan(quality.data_quality_results(t.staging(), LOAD_TS))
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1


def test_no_python_in_query_plans(spark, small_dir):
    t = TripTables(spark, small_dir, load_ts=LOAD_TS)
    frames = [
        t.report(),
        analytics.zone_pair_flows(t.fact(), t.zones()),
        analytics.borough_daily_revenue(t.fact(), t.zones()),
        quality.rejected_trips(t.staging()),
        star.dim_location(t.staging(), t.lookup()),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    t = TripTables(spark, small_dir, load_ts=LOAD_TS)
    plan = _plan(t.valid())
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_lookup_joins_are_broadcast(spark, small_dir):
    t = TripTables(spark, small_dir, load_ts=LOAD_TS)
    plan = _plan(analytics.zone_pair_flows(t.fact(), t.zones()))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stored_fact_prunes_by_pickup_date(spark, small_dir, tmp_path):

    wh = Warehouse(spark, str(tmp_path / "wh"))
    path = load.write_fact(wh, TripTables(spark, small_dir, load_ts=LOAD_TS).fact())
    fact = wh.read_path(path)
    one_day = fact.where(F.col("pickup_date_id") == 20240105)
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(pickup_date_id" in plan and "(pickup_date_id" in plan
    assert {r["pickup_date_id"] for r in one_day.select("pickup_date_id").distinct().collect()} == {20240105}
    narrow = fact.where(F.col("payment_type_id") == 3).select("trip_id")
    assert "PushedFilters: [IsNotNull(payment_type_id), EqualTo(payment_type_id,3)]" in _plan(narrow)


def test_fact_date_layout_adds_up(spark, small_dir):
    from tripstar import jobs

    layout = jobs.fact_date_layout(spark, small_dir).collect()
    fact = TripTables(spark, small_dir).fact()
    per_day = {r["pickup_date_id"]: r["count"] for r in fact.groupBy("pickup_date_id").count().collect()}
    assert {r["pickup_date_id"]: r["rows"] for r in layout} == per_day
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in layout)


def test_report_view_aggregates_before_a_broadcast_join(spark, small_dir, tmp_path):
    from tripstar.sources.lookup import read_zone_lookup

    t = TripTables(spark, small_dir, load_ts=LOAD_TS)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    staged = load.stage_to_warehouse(wh, [t.raw_path], LOAD_TS)
    load.refresh_warehouse(wh, staged, read_zone_lookup(spark, t.lookup_path))
    plan = _plan(load.report_view(wh))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # The fact is aggregated by its date key, and that aggregate meets dim_date.
    assert re.search(r"Keys \[1\]: \[pickup_date_id#\d+\]\nFunctions \[5\]: \[partial_count", plan)
    assert re.search(r"Left keys \[1\]: \[pickup_date_id#\d+\]", plan)


def test_orphan_search_counts_columns_without_copying_rows(spark):
    # Made-up fact: one row in ten points at no vendor, some at none at all.
    fact = spark.range(100).selectExpr("CAST(IF(id % 7 = 0, NULL, id % 10) AS int) AS vendor_id", "CAST(id % 3 AS int) AS zone_id")
    vendors, zones = spark.range(9).toDF("vendor_id"), spark.range(3).toDF("zone_id")
    keys = [ForeignKey("vendor_id", "vendors", vendors, "vendor_id"), ForeignKey("zone_id", "zones", zones, "zone_id")]
    orphans = orphan_keys(spark, fact, keys)
    expected = sum(i % 7 != 0 and i % 10 == 9 for i in range(100))
    assert [tuple(r) for r in orphans.collect()] == [("vendor_id", "vendors", expected), ("zone_id", "zones", 0)]
    assert "Generate" not in _plan(orphans)


def test_warehouse_tables_are_stored_compactly(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = spark.range(1000).selectExpr("id", "id % 3 AS part")
    for options in ({}, {"in_place": True}, {"partition_by": "part"}):
        path = wh.write("rows", rows, **options)
        files = list(Path(urlparse(path).path).rglob("*.parquet"))
        assert files
        assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
