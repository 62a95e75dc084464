"""Upkeep of a stored fact: merging small files, and finding trips that are delivered again."""

import datetime as dt

import pytest
from conftest import LOAD_TS
from pyspark.sql import Row
from pyspark.sql import functions as F
from trip_rows import boundary_rows, write_lookup, write_trips

from tripstar.plans import compaction, increments, load, redelivery, star
from tripstar.plans.warehouse import Warehouse
from tripstar.sources.lookup import read_zone_lookup


def trip(day, **values):
    """A made-up trip of a quarter of an hour on a day of January."""
    start = dt.datetime(2024, 1, day, 10)
    return {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=15), **values}


@pytest.fixture
def loaded(spark, tmp_path):
    """A warehouse of two loads; day 5 is in both, day 6 in the first and day 9 in the second."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    lookup = read_zone_lookup(spark, write_lookup(spark, str(tmp_path / "lookup.parquet")))
    many = [trip(5, PULocationID=1 + i % 200, tip_amount=float(i)) for i in range(300)]
    first = write_trips(spark, boundary_rows([*many, trip(5), trip(5), trip(6)]), str(tmp_path / "a.parquet"))
    second = write_trips(spark, boundary_rows([trip(5), trip(9)]), str(tmp_path / "b.parquet"))
    load.refresh_warehouse(wh, load.stage_to_warehouse(wh, [first], LOAD_TS), lookup, run_ts=LOAD_TS)
    increments.load_further_files(wh, [second], lookup)
    return wh


def stored(wh):
    return sorted(map(tuple, wh.table("fact_trips").collect()))


def by_day(df):
    return {r["pickup_date_id"] % 100: tuple(r)[1:] for r in df.collect()}


def test_only_dates_with_several_small_files_are_merged(loaded):
    before = stored(loaded)
    got = by_day(compaction.compact_fact(loaded))
    assert {day: (r[0], r[3]) for day, r in got.items()} == {5: (303, True), 6: (1, False), 9: (1, False)}
    assert got[5][1] > 1 and got[5][2] == 1
    assert got[6][1:3] == got[9][1:3] == (1, 1)
    assert stored(loaded) == before
    live = loaded.current_paths()["fact_trips"]
    kept = ["pickup_date_id=20240106", "pickup_date_id=20240109"]
    assert len(live) == 3 and sorted(p.rsplit("/", 1)[-1] for p in live)[1:] == kept
    day = loaded.table("fact_trips").where("pickup_date_id = 20240105")
    assert all("20240105" in f for f in day.select(F.col("_metadata.file_path")).distinct().toPandas().iloc[:, 0])
    # Nothing is left to do, and the load before the latest is still there.
    again = by_day(compaction.compact_fact(loaded))
    assert not any(r[3] for r in again.values()) and loaded.current_paths()["fact_trips"] == live
    increments.return_to_previous_load(loaded)
    assert len(stored(loaded)) == 303


def test_larger_dates_are_merged_into_several_files_of_equal_size(loaded):
    fact = loaded.table("fact_trips")
    files = load.fact_files(fact)
    crowded = files.groupBy("pickup_date_id").agg(F.sum("_rows").alias("rows")).where("rows > 1").withColumn("pieces", F.lit(4))
    merged = compaction._merged_rows(fact, crowded.collect(), files)
    sizes = merged.groupBy(F.spark_partition_id()).count().collect()
    assert sorted(r["count"] for r in sizes) == [75, 76, 76, 76]
    assert sorted(map(tuple, merged.collect())) == [r for r in stored(loaded) if r[2] == 20240105]


def test_a_failed_merge_changes_nothing(loaded, monkeypatch):
    before, paths = stored(loaded), loaded.current_paths()

    def broken(fact, crowded, files):
        return fact.withColumn("vendor_id", F.raise_error(F.lit("made-up failure")).cast("int"))

    monkeypatch.setattr(compaction, "_merged_rows", broken)
    with pytest.raises(Exception, match="made-up failure"):
        compaction.compact_fact(loaded)
    assert loaded.current_paths() == paths and stored(loaded) == before


def test_redelivered_trips_are_found_without_moving_stored_hashes(spark, tmp_path, loaded):
    fact = loaded.table("fact_trips")
    redelivery.store_trip_hashes(loaded, fact.where("pickup_date_id < 20240109"))
    cases = [trip(5, tip_amount=1.5), trip(5), trip(6, total_amount=3.0), trip(9)]
    path = write_trips(spark, boundary_rows(cases), str(tmp_path / "c.parquet"))
    delivery = star.valid_trips(load.stage_to_warehouse(loaded, [path]))

    def found():
        rows = redelivery.redelivered_trips(loaded, delivery).collect()
        return sorted((r["source_file"], r["pickup_datetime"].day, r["delivered_rows"], r["published_rows"]) for r in rows)

    # Zone 1 also occurs twice among the 300 trips that differ by zone and tip.
    assert found() == [("c.parquet", 5, 2, 5)]
    redelivery.add_trip_hashes(loaded, fact.where("pickup_date_id = 20240109"))
    assert found() == [("c.parquet", 5, 2, 5), ("c.parquet", 9, 1, 1)]

    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(setting, "-1")
    try:
        plan = redelivery.redelivered_trips(loaded, delivery)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(setting)
    # The stored hashes come last in the plan, and nothing below their sort moves them.
    assert "Bucketed: true" in plan and plan.rindex("Exchange") < plan.rindex("Sort [")


def test_compaction_shuffles_each_trip_once(spark, tmp_path):
    # Made-up trips of one day in two small loads.
    trips = spark.range(400).selectExpr(
        "20240105 AS pickup_date_id", "1 AS payment_type_id", "CAST(id % 9 AS INT) AS pickup_location_id",
        "2 AS dropoff_location_id", "md5(string(id)) AS source_row_hash", "0 AS tip_amount", "0 AS tolls_amount",
    )
    wh = Warehouse(spark, str(tmp_path / "wh"))
    fact = wh.read_path([load.write_fact(wh, trips), load.write_fact(wh, trips, after=400)])
    files = load.fact_files(fact)
    crowded = [Row(pickup_date_id=20240105, rows=800, pieces=1)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the fact were large
    try:
        merged = compaction._merged_rows(fact, crowded, files)
        plan = spark._jvm.PythonSQLUtils.explainString(merged._jdf.queryExecution(), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    outer = plan[: plan.index("BroadcastExchange")]
    assert "BroadcastHashJoin" in outer and outer.count("Exchange") == 1
    assert merged.exceptAll(fact).count() == 0 and merged.count() == 800
