"""Loads that change part of a warehouse: what they add, what they leave alone, and the way back."""

import datetime as dt

import pytest
from conftest import LOAD_TS
from pyspark.sql import functions as F
from trip_rows import boundary_rows, write_lookup, write_trips

from tripstar.plans import increments, load, star
from tripstar.plans.totals import DAILY_TOTALS, report_from_totals
from tripstar.plans.warehouse import NoEarlierLoad, Warehouse
from tripstar.sources.lookup import read_zone_lookup

LATER_TS = dt.datetime(2024, 3, 2, 12)


def trip(day, **values):
    """A made-up trip of a quarter of an hour on a day of January."""
    start = dt.datetime(2024, 1, day, 10)
    return {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=15), **values}


def stored(wh):
    return {r["trip_id"]: tuple(r) for r in wh.table("fact_trips").collect()}


def per_day(wh):
    counts = wh.table("fact_trips").groupBy("pickup_date_id").count().collect()
    return {r["pickup_date_id"] % 100: r["count"] for r in counts}


def assert_report_holds(wh):
    """The report kept by totals equals the one computed anew over the fact, to the last digit."""
    fresh = star.daily_report(wh.table("fact_trips"), wh.table("dim_date"))
    kept = report_from_totals(wh.table(DAILY_TOTALS))
    assert kept.columns == fresh.columns
    assert [tuple(r) for r in kept.collect()] == [tuple(r) for r in fresh.collect()]
    assert [tuple(r) for r in load.report_view(wh).collect()] == [tuple(r) for r in fresh.collect()]


@pytest.fixture(scope="module")
def lookup(spark, tmp_path_factory):
    return read_zone_lookup(spark, write_lookup(spark, str(tmp_path_factory.mktemp("zones") / "lookup.parquet")))


def test_loads_on_top_of_a_warehouse(spark, tmp_path, lookup):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = write_trips(spark, boundary_rows([trip(5), trip(5), trip(6, total_amount=7.77), trip(8)]), str(tmp_path / "a.parquet"))
    load.refresh_warehouse(wh, load.stage_to_warehouse(wh, [first], LOAD_TS), lookup, run_ts=LOAD_TS)
    before, dims = stored(wh), wh.table("dim_location").count()
    with pytest.raises(NoEarlierLoad):
        increments.return_to_previous_load(wh)

    # A further file repeats a stored trip and brings a new date, vendor and zone.
    cases = [trip(5), trip(9, VendorID=6, PULocationID=77), trip(9, passenger_count=0.0, DOLocationID=88)]
    second = write_trips(spark, boundary_rows(cases), str(tmp_path / "b.parquet"))
    increments.load_further_files(wh, [second], lookup, run_ts=LATER_TS)
    after = stored(wh)
    assert {i: after[i] for i in before} == before and sorted(after) == [1, 2, 3, 4, 5, 6]
    assert {after[i][-1] for i in (5, 6)} == {LATER_TS}
    # Zone 88 occurs only in a trip that isn't valid, and is known all the same.
    assert wh.table("dim_location").count() == dims + 2
    assert {r["vendor_id"] for r in wh.table("dim_vendor").collect()} == {1, 6}
    assert_report_holds(wh)

    # A load that breaks half way, after its trips were written, changes no table at all.
    paths = wh.current_paths()
    broken = lookup.withColumn("borough", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        increments.load_further_files(wh, [second], broken)
    assert wh.current_paths() == paths and stored(wh) == after

    # Days 5 to 8 are delivered again, with trips of one of them and of another day.
    again = write_trips(spark, boundary_rows([trip(8), trip(8), trip(20)]), str(tmp_path / "c.parquet"))
    for _ in range(2):
        increments.load_further_files(wh, [again], lookup, days=(dt.date(2024, 1, 5), dt.date(2024, 1, 8)))
        assert per_day(wh) == {8: 2, 9: 1}
        assert stored(wh)[6] == after[6] and len(stored(wh)) == 3
        assert_report_holds(wh)
    assert wh.current_paths()["fact_trips"][0].endswith("pickup_date_id=20240109")

    # Back to the load before, then to the one before that; only two loads' data is kept.
    increments.return_to_previous_load(wh)
    assert per_day(wh) == {8: 2, 9: 1}
    rows = {r["table_name"]: r for r in increments.return_to_previous_load(wh, keep=2).collect()}
    assert (rows["fact_trips"]["latest_rows"], rows["fact_trips"]["restored_rows"]) == (3, 6)
    assert stored(wh) == after
    assert_report_holds(wh)
    # The first load's quality results were used by it alone, while its trips are live.
    assert len(list((tmp_path / "wh" / "data_quality_results").iterdir())) == 3
    with pytest.raises(NoEarlierLoad):
        increments.return_to_previous_load(wh)
    assert stored(wh) == after


def test_months_are_loaded_and_reloaded_apart(spark, tmp_path, lookup):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    over_midnight = {"tpep_pickup_datetime": dt.datetime(2024, 1, 31, 23, 50), "tpep_dropoff_datetime": dt.datetime(2024, 2, 1, 0, 5)}
    march = {"tpep_pickup_datetime": dt.datetime(2024, 3, 3, 8), "tpep_dropoff_datetime": dt.datetime(2024, 3, 3, 9)}
    path = write_trips(spark, boundary_rows([trip(5), trip(6), over_midnight, march]), str(tmp_path / "t.parquet"))
    staging = load.stage_to_warehouse(wh, [path], LOAD_TS)
    months = increments.months_between("2024-01", "2024-03")
    increments.load_months(wh, staging, lookup, months)
    got = [tuple(r) for r in increments.month_summary(load.report_view(wh), months).orderBy("load_month").collect()]
    assert [r[:3] for r in got] == [("2024-01", 2, 2), ("2024-02", 0, 0), ("2024-03", 1, 1)]
    assert [float(r[3]) for r in got] == [30.0, 0.0, 15.0]
    march_trip = [r for r in stored(wh).values() if r[2] == 20240303]
    increments.load_months(wh, staging, lookup, months[:1])
    assert march_trip == [r for r in stored(wh).values() if r[2] == 20240303]
    assert len(stored(wh)) == 3


def test_rows_are_appended_by_column_name(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.replace("notes", spark.createDataFrame([(1, "a")], "id int, note string"))
    got = wh.insert("notes", spark.createDataFrame([(2,), (3,)], "id long"))
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "a"), (2, None), (3, None)]
    assert got.schema == wh.table("notes").schema
    with pytest.raises(ValueError, match="no column other"):
        wh.insert("notes", spark.createDataFrame([(4,)], "other int"))
    assert spark.newSession().table(wh.names.of("notes")).count() == 3


def test_planted_faults_are_counted_and_stop_a_load(spark, tmp_path, lookup):
    # Made-up trips; one then gets another's id, one loses its time and one points at no vendor.
    path = write_trips(spark, boundary_rows([trip(5), trip(6), trip(7)]), str(tmp_path / "t.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load.refresh_warehouse(wh, load.stage_to_warehouse(wh, [path], LOAD_TS), lookup)
    tables = load.published_tables(wh)
    fact = tables["fact_trips"]
    faulty = (
        fact.withColumn("dropoff_datetime", F.when(F.col("trip_id") != 1, F.col("dropoff_datetime")))
        .withColumn("vendor_id", F.when(F.col("trip_id") == 3, 99).otherwise(F.col("vendor_id")))
        .withColumn("trip_id", F.when(F.col("trip_id") == 2, 1).otherwise(F.col("trip_id")))
    )
    checked = {**tables, "fact_trips": faulty}
    violations = load.warehouse_key_checks(spark, checked).where("violations > 0").collect()
    assert {(r["check_name"], r["violations"]) for r in violations} == {("duplicate_key", 1), ("not_null:dropoff_datetime", 1)}
    orphans = load.fact_orphan_keys(spark, checked).where("orphans > 0").collect()
    assert [(r["foreign_key"], r["orphans"]) for r in orphans] == [("vendor_id", 1)]
    with pytest.raises(load.WarehouseCheckError, match="duplicate_key=1.*orphan vendor_id=1"):
        load.require_sound_keys(spark, checked)


def test_gate_names_the_first_broken_condition(spark):
    from tripstar.operators.quality import GateError, post_load_gate

    some, none = spark.range(2), spark.range(0)
    inside = spark.sql("SELECT DATE '2024-01-31' AS report_date")
    outside = spark.sql("SELECT DATE '2024-02-01' AS report_date")
    window = (dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))
    # Each case breaks one condition and every later one.
    cases = [
        ((none, none, inside.limit(0), none), "staging table is empty"),
        ((some, none, inside.limit(0), none), "fact_trips table is empty"),
        ((some, some, inside.limit(0), none), "daily report is empty"),
        ((some, some, outside, none), "data quality results are empty"),
        ((some, some, outside, some), "dates outside the load window"),
    ]
    for (staging, fact, report, quality), message in cases:
        with pytest.raises(GateError, match=message):
            post_load_gate(spark, staging, fact, report, quality, "report_date", window)
    assert tuple(post_load_gate(spark, some, some, inside, some, "report_date", window).first()) == (2, 2, 1, 2, 0)
