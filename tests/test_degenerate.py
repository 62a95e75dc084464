"""Degenerate inputs: missing files, empty files, junk values, caps and reruns."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import LOAD_TS
from trip_rows import boundary_rows, write_lookup, write_trips
from tripstar.plans import load, quality, star
from tripstar.plans.staging import stage_files, stage_trip_file
from tripstar.plans.totals import DAILY_TOTALS
from tripstar.plans.warehouse import Warehouse
from tripstar.schema import RAW_TRIP_SCHEMA, TEXT_TRIP_SCHEMA
from tripstar.sources.lookup import read_optional_zone_lookup, read_zone_lookup


def _text_row(**values):
    row = {name: None for name in TEXT_TRIP_SCHEMA.fieldNames()}
    row.update(
        VendorID="1", tpep_pickup_datetime="2024-01-05 10:00:00", tpep_dropoff_datetime="2024-01-05 10:15:00",
        passenger_count="1.0", trip_distance="2.5", PULocationID="1", DOLocationID="2", payment_type="1",
        fare_amount="10.0", total_amount="15.0",
    )
    row.update(values)
    return tuple(row[n] for n in TEXT_TRIP_SCHEMA.fieldNames())


def test_missing_trip_file_fails_before_any_write(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(AnalysisException):
        load.stage_to_warehouse(wh, [str(tmp_path / "absent.parquet")], LOAD_TS)
    assert not os.path.exists(str(tmp_path / "wh"))


def test_missing_lookup_gives_unknown_locations(spark, tmp_path):
    path = write_trips(spark, boundary_rows(), str(tmp_path / "t.parquet"))
    lookup = read_optional_zone_lookup(spark, str(tmp_path / "no_lookup.csv"))
    dim = star.dim_location(stage_trip_file(spark, path, LOAD_TS), lookup).collect()
    assert len(dim) == 6
    assert {(r["borough"], r["zone"], r["service_zone"]) for r in dim} == {("Unknown", "Unknown", "Unknown")}


def test_lookup_csv_tokens_and_repeated_ids(spark, tmp_path):
    csv = tmp_path / "lookup.csv"
    # Made-up lookup rows: a quoted N/A token, an empty value, and id 7 listed twice.
    csv.write_text('"LocationID","Borough","Zone","service_zone"\n'
                   '1,"EWR","Newark Airport","EWR"\n'
                   '264,"Unknown","N/A","N/A"\n'
                   '7,"Queens"," Astoria ","Boro Zone"\n'
                   '7,"Brooklyn","Other","Boro Zone"\n'
                   '9,"","Zone 9","NA"\n')
    lookup = read_zone_lookup(spark, str(csv))
    rows = {(r["location_id"], r["borough"]) : r for r in lookup.collect()}
    assert rows[(264, "Unknown")]["zone"] is None and rows[(264, "Unknown")]["service_zone"] is None
    assert rows[(9, None)]["service_zone"] is None
    assert rows[(7, "Queens")]["zone"] == " Astoria "
    attrs = {r["location_id"]: r for r in star.zone_attributes(lookup).collect()}
    assert attrs[7]["borough"] == "Brooklyn"
    assert attrs[9]["borough"] == "Unknown"


def test_zero_rows(spark, tmp_path):
    path = write_trips(spark, [], str(tmp_path / "empty.parquet"))
    staging = stage_trip_file(spark, path, LOAD_TS)
    rows = quality.data_quality_results(staging, LOAD_TS).orderBy("check_id").collect()
    assert (rows[0]["check_status"], rows[0]["checked_rows"], rows[0]["failed_rows"]) == ("INFO", 0, 0)
    assert all(r["check_status"] == "FAIL" and r["checked_rows"] == 0 and r["failed_rows"] is None for r in rows[1:])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    lookup = read_zone_lookup(spark, write_lookup(spark, str(tmp_path / "lookup.parquet")))
    staged = load.stage_to_warehouse(wh, [path], LOAD_TS)
    load.refresh_warehouse(wh, staged, lookup)
    with pytest.raises(ValueError, match="staging table is empty"):
        load.gate(wh)


def test_text_ids_and_times(spark, tmp_path):
    # Made-up text rows with junk ids and times.
    rows = [
        _text_row(VendorID="2.0", PULocationID="x", DOLocationID="N/A", payment_type=""),
        _text_row(VendorID="unknown", tpep_pickup_datetime="not a time", tpep_dropoff_datetime="2024-02-30 10:00:00"),
        _text_row(tpep_pickup_datetime="2024-01-05T10:00:00.500", PULocationID="-"),
    ]
    path = write_trips(spark, rows, str(tmp_path / "text.parquet"), TEXT_TRIP_SCHEMA)
    got = stage_trip_file(spark, path, LOAD_TS).collect()
    assert got[0]["vendor_id"] == 2 and got[0]["pickup_location_id"] is None
    assert got[0]["dropoff_location_id"] is None and got[0]["payment_type_id"] is None
    assert got[1]["vendor_id"] is None and got[1]["tpep_pickup_datetime"] is None
    assert got[1]["tpep_dropoff_datetime"] is None
    assert str(got[2]["tpep_pickup_datetime"]) == "2024-01-05 10:00:00.500000"
    assert got[0]["congestion_surcharge"] is None and got[0]["source_file"] == "text.parquet"


@pytest.mark.parametrize(
    "bad",
    [{"VendorID": "1.5"}, {"fare_amount": "x"}, {"store_and_fwd_flag": "ELEVENCHARS"}],
)
def test_bad_values_fail_and_keep_previous_staging(spark, tmp_path, bad):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    good = write_trips(spark, [_text_row()], str(tmp_path / "good.parquet"), TEXT_TRIP_SCHEMA)
    load.stage_to_warehouse(wh, [good], LOAD_TS)
    broken = write_trips(spark, [_text_row(), _text_row(**bad)], str(tmp_path / "bad.parquet"), TEXT_TRIP_SCHEMA)
    with pytest.raises(Exception):
        load.stage_to_warehouse(wh, [broken], LOAD_TS)
    assert wh.table("staging").count() == 1
    assert wh.table("staging").first()["source_file"] == "good.parquet"


def test_row_cap_follows_file_order(spark, tmp_path):
    rows = boundary_rows()
    a = write_trips(spark, rows[:5], str(tmp_path / "a.parquet"))
    b = write_trips(spark, rows[5:12], str(tmp_path / "b.parquet"))
    capped = stage_files(spark, [b, a], LOAD_TS, cap=8).collect()
    assert len(capped) == 8
    assert [r["source_file"] for r in capped].count("a.parquet") == 5
    one = stage_trip_file(spark, b, LOAD_TS, cap=3).collect()
    assert [r["tpep_pickup_datetime"] for r in one] == [rows[5 + i][1] for i in range(3)]
    assert stage_trip_file(spark, b, LOAD_TS, cap=100).count() == 7


def test_same_input_twice_gives_same_tables(spark, tmp_path):
    path = write_trips(spark, boundary_rows(), str(tmp_path / "t.parquet"))
    lookup = read_zone_lookup(spark, write_lookup(spark, str(tmp_path / "lookup.parquet")))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    snapshots = []
    for _ in range(2):
        staged = load.stage_to_warehouse(wh, [path])
        load.refresh_warehouse(wh, staged, lookup)
        tables = load.published_tables(wh)
        snapshots.append({
            n: sorted(tuple(r) for r in df.drop(*[c for c in df.columns if c in ("load_datetime", "check_datetime")]).collect())
            for n, df in tables.items()
        })
    assert snapshots[0] == snapshots[1]


def test_failed_refresh_keeps_published_tables(spark, tmp_path):
    path = write_trips(spark, boundary_rows(), str(tmp_path / "t.parquet"))
    lookup = read_zone_lookup(spark, write_lookup(spark, str(tmp_path / "lookup.parquet")))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    staged = load.stage_to_warehouse(wh, [path], LOAD_TS)
    load.refresh_warehouse(wh, staged, lookup)
    before = wh.current_paths()
    # A rebuild that fails part way (here a made-up error raised while reading staging)
    # must publish nothing.
    broken_staging = staged.withColumn("vendor_id", F.raise_error(F.lit("made-up failure")).cast("int"))
    with pytest.raises(Exception):
        load.refresh_warehouse(wh, broken_staging, lookup)
    assert wh.current_paths() == before
    assert wh.table("fact_trips").count() == 8


def test_row_cap_across_files_in_one_folder(spark, tmp_path):
    rows = boundary_rows()
    folder = tmp_path / "landing"
    folder.mkdir()
    # File names sort c < d < e; the cap takes c whole, then the head of d.
    write_trips(spark, rows[10:14], str(folder / "d.parquet"))
    write_trips(spark, rows[0:6], str(folder / "c.parquet"))
    write_trips(spark, rows[14:18], str(folder / "e.parquet"))
    got = stage_trip_file(spark, str(folder), LOAD_TS, cap=8).collect()
    assert len(got) == 8
    assert sorted(r["source_file"] for r in got) == ["c.parquet"] * 6 + ["d.parquet"] * 2
    from_d = [r["tpep_pickup_datetime"] for r in got if r["source_file"] == "d.parquet"]
    assert sorted(from_d, key=str) == sorted([rows[10][1], rows[11][1]], key=str)


def test_refresh_without_lookup_file(spark, tmp_path):
    path = write_trips(spark, boundary_rows(), str(tmp_path / "t.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    staged = load.stage_to_warehouse(wh, [path], LOAD_TS)
    lookup = read_optional_zone_lookup(spark, str(tmp_path / "missing.csv"))
    counts = {r["table_name"]: r["row_count"] for r in load.refresh_warehouse(wh, staged, lookup).collect()}
    assert counts["dim_location"] == 6
    assert {r["borough"] for r in wh.table("dim_location").collect()} == {"Unknown"}


def test_full_load_stops_at_failing_step(spark, tmp_path):
    # Made-up text export with one junk measure, which must fail staging.
    bad = write_trips(spark, [_text_row(), _text_row(total_amount="x")], str(tmp_path / "bad.parquet"), TEXT_TRIP_SCHEMA)
    lookup = read_zone_lookup(spark, write_lookup(spark, str(tmp_path / "lookup.parquet")))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(Exception):
        load.full_load(wh, [bad], lookup)
    assert wh.current_paths() == {}
    good = write_trips(spark, boundary_rows(), str(tmp_path / "good.parquet"))
    gate = load.full_load(wh, [good], lookup).first()
    assert (gate["staging_rows"], gate["fact_rows"], gate["report_dates_out_of_window"]) == (18, 8, 0)
    assert set(wh.current_paths()) == {"staging", DAILY_TOTALS, *load.WAREHOUSE_TABLES}
