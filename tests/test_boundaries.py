"""Boundary trips: one made-up base trip and one edge case per row."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import LOAD_TS
from trip_rows import boundary_rows, write_lookup, write_trips
from tripstar.plans import analytics, load, quality, star
from tripstar.plans.staging import stage_trip_file
from tripstar.plans.warehouse import Warehouse
from tripstar.sources.lookup import read_zone_lookup


@pytest.fixture(scope="module")
def boundary(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("boundary"))
    path = write_trips(spark, boundary_rows(), os.path.join(folder, "trips.parquet"))
    staging = stage_trip_file(spark, path, LOAD_TS)
    return folder, staging


def test_rule_failures(boundary):
    _, staging = boundary
    rows = {r["check_name"]: r for r in quality.data_quality_results(staging, LOAD_TS).collect()}
    assert rows["dq_row_count"]["checked_rows"] == 18
    assert rows["dq_row_count"]["check_status"] == "INFO"
    failed = [rows[n]["failed_rows"] for n in
              ["dq_time_order", "dq_date_window", "dq_distance", "dq_total_amount", "dq_passengers", "dq_required_ids"]]
    assert failed == [3, 3, 3, 2, 2, 1]
    assert all(rows[n]["check_status"] == "FAIL" for n in rows if n != "dq_row_count")


def test_fact_and_dimensions(boundary, spark):
    folder, staging = boundary
    valid = star.valid_trips(staging)
    fact = star.fact_trips(valid, LOAD_TS)
    rows = fact.collect()
    assert len(rows) == 8
    assert sorted(r["trip_id"] for r in rows) == list(range(1, 9))
    assert len({r["source_row_hash"] for r in rows}) == 7
    first = [r for r in rows if r["fare_amount"] is not None and r["pickup_datetime"] == dt.datetime(2024, 1, 5, 10)
             and r["total_amount"] == 15 and r["vendor_id"] == 1 and r["payment_type_id"] == 1 and r["dropoff_location_id"] == 2]
    assert {r["source_row_hash"] for r in first} == {"2948b4ccb6183db71268e2dc601f08b9"}
    no_fare = [r for r in rows if r["fare_amount"] is None]
    assert no_fare[0]["source_row_hash"] == "ea097a790b9ca1220185a97ea3e8aa1e"
    durations = {r["pickup_datetime"]: r["trip_duration_minutes"] for r in rows}
    assert str(durations[dt.datetime(2024, 1, 1)]) == "0.13"
    assert str(durations[dt.datetime(2024, 1, 5, 10)]) == "15.00"
    assert star.dim_date(valid).count() == 4
    assert star.dim_vendor(staging).count() == 3
    assert star.dim_payment_type(staging).count() == 3
    lookup = read_zone_lookup(spark, write_lookup(spark, os.path.join(folder, "lookup.parquet")))
    locations = {r["location_id"]: r for r in star.dim_location(staging, lookup).collect()}
    assert len(locations) == 6
    assert locations[265]["borough"] == "Unknown"
    assert locations[264]["zone"] == "Unknown"
    assert locations[999]["borough"] == "Unknown"
    labels = {r["vendor_id"]: r["vendor_name"] for r in star.dim_vendor(staging).collect()}
    assert labels[6] == "Unknown vendor 6"
    payments = {r["payment_type_id"]: r["payment_type_name"] for r in star.dim_payment_type(staging).collect()}
    assert payments == {0: "Other", 1: "Credit card", 5: "Unknown"}
    days = {r["full_date"]: r for r in star.dim_date(valid).collect()}
    assert days[dt.date(2024, 1, 6)]["day_of_week"] == 6 and days[dt.date(2024, 1, 7)]["day_of_week"] == 0
    assert days[dt.date(2024, 1, 7)]["day_name"] == "Sunday   "
    assert days[dt.date(2024, 1, 5)]["date_id"] == 20240105 and not days[dt.date(2024, 1, 5)]["is_weekend"]


def test_report_and_its_order(boundary):
    _, staging = boundary
    fact = star.fact_rows(star.valid_trips(staging), LOAD_TS)
    report = star.daily_report(fact, star.dim_date_from_fact(fact)).collect()
    assert [r["report_date"] for r in report] == [dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.date(2024, 1, 6)]
    assert [r["trips_count"] for r in report] == [1, 6, 1]
    assert [str(r["total_revenue"]) for r in report] == ["15.0000", "75.0000", "15.0000"]


def test_rejected_flags(boundary):
    _, staging = boundary
    rejected = quality.rejected_trips(staging).collect()
    assert len(rejected) == 10
    assert sorted(r["failed_rules"] for r in rejected) == [1] * 9 + [5]
    worst = [r for r in rejected if r["failed_rules"] == 5][0]
    assert worst["fails_time_order"] and worst["fails_date_window"] and not worst["fails_required_ids"]


def test_only_valid_rows_pass_everything(spark, tmp_path):
    path = write_trips(spark, boundary_rows()[:8], str(tmp_path / "valid.parquet"))
    staging = stage_trip_file(spark, path, LOAD_TS)
    statuses = [r["check_status"] for r in quality.data_quality_results(staging, LOAD_TS).orderBy("check_id").collect()]
    assert statuses == ["INFO"] + ["PASS"] * 6


def test_only_invalid_rows_leave_fact_empty(spark, tmp_path):
    path = write_trips(spark, boundary_rows()[8:], str(tmp_path / "bad.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    lookup = read_zone_lookup(spark, write_lookup(spark, str(tmp_path / "lookup.parquet")))
    staging = load.stage_to_warehouse(wh, [path], LOAD_TS)
    counts = {r["table_name"]: r["row_count"] for r in load.refresh_warehouse(wh, staging, lookup).collect()}
    assert counts["fact_trips"] == 0 and counts["dim_date"] == 0
    assert counts["dim_vendor"] > 0 and counts["dim_location"] > 0
    with pytest.raises(ValueError, match="fact_trips table is empty"):
        load.gate(wh)
