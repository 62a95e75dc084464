"""Published tables and the report as catalog names that belong to one warehouse."""

import os

from conftest import LOAD_TS
from trip_rows import boundary_rows, write_trips

from tripstar.plans import load
from tripstar.plans.staging import stage_trip_file
from tripstar.plans.warehouse import Warehouse, path_key
from tripstar.sources.lookup import read_optional_zone_lookup


def refreshed(spark, folder, trips):
    """The warehouse of a folder after a load of so many made-up trips."""
    path = os.path.join(folder, f"{trips}.parquet")
    write_trips(spark, boundary_rows([{}] * trips), path)
    wh = Warehouse(spark, os.path.join(folder, "wh"))
    load.refresh_warehouse(wh, stage_trip_file(spark, path, LOAD_TS), read_optional_zone_lookup(spark, None))
    return wh


def test_report_belongs_to_its_warehouse_and_follows_refreshes(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    a = refreshed(spark, str(tmp_path / "a"), 3)
    other = spark.newSession()

    def trips(wh):
        return [r.trips_count for r in other.table(f"{wh.names.report}").collect()]

    assert trips(a) == [3]
    b = refreshed(spark, str(tmp_path / "b"), 5)
    assert trips(a) == [3] and trips(b) == [5]
    refreshed(spark, str(tmp_path / "a"), 4)
    assert trips(a) == [4]
    assert set(other.table(a.names.of("fact_trips")).columns) == {*a.table("fact_trips").columns, "load_id"}
    assert not [t for t in spark.catalog.listTables() if t.isTemporary and t.name in ("staging", "dim_date")]


def test_remote_and_local_folders_have_one_key(spark, tmp_path, monkeypatch):
    remote = path_key(spark, "s3a://trips/2024-01")
    assert path_key(spark, str(tmp_path)) == path_key(spark, f"file://{tmp_path}/")
    monkeypatch.chdir(tmp_path)
    assert path_key(spark, "s3a://trips/2024-01") == remote
