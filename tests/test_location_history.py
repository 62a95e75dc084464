"""Dated versions of the location dimension, on made-up zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripstar.plans.history import apply_location_state, location_history, revenue_by_zone_version

DIMENSION = "location_id int, borough string, zone string, service_zone string"
MAY, JUNE = dt.date(2024, 5, 1), dt.date(2024, 6, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_versions_open_and_close(spark):
    old = spark.createDataFrame([(1, "A", "One", "X"), (2, "A", "Two", "X"), (3, "A", "Three", "X")], DIMENSION)
    new = spark.createDataFrame([(1, "A", "One", "X"), (2, "A", "Two ", "X"), (4, "B", "Four", "Y")], DIMENSION)
    once = apply_location_state(location_history(old), new, MAY)
    want = [
        (1, "A", "One", "X", None, None),
        (2, "A", "Two", "X", None, MAY),
        (2, "A", "Two ", "X", MAY, None),
        (3, "A", "Three", "X", None, None),
        (4, "B", "Four", "Y", MAY, None),
    ]
    assert rows(once) == sorted(want, key=str)
    assert rows(apply_location_state(once, new, JUNE)) == rows(once)
    assert rows(apply_location_state(once, old.limit(0), JUNE)) == rows(once)
    # A second change on one date replaces the version that began on it.
    renamed = new.withColumn("zone", F.upper("zone"))
    same_day = rows(apply_location_state(once, renamed, MAY))
    assert {r[2] for r in same_day if r[0] == 2} == {"Two", "TWO "} and len(same_day) == 6
    with pytest.raises(Exception, match="a version starts after"):
        apply_location_state(once, renamed, dt.date(2024, 4, 1)).collect()

    trips = spark.sql(
        """SELECT * FROM VALUES
        (2, TIMESTAMP_NTZ '2024-04-30 23:59:59', 1.5BD), (2, TIMESTAMP_NTZ '2024-05-01 00:00:00', 2BD),
        (2, TIMESTAMP_NTZ '2024-05-09 00:00:00', 2BD), (4, TIMESTAMP_NTZ '2024-04-01 00:00:00', 4BD),
        (9, TIMESTAMP_NTZ '2024-04-01 00:00:00', 5BD) AS t(pickup_location_id, pickup_datetime, total_amount)"""
    )
    got = {(r[0], r[1], r[3]): (r[4], float(r[5])) for r in revenue_by_zone_version(trips, once).collect()}
    assert got == {
        (2, None, "Two"): (1, 1.5),
        (2, MAY, "Two "): (2, 4.0),
        (4, None, "Unknown"): (1, 4.0),
        (9, None, "Unknown"): (1, 5.0),
    }
