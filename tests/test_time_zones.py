"""Wall-clock results do not depend on the session time zone."""

import pytest

from oracle import assert_same_rows, duckdb_rows
from tripstar import jobs
from tripstar.plans import analytics, star


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "job, sql, drop",
    [
        (jobs.fact_trips, f"WITH {star.RAW_RELATIONS_SQL} SELECT * FROM fact", ["trip_id", "load_datetime"]),
        (jobs.hourly_demand_profile, analytics.HOURLY_DEMAND_PROFILE_SQL, []),
        (jobs.avg_speed_by_hour, analytics.AVG_SPEED_BY_HOUR_SQL, []),
        (jobs.dim_date, star.DIM_DATE_SQL, []),
    ],
)
def test_results_ignore_session_time_zone(new_york, small_dir, job, sql, drop):
    df = job(new_york, small_dir).drop(*drop)
    assert_same_rows(df, duckdb_rows(sql, small_dir), digits=6)
