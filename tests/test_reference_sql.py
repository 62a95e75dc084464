"""Every query with reference SQL matches DuckDB over the same tables, row for row."""

import pytest

from oracle import assert_same_rows, duckdb_rows
from tripstar import jobs
from tripstar.plans import analytics, fleet, history, increments, quality, redelivery, staging, star
from tripstar.sources.lookup import ZONE_LOOKUP_LOAD_SQL


def _no_load_time(df):
    return df.drop("load_datetime")


def _fact_rows(df):
    return df.drop("trip_id", "load_datetime")


CASES = {
    "raw_trip_count": (jobs.raw_trip_count, staging.RAW_TRIP_COUNT_SQL, None),
    "trip_file_schema_check": (jobs.trip_file_schema_check, staging.TRIP_FILE_SCHEMA_CHECK_SQL, None),
    "zone_lookup_load": (jobs.zone_lookup_load, ZONE_LOOKUP_LOAD_SQL, None),
    "stage_trips": (jobs.stage_trips, staging.STAGING_RAW_SQL, _no_load_time),
    "stage_trips_text": (jobs.stage_trips_text, staging.STAGING_TEXT_SQL, _no_load_time),
    "stage_trip_files": (jobs.stage_trip_files, staging.STAGED_FILES_SQL, _no_load_time),
    "staging_null_profile": (jobs.staging_null_profile, staging.STAGING_NULL_PROFILE_SQL, None),
    "dq_failures_by_day": (jobs.dq_failures_by_day, quality.DQ_FAILURES_BY_DAY_SQL, None),
    "dq_failures_by_source_file": (jobs.dq_failures_by_source_file, quality.DQ_FAILURES_BY_SOURCE_FILE_SQL, None),
    "dq_failures_by_vendor": (jobs.dq_failures_by_vendor, quality.DQ_FAILURES_BY_VENDOR_SQL, None),
    "incremental_load": (jobs.incremental_load, increments.EXTENDED_FACT_SQL, _fact_rows),
    "reload_trip_days": (jobs.reload_trip_days, increments.REPLACED_DAYS_FACT_SQL, _fact_rows),
    "report_changes_by_load": (jobs.report_changes_by_load, increments.REPORT_CHANGES_SQL, None),
    "redelivered_trips": (jobs.redelivered_trips, redelivery.REDELIVERED_TRIPS_SQL, None),
    "trips_under_way_hourly": (jobs.trips_under_way_hourly, fleet.TRIPS_UNDER_WAY_HOURLY_SQL, None),
    "dim_location_history": (jobs.dim_location_history, history.DIM_LOCATION_HISTORY_SQL, None),
    "fare_total_audit": (jobs.fare_total_audit, analytics.FARE_TOTAL_AUDIT_SQL, None),
    "out_of_window_trips": (jobs.out_of_window_trips, analytics.OUT_OF_WINDOW_TRIPS_SQL, None),
    "dim_date": (jobs.dim_date, star.DIM_DATE_SQL, None),
    "dim_vendor": (jobs.dim_vendor, star.DIM_VENDOR_SQL, None),
    "dim_payment_type": (jobs.dim_payment_type, star.DIM_PAYMENT_TYPE_SQL, None),
    "dim_location": (jobs.dim_location, star.DIM_LOCATION_SQL, None),
    "dim_location_without_lookup": (jobs.dim_location_without_lookup, star.DIM_LOCATION_WITHOUT_LOOKUP_SQL, None),
    "dim_location_insert_if_absent": (jobs.dim_location_insert_if_absent, star.DIM_LOCATION_INSERT_IF_ABSENT_SQL, None),
    "fact_trips": (jobs.fact_trips, f"WITH {star.RAW_RELATIONS_SQL} SELECT * FROM fact", _fact_rows),
    "daily_taxi_report": (jobs.daily_taxi_report, analytics.DAILY_REPORT_SQL, None),
    "streaming_daily_report": (jobs.streaming_daily_report, analytics.DAILY_REPORT_SQL, None),
    "vendor_share_by_zone": (jobs.vendor_share_by_zone, analytics.VENDOR_SHARE_BY_ZONE_SQL, None),
    "cross_borough_share": (jobs.cross_borough_share, analytics.CROSS_BOROUGH_SHARE_SQL, None),
    "zone_activity": (jobs.zone_activity, analytics.ZONE_ACTIVITY_SQL, None),
    "passenger_count_distribution": (jobs.passenger_count_distribution, analytics.PASSENGER_COUNT_DISTRIBUTION_SQL, None),
    "surcharge_totals_daily": (jobs.surcharge_totals_daily, analytics.SURCHARGE_TOTALS_DAILY_SQL, None),
    "store_and_forward_share": (jobs.store_and_forward_share, analytics.STORE_AND_FORWARD_SHARE_SQL, None),
    "unknown_location_trips": (jobs.unknown_location_trips, analytics.UNKNOWN_LOCATION_TRIPS_SQL, None),
    "duplicate_trip_groups": (jobs.duplicate_trip_groups, analytics.DUPLICATE_TRIP_GROUPS_SQL, None),
    "revenue_by_payment_type": (jobs.revenue_by_payment_type, analytics.REVENUE_BY_PAYMENT_TYPE_SQL, None),
    "trips_by_vendor_day": (jobs.trips_by_vendor_day, analytics.TRIPS_BY_VENDOR_DAY_SQL, None),
    "zone_pair_flows": (jobs.zone_pair_flows, analytics.ZONE_PAIR_FLOWS_SQL, None),
    "borough_daily_revenue": (jobs.borough_daily_revenue, analytics.BOROUGH_DAILY_REVENUE_SQL, None),
    "hourly_demand_profile": (jobs.hourly_demand_profile, analytics.HOURLY_DEMAND_PROFILE_SQL, None),
    "top_pickup_zones_by_revenue": (jobs.top_pickup_zones_by_revenue, analytics.TOP_PICKUP_ZONES_BY_REVENUE_SQL, None),
    "zone_revenue_rank_in_borough": (jobs.zone_revenue_rank_in_borough, analytics.ZONE_REVENUE_RANK_IN_BOROUGH_SQL, None),
    "weekend_weekday_summary": (jobs.weekend_weekday_summary, analytics.WEEKEND_WEEKDAY_SUMMARY_SQL, None),
    "airport_trips_daily": (jobs.airport_trips_daily, analytics.AIRPORT_TRIPS_DAILY_SQL, None),
    "tip_share_by_payment_type": (jobs.tip_share_by_payment_type, analytics.TIP_SHARE_BY_PAYMENT_TYPE_SQL, None),
    "trip_duration_histogram": (jobs.trip_duration_histogram, analytics.TRIP_DURATION_HISTOGRAM_SQL, None),
    "avg_speed_by_hour": (jobs.avg_speed_by_hour, analytics.AVG_SPEED_BY_HOUR_SQL, None),
    "fare_per_mile_outliers": (jobs.fare_per_mile_outliers, analytics.FARE_PER_MILE_OUTLIERS_SQL, None),
    "payment_revenue_pivot": (jobs.payment_revenue_pivot, analytics.PAYMENT_REVENUE_PIVOT_SQL, None),
    "cumulative_daily_revenue": (jobs.cumulative_daily_revenue, analytics.CUMULATIVE_DAILY_REVENUE_SQL, None),
    "revenue_day_over_day": (jobs.revenue_day_over_day, analytics.REVENUE_DAY_OVER_DAY_SQL, None),
    "rolling_7day_trips": (jobs.rolling_7day_trips, analytics.ROLLING_7DAY_TRIPS_SQL, None),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql, shape = CASES[name]
    df = job(spark, data_dir)
    if shape:
        df = shape(df)
    assert_same_rows(df, duckdb_rows(sql, data_dir), digits=6)
