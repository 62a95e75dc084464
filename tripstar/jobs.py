"""Ready-to-run jobs over one folder of trip data, one function per job.

Each function takes a SparkSession and the folder holding the trip files
(taxi_trips_raw.parquet, taxi_trips_text.parquet, zone_lookup.parquet,
zone_dim_prior.parquet) and returns a DataFrame. Jobs that publish tables write them
under the session's shared folder (spark.checkpoint.dir) and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripstar import __version__
from tripstar.plans import analytics, fleet, history, increments, insights, load, quality, redelivery, star
from tripstar.plans import staging as staging_plans
from tripstar.plans.compaction import compact_fact
from tripstar.plans.dataset import TripTables
from tripstar.plans.totals import DAILY_TOTALS, report_from_totals
from tripstar.plans.warehouse import Warehouse
from tripstar.schema import DEFAULT_ROW_CAP
from tripstar.streaming import trips as stream

# A lookup file name that a data folder does not hold, for the load without a lookup.
MISSING_LOOKUP = "taxi_zone_lookup.csv"
# Names of arriving trip files of each kind, for the streaming jobs.
RAW_TRIPS_GLOB = "taxi_trips_raw*.parquet"
TEXT_TRIPS_GLOB = "taxi_trips_text*.parquet"


def _tables(spark: SparkSession, data_dir: str) -> TripTables:
    return TripTables(spark, data_dir)


# ----------------------------------------------------------------- staging and quality


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips passing every quality rule."""
    return _tables(spark, data_dir).valid()


def raw_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each raw trip file; a missing file fails."""
    t = _tables(spark, data_dir)
    return staging_plans.row_counts(spark, [t.raw_path, t.text_path])


def trip_file_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip file's columns against the staging schema."""
    t = _tables(spark, data_dir)
    return staging_plans.schema_check(spark, [t.raw_path, t.text_path])


def staging_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per staged file and conformed column."""
    return staging_plans.null_profile(_tables(spark, data_dir).staging_files())


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with missing-value tokens as NULL and four renamed columns."""
    return _tables(spark, data_dir).lookup()


def dq_failures_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rule failures of staging per pickup date."""
    return quality.dq_failures_by_day(_tables(spark, data_dir).staging())


def dq_failures_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rule failures of staging per vendor."""
    return quality.dq_failures_by_vendor(_tables(spark, data_dir).staging())


def late_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per source file that arrive after later dates were already published."""
    t = _tables(spark, data_dir)
    return quality.late_trips_by_file(t.staging_files(), t.prior_report, t.window)


def dq_failures_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rule failures per staged source file, over both trip files."""
    return quality.dq_failures_by_source_file(_tables(spark, data_dir).staging_files())


def out_of_window_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged pickups outside the load window, per month."""
    t = _tables(spark, data_dir)
    return analytics.out_of_window_trips(t.staging(), t.window)


def store_and_forward_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-before-sending trips per vendor."""
    return analytics.store_and_forward_share(_tables(spark, data_dir).staging())


def unknown_location_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips at locations the lookup lacks or marks unknown."""
    t = _tables(spark, data_dir)
    return analytics.unknown_location_trips(t.staging(), t.zones())


# ----------------------------------------------------------------- staging tables


def _warehouse(spark: SparkSession, data_dir: str, purpose: str = "warehouse") -> Warehouse:
    return Warehouse.for_source(spark, data_dir, purpose)


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw trip file and publish it as the staging table."""
    t = _tables(spark, data_dir)
    return load.stage_to_warehouse(_warehouse(spark, data_dir), [t.raw_path], t.load_ts)


def stage_trips_capped(spark: SparkSession, data_dir: str, cap: int = DEFAULT_ROW_CAP) -> DataFrame:
    """Stage only the first `cap` rows of the raw trip file, in file order."""
    t = _tables(spark, data_dir)
    return load.stage_to_warehouse(_warehouse(spark, data_dir), [t.raw_path], t.load_ts, cap)


def stage_trips_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the all-text trip export."""
    t = _tables(spark, data_dir)
    return load.stage_to_warehouse(_warehouse(spark, data_dir), [t.text_path], t.load_ts)


def stage_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both trip files as one staging table, all or nothing."""
    t = _tables(spark, data_dir)
    return load.stage_to_warehouse(_warehouse(spark, data_dir), [t.raw_path, t.text_path], t.load_ts)


def data_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score staging against the six rules in one pass and publish the results table."""
    t = _tables(spark, data_dir)
    wh = _warehouse(spark, data_dir)
    return wh.replace("data_quality_results", quality.data_quality_results(t.staging(), t.load_ts, t.window))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows that fail any rule, with one flag per rule."""
    t = _tables(spark, data_dir)
    return _warehouse(spark, data_dir).replace("rejected_trips", quality.rejected_trips(t.staging(), t.window), in_place=True)


# ----------------------------------------------------------------- dimensions and fact


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension of valid trips."""
    return _warehouse(spark, data_dir).replace("dim_date", _tables(spark, data_dir).dim_date())


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the vendor dimension of every staged vendor id."""
    return _warehouse(spark, data_dir).replace("dim_vendor", star.dim_vendor(_tables(spark, data_dir).staging()))


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment type dimension of every staged payment id."""
    df = star.dim_payment_type(_tables(spark, data_dir).staging())
    return _warehouse(spark, data_dir).replace("dim_payment_type", df)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the location dimension of every staged location id."""
    return _warehouse(spark, data_dir).replace("dim_location", _tables(spark, data_dir).dim_location())


def dim_location_without_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the location dimension when the lookup file is missing: all attributes Unknown."""
    t = _tables(spark, data_dir)
    lookup = t.optional_lookup(t.path(MISSING_LOOKUP))
    return _warehouse(spark, data_dir).replace("dim_location", star.dim_location(t.staging(), lookup))


def dim_location_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add this load's location ids to the prior location dimension; prior rows never change."""
    t = _tables(spark, data_dir)
    merged = star.merge_dim_location(t.prior_zone_dim, t.staging(), t.lookup())
    return _warehouse(spark, data_dir).replace("dim_location", merged)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the trip fact; trip_id runs 1 to N."""
    wh = _warehouse(spark, data_dir)
    path = load.write_fact(wh, _tables(spark, data_dir).fact())
    wh.publish({"fact_trips": path})
    return wh.read_path(path, "fact_trips")


def fact_date_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact and report rows, files and bytes per pickup-date folder."""
    return load.fact_date_layout(fact_trips(spark, data_dir))


def fact_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact one folder per pickup date, sorted by payment type and locations."""
    return fact_trips(spark, data_dir)


# ----------------------------------------------------------------- warehouse


def _refreshed(spark: SparkSession, data_dir: str, purpose: str = "warehouse") -> tuple[Warehouse, DataFrame]:
    t = _tables(spark, data_dir)
    wh = _warehouse(spark, data_dir, purpose)
    staging = load.stage_to_warehouse(wh, [t.raw_path], t.load_ts)
    counts = load.refresh_warehouse(wh, staging, t.optional_lookup(t.lookup_path), t.window, t.load_ts)
    return wh, counts


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, rebuild, check and publish all six warehouse tables; row counts per table."""
    return _refreshed(spark, data_dir)[1]


def daily_taxi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published daily report view over a freshly refreshed warehouse."""
    wh, _ = _refreshed(spark, data_dir)
    return load.report_view(wh)


def warehouse_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys and NULLs in the published warehouse tables."""
    wh, _ = _refreshed(spark, data_dir)
    return load.warehouse_key_checks(spark, load.published_tables(wh))


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose foreign keys match no dimension row, per key."""
    wh, _ = _refreshed(spark, data_dir)
    return load.fact_orphan_keys(spark, load.published_tables(wh))


def post_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the published load, failing at the first broken condition."""
    wh, _ = _refreshed(spark, data_dir)
    return load.gate(wh, _tables(spark, data_dir).window)


def end_to_end_load(spark: SparkSession, data_dir: str, cap: int | None = None) -> DataFrame:
    """Stage, refresh and gate in order, stopping at the first error; the gate's row."""
    t = _tables(spark, data_dir)
    wh = _warehouse(spark, data_dir)
    return load.full_load(wh, [t.raw_path], t.optional_lookup(t.lookup_path), t.window, cap)


# ----------------------------------------------------------------- further loads
#
# These jobs start from a refreshed warehouse of their own, so they leave the main one alone.


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the text export's trips to a warehouse loaded from the raw file; the whole fact."""
    t = _tables(spark, data_dir)
    wh, _ = _refreshed(spark, data_dir, "further-files")
    return increments.load_further_files(wh, [t.text_path], t.optional_lookup(t.lookup_path), t.window)


def reload_trip_days(
    spark: SparkSession, data_dir: str, days: increments.Days = increments.REPLACED_WEEK
) -> DataFrame:
    """Replace the trips of some pickup dates with the text export's; the whole fact."""
    t = _tables(spark, data_dir)
    wh, _ = _refreshed(spark, data_dir, "redelivered-days")
    return increments.load_further_files(wh, [t.text_path], t.optional_lookup(t.lookup_path), t.window, days=days)


def report_changes_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """What replacing a week's trips with the text export's changed in the daily report."""
    t = _tables(spark, data_dir)
    wh, _ = _refreshed(spark, data_dir, "report-changes")
    lookup = t.optional_lookup(t.lookup_path)
    increments.load_further_files(wh, [t.text_path], lookup, t.window, days=increments.REPLACED_WEEK)
    return increments.report_changes(wh)


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the small files that two loads left in the fact; files per pickup date before and after."""
    t = _tables(spark, data_dir)
    wh, _ = _refreshed(spark, data_dir, "compacted")
    increments.load_further_files(wh, [t.text_path], t.optional_lookup(t.lookup_path), t.window)
    return compact_fact(wh)


def redelivered_trips(
    spark: SparkSession, data_dir: str, published: increments.Window = redelivery.EARLIER_WINDOW
) -> DataFrame:
    """Trips of both files that a fact published for an earlier window already holds."""
    t = _tables(spark, data_dir)
    wh = _warehouse(spark, data_dir, "redelivered-trips")
    wh.publish({"fact_trips": load.write_fact(wh, star.fact_rows(star.valid_trips(t.staging(), published), t.load_ts))})
    redelivery.store_trip_hashes(wh, wh.table("fact_trips"))
    return redelivery.redelivered_trips(wh, star.valid_trips(t.staging_files(), t.window))


def backfill_months(spark: SparkSession, data_dir: str, first: str = "2023-12", last: str = "2024-02") -> DataFrame:
    """Load a period month by month, each month with its own window; trips and revenue per month."""
    t = _tables(spark, data_dir)
    wh = _warehouse(spark, data_dir, f"months-{first}-{last}")
    staging = load.stage_to_warehouse(wh, [t.raw_path], t.load_ts)
    months = increments.months_between(first, last)
    increments.load_months(wh, staging, t.optional_lookup(t.lookup_path), months)
    return increments.month_summary(load.report_view(wh), months)


def warehouse_restore(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Load the raw file, then the text export, and return to the first load; rows before and after."""
    t = _tables(spark, data_dir)
    wh, _ = _refreshed(spark, data_dir, "restored")
    staging = load.stage_to_warehouse(wh, [t.text_path])
    load.refresh_warehouse(wh, staging, t.optional_lookup(t.lookup_path), t.window)
    return increments.return_to_previous_load(wh, keep)


def report_by_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report from stored totals, after a refresh, a further file and a week's redelivery."""
    t = _tables(spark, data_dir)
    wh, _ = _refreshed(spark, data_dir, "totals")
    lookup = t.optional_lookup(t.lookup_path)
    increments.load_further_files(wh, [t.text_path], lookup, t.window)
    increments.load_further_files(wh, [t.text_path], lookup, t.window, days=increments.REPLACED_WEEK)
    return report_from_totals(wh.table(DAILY_TOTALS))


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind and rows of every published table and the report, read by name from another session."""
    wh, _ = _refreshed(spark, data_dir, "named")
    return wh.names.contents(["staging", *load.WAREHOUSE_TABLES], spark.newSession())


def dim_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier location dimension and this load's as dated versions."""
    t = _tables(spark, data_dir)
    versions = history.apply_location_state(history.location_history(t.prior_zone_dim), t.dim_location())
    return _warehouse(spark, data_dir).replace("dim_location_history", versions)


def revenue_by_zone_version(spark: SparkSession, data_dir: str, change_date: dt.date = dt.date(2024, 1, 15)) -> DataFrame:
    """Revenue per pickup zone under the name and borough it had on the day of the trip."""
    t = _tables(spark, data_dir)
    versions = history.apply_location_state(history.location_history(t.prior_zone_dim), t.dim_location(), change_date)
    return history.revenue_by_zone_version(t.fact(), versions)


# ----------------------------------------------------------------- trip analytics


def fare_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips charged another amount than the sum of their fare parts."""
    return analytics.fare_total_audit(_tables(spark, data_dir).valid())


def vendor_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's share of pickups per zone."""
    return analytics.vendor_share_by_zone(_tables(spark, data_dir).fact())


def cross_borough_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips ending in another borough, per pickup borough."""
    t = _tables(spark, data_dir)
    return analytics.cross_borough_share(t.fact(), t.zones())


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and dropoffs of every known or used zone."""
    t = _tables(spark, data_dir)
    return analytics.zone_activity(t.fact(), t.lookup())


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean amount by passenger count."""
    return analytics.passenger_count_distribution(_tables(spark, data_dir).fact())


def surcharge_totals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of the fare parts the fact leaves out."""
    return analytics.surcharge_totals_daily(_tables(spark, data_dir).valid())


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows sharing a source row hash."""
    return analytics.duplicate_trip_groups(_tables(spark, data_dir).fact())


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and tips per payment type."""
    return analytics.revenue_by_payment_type(_tables(spark, data_dir).fact())


def trips_by_vendor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup date and vendor."""
    return analytics.trips_by_vendor_day(_tables(spark, data_dir).fact())


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and distance per zone pair."""
    t = _tables(spark, data_dir)
    return analytics.zone_pair_flows(t.fact(), t.zones())


def borough_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup date and borough."""
    t = _tables(spark, data_dir)
    return analytics.borough_daily_revenue(t.fact(), t.zones())


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand in each of the 168 weekday-hours."""
    return analytics.hourly_demand_profile(_tables(spark, data_dir).fact())


def top_pickup_zones_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup zones with the most revenue."""
    t = _tables(spark, data_dir)
    return analytics.top_pickup_zones_by_revenue(t.fact(), t.zones())


def zone_revenue_rank_in_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones ranked by revenue within their borough."""
    t = _tables(spark, data_dir)
    return analytics.zone_revenue_rank_in_borough(t.fact(), t.zones())


def weekend_weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend against weekday trips."""
    return analytics.weekend_weekday_summary(_tables(spark, data_dir).fact())


def airport_trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport pickups, dropoffs and revenue per day."""
    t = _tables(spark, data_dir)
    return analytics.airport_trips_daily(t.fact(), t.zones())


def tip_share_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipping frequency and rate per payment type."""
    return analytics.tip_share_by_payment_type(_tables(spark, data_dir).fact())


def trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per duration bucket."""
    return analytics.trip_duration_histogram(_tables(spark, data_dir).fact())


def trips_under_way_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips under way at once in every hour of the load window: peak, when, and mean."""
    t = _tables(spark, data_dir)
    return fleet.trips_under_way_hourly(t.fact(), t.window)


def avg_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed per pickup hour."""
    return analytics.avg_speed_by_hour(_tables(spark, data_dir).fact())


def fare_per_mile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with an outlying fare per mile."""
    return analytics.fare_per_mile_outliers(_tables(spark, data_dir).fact())


def payment_revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue pivoted by payment type."""
    return analytics.payment_revenue_pivot(_tables(spark, data_dir).fact())


def approx_distinct_zones_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pickup and dropoff zones per day."""
    return analytics.approx_distinct_zones_daily(_tables(spark, data_dir).fact())


def approx_duration_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration percentiles per day."""
    return analytics.approx_duration_quantiles_daily(_tables(spark, data_dir).fact())


def approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones holding at least 1% of trips."""
    return analytics.approx_top_pickup_zones(_tables(spark, data_dir).fact())


def sampled_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and revenue estimated from a 1% sample."""
    return analytics.sampled_daily_revenue(_tables(spark, data_dir).fact())


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct source rows in the fact."""
    return analytics.approx_distinct_trips(_tables(spark, data_dir).fact())


# ----------------------------------------------------------------- daily report


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with its running total."""
    return analytics.cumulative_daily_revenue(_tables(spark, data_dir).report())


def revenue_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day against the previous calendar day."""
    return analytics.revenue_day_over_day(_tables(spark, data_dir).report())


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day trips and revenue."""
    return analytics.rolling_7day_trips(_tables(spark, data_dir).report())


# ----------------------------------------------------------------- graphs and models


def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked by PageRank in the trip-weighted flow graph."""
    return insights.zone_flow_pagerank(_tables(spark, data_dir).fact())


def zone_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the zone graph linked by trips."""
    return insights.zone_connected_components(_tables(spark, data_dir).fact())


def fare_amount_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of total amount on distance and duration."""
    return insights.fare_amount_regression(_tables(spark, data_dir).fact())


def trip_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical kinds of trips by distance, duration and amount."""
    return insights.trip_kmeans_clusters(_tables(spark, data_dir).fact())


def tip_given_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of a model predicting whether a trip is tipped."""
    return insights.tip_given_classifier(_tables(spark, data_dir).fact())


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone forecast for the week after the data."""
    return insights.zone_demand_forecast(_tables(spark, data_dir).fact())


# ----------------------------------------------------------------- streaming


def _stream_folders(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    """Output and checkpoint folders of one streaming job over one source folder.

    They are stable across runs of one library version, so running the job again resumes
    from its checkpoint; a new version starts fresh state rather than read a checkpoint
    whose state layout may have changed.
    """
    root = f"{_warehouse(spark, data_dir).root}/stream/v{__version__}/{job}"
    return f"{root}/output", f"{root}/checkpoint"


def streaming_stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both trip file kinds as a stream into one staging folder, each file once."""
    t = _tables(spark, data_dir)
    out, ckpt = _stream_folders(spark, data_dir, "staging")
    return stream.stream_staging(spark, [stream.raw_feed(t.path(RAW_TRIPS_GLOB), t.data_dir), stream.text_feed(t.path(TEXT_TRIPS_GLOB), t.data_dir)], out, ckpt)


def streaming_dq_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check counts kept current over streamed staging."""
    t = _tables(spark, data_dir)
    out, ckpt = _stream_folders(spark, data_dir, "dq_counts")
    return stream.stream_quality_counts(spark, [stream.raw_feed(t.path(RAW_TRIPS_GLOB), t.data_dir)], out, ckpt, t.window)


def streaming_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report kept current over streamed trips."""
    t = _tables(spark, data_dir)
    out, ckpt = _stream_folders(spark, data_dir, "daily_report")
    return stream.stream_daily_report(spark, [stream.raw_feed(t.path(RAW_TRIPS_GLOB), t.data_dir)], out, ckpt, t.window)


def streaming_hourly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips and revenue per pickup hour and zone, kept current over streamed trips."""
    t = _tables(spark, data_dir)
    out, ckpt = _stream_folders(spark, data_dir, "hourly_zone_counts")
    return stream.stream_hourly_zone_counts(spark, [stream.raw_feed(t.path(RAW_TRIPS_GLOB), t.data_dir)], out, ckpt, t.window)


def streaming_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed valid trips appended to the fact once per source row hash."""
    t = _tables(spark, data_dir)
    out, ckpt = _stream_folders(spark, data_dir, "dedup_fact")
    return stream.stream_dedup_fact(spark, [stream.raw_feed(t.path(RAW_TRIPS_GLOB), t.data_dir)], out, ckpt, t.window)
