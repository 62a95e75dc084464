"""Estimating queries stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from tripstar.plans import analytics
from tripstar.plans.dataset import TripTables


def _fact(spark, folder):
    return TripTables(spark, folder).fact()


def test_distinct_zones(spark, odd_dir):
    fact = _fact(spark, odd_dir)
    got = {r["report_date"]: r for r in analytics.approx_distinct_zones_daily(fact).collect()}
    exact = fact.groupBy(F.to_date("pickup_datetime").alias("d")).agg(
        F.countDistinct("pickup_location_id").alias("p"), F.countDistinct("dropoff_location_id").alias("q")).collect()
    for r in exact:
        assert abs(got[r["d"]]["est_pickup_zones"] - r["p"]) <= 0.05 * r["p"]
        assert abs(got[r["d"]]["est_dropoff_zones"] - r["q"]) <= 0.05 * r["q"]


def test_duration_quantiles(spark, small_dir):
    fact = _fact(spark, small_dir)
    got = {r["report_date"]: r for r in analytics.approx_duration_quantiles_daily(fact).collect()}
    per_day = fact.select(F.to_date("pickup_datetime").alias("d"), F.col("trip_duration_minutes").cast("double").alias("m")).toPandas()
    for day, g in per_day.groupby("d"):
        values = g["m"].to_numpy()
        n = len(values)
        for q, col in [(0.5, "p50_minutes"), (0.9, "p90_minutes"), (0.99, "p99_minutes")]:
            v = got[day][col]
            assert (values < v).sum() <= q * n + 0.01 * n
            assert (values <= v).sum() >= q * n - 0.01 * n


def test_heavy_hitters(spark, odd_dir):
    fact = _fact(spark, odd_dir)
    got = {r["pickup_location_id"]: r["est_share"] for r in analytics.approx_top_pickup_zones(fact).collect()}
    total = fact.count()
    exact = {r["pickup_location_id"]: r["count"] / total for r in fact.groupBy("pickup_location_id").count().collect()}
    for zone, share in exact.items():
        if share >= 0.011:
            assert zone in got and abs(got[zone] - share) <= 0.1 * share
        if share < 0.009:
            assert zone not in got


def test_sampled_revenue_within_bounds(spark, odd_dir):
    fact = _fact(spark, odd_dir)
    f = 0.01
    got = {r["report_date"]: r for r in analytics.sampled_daily_revenue(fact, f).collect()}
    exact = {r["d"]: r for r in fact.groupBy(F.to_date("pickup_datetime").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("total_amount").cast("double")).alias("rev"),
        F.sum(F.pow(F.col("total_amount").cast("double"), 2)).alias("sq")).collect()}
    for day, r in got.items():
        e = exact[day]
        assert abs(r["est_trips"] - e["n"]) <= 4 * math.sqrt(e["n"] * (1 - f) / f)
        assert abs(r["est_revenue"] - e["rev"]) <= 4 * math.sqrt((1 - f) / f * e["sq"])


def test_distinct_hashes(spark, odd_dir):
    fact = _fact(spark, odd_dir)
    row = analytics.approx_distinct_trips(fact).first()
    exact = fact.select("source_row_hash").distinct().count()
    assert abs(row["est_distinct_hashes"] - exact) <= 0.02 * exact
    assert row["fact_rows"] == fact.count()
