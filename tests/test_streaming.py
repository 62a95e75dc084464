"""Streaming jobs: files arrive in two rounds with a restart between; the final result
equals the batch result over all files."""

import os
import shutil

import pytest

from conftest import LOAD_TS
from oracle import normalized
from tripstar.plans import analytics, quality, star
from tripstar.plans.dataset import TripTables
from tripstar.streaming import trips as stream


@pytest.fixture(scope="module")
def arrivals(spark, small_dir, tmp_path_factory):
    """The small raw trip file split into four files in a landing folder."""
    land = str(tmp_path_factory.mktemp("landing"))
    parts = os.path.join(str(tmp_path_factory.mktemp("parts")), "split")
    spark.read.parquet(os.path.join(small_dir, "taxi_trips_raw.parquet")).repartition(4).write.parquet(parts)
    files = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    return land, [os.path.join(parts, f) for f in files]


def _run_twice(job, spark, arrivals, tmp_path):
    land, files = arrivals
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    feed = [stream.raw_feed(folder + "/*.parquet", folder)]
    for f in files[:2]:
        shutil.copy(f, folder)
    job(spark, feed, out, ckpt)
    for f in files[2:]:
        shutil.copy(f, folder)
    return job(spark, feed, out, ckpt)


def _batch_fact(spark, arrivals):
    _, files = arrivals
    raw = spark.read.parquet(*files)
    from tripstar.plans.staging import stage

    staged = stage(raw, LOAD_TS)
    return staged, star.fact_rows(star.valid_trips(staged), LOAD_TS)


def test_streamed_staging_equals_batch(spark, arrivals, tmp_path):
    got = _run_twice(stream.stream_staging, spark, arrivals, tmp_path).drop("load_datetime", "source_file")
    staged, _ = _batch_fact(spark, arrivals)
    want = staged.drop("load_datetime", "source_file")
    assert normalized(got.collect(), 9) == normalized(want.collect(), 9)


def test_streamed_quality_counts_equal_batch(spark, arrivals, tmp_path):
    got = _run_twice(stream.stream_quality_counts, spark, arrivals, tmp_path)
    staged, _ = _batch_fact(spark, arrivals)
    want = quality.data_quality_results(staged, LOAD_TS).select(*got.columns)
    assert normalized(got.collect(), 9) == normalized(want.collect(), 9)


def test_streamed_daily_report_equals_batch(spark, arrivals, tmp_path):
    got = _run_twice(stream.stream_daily_report, spark, arrivals, tmp_path)
    _, fact = _batch_fact(spark, arrivals)
    want = star.daily_report(fact, star.dim_date_from_fact(fact))
    assert normalized(got.collect(), 9) == normalized(want.collect(), 9)


def test_streamed_hourly_counts_equal_batch(spark, arrivals, tmp_path):
    from pyspark.sql import functions as F

    got = _run_twice(stream.stream_hourly_zone_counts, spark, arrivals, tmp_path)
    _, fact = _batch_fact(spark, arrivals)
    want = fact.groupBy(F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("window_start"),
                        "pickup_location_id").agg(F.count(F.lit(1)).alias("trips_count"),
                                                  F.sum("total_amount").alias("total_revenue"))
    assert normalized(got.collect(), 9) == normalized(want.collect(), 9)


def test_streamed_dedup_keeps_one_row_per_hash(spark, arrivals, tmp_path):
    got = _run_twice(stream.stream_dedup_fact, spark, arrivals, tmp_path)
    _, fact = _batch_fact(spark, arrivals)
    assert got.count() == fact.select("source_row_hash").distinct().count()
    # Copies with one hash may differ in tip and tolls only; every other value must be a batch value.
    rest = [c for c in got.columns if c not in ("tip_amount", "tolls_amount", "load_datetime")]
    want = fact.dropDuplicates(["source_row_hash"]).select(*rest)
    assert normalized(got.select(*rest).collect(), 9) == normalized(want.collect(), 9)


def test_streamed_staging_of_both_file_kinds(spark, small_dir, tmp_path):
    from tripstar.plans.staging import stage_files

    feeds = [
        stream.raw_feed(os.path.join(small_dir, "taxi_trips_raw*.parquet"), small_dir),
        stream.text_feed(os.path.join(small_dir, "taxi_trips_text*.parquet"), small_dir),
    ]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    got = stream.stream_staging(spark, feeds, out, ckpt).drop("load_datetime")
    again = stream.stream_staging(spark, feeds, out, ckpt).drop("load_datetime")
    paths = [os.path.join(small_dir, f) for f in ("taxi_trips_raw.parquet", "taxi_trips_text.parquet")]
    want = stage_files(spark, paths, LOAD_TS).drop("load_datetime")
    assert normalized(got.collect(), 9) == normalized(want.collect(), 9)
    assert again.count() == got.count()
