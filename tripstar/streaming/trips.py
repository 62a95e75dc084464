"""Streaming trip loads: staging, quality counts, the daily report, hourly zone counts and
the deduplicated fact, kept current as trip files land in a folder.

Every job reads trip files as a Structured Streaming file source with the file kind's
schema fixed in advance, stages each row exactly as the batch load does, and keeps its
progress and state in a checkpoint folder. Appends go to a Parquet file sink, whose
commit log makes each file's rows appear once however often the job stops and restarts.
Stateful results (counts, report rows, window totals) are written per micro-batch under
its batch id and the time of writing, so a batch replayed after a restart supersedes its own
output; readers take the latest version of every key. No watermark is set: a late trip still updates its day
or hour. State stays bounded because only trips inside the load window are aggregated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripstar.operators.quality import failed_count
from tripstar.plans import star
from tripstar.plans.rules import trip_rules
from tripstar.plans.staging import stage
from tripstar.schema import DEFAULT_WINDOW, RAW_TRIP_SCHEMA, TEXT_TRIP_SCHEMA
from tripstar.session import delete_folder, run_id

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class TripFeed:
    """Arriving trip files of one kind: a folder, a glob or one file, and the kind's schema.

    `base_path` names the folder files land in when `path` is a glob or a single file.
    """

    path: str
    schema: T.StructType
    base_path: str | None = None


def raw_feed(path: str, base_path: str | None = None) -> TripFeed:
    return TripFeed(path, RAW_TRIP_SCHEMA, base_path)


def text_feed(path: str, base_path: str | None = None) -> TripFeed:
    return TripFeed(path, TEXT_TRIP_SCHEMA, base_path)


def staged_stream(spark: SparkSession, feeds: Sequence[TripFeed], files_per_batch: int | None = None) -> DataFrame:
    """All feeds as one staged stream; load_datetime is the time of the micro-batch.

    A batch takes all waiting files, or at most `files_per_batch` of each feed.
    """
    staged = None
    for feed in feeds:
        reader = spark.readStream.schema(feed.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if feed.base_path:
            reader = reader.option("basePath", feed.base_path)
        raw = reader.parquet(feed.path)
        s = stage(raw, F.current_timestamp())
        staged = s if staged is None else staged.unionByName(s)
    return staged


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(df: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def _by_batch(
    df: DataFrame,
    output: str,
    checkpoint: str,
    mode: str,
    shape: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write each micro-batch's result to a new folder, output/batch_id=N/run=TIME.

    A complete result replaces the earlier ones: once a newer one is written, those that this
    run wrote are deleted, except the last, which a reader may still have open.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        folder = f"{output}/batch_id={batch_id}/run={run_id()}"
        out.write.parquet(folder)
        written.append(folder)
        if mode == "complete" and len(written) > 2:
            delete_folder(df.sparkSession, written.pop(0))

    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_complete(spark: SparkSession, output: str) -> DataFrame:
    """The rows of the newest batch of a complete-mode result."""
    df = spark.read.parquet(output)
    newest = df.agg(F.max(F.struct("batch_id", "run")).alias("_v")).select("_v.*")
    return df.join(F.broadcast(newest), ["batch_id", "run"]).drop("batch_id", "run")


def latest_per_key(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """For an update-mode result, each key's row from the newest batch that updated it."""
    df = spark.read.parquet(output)
    values = [c for c in df.columns if c not in (*keys, "batch_id", "run")]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct("batch_id", "run")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# --------------------------------------------------------------------------- jobs


def stream_staging(spark: SparkSession, feeds: Sequence[TripFeed], output: str, checkpoint: str) -> DataFrame:
    """Append every arriving file's staged rows to the staging folder exactly once."""
    _run(_append(staged_stream(spark, feeds), output, checkpoint))
    return spark.read.parquet(output)


def stream_quality_counts(
    spark: SparkSession, feeds: Sequence[TripFeed], output: str, checkpoint: str, window=DEFAULT_WINDOW
) -> DataFrame:
    """Running staging row count and per-rule failure counts, as the seven check rows."""
    rules = trip_rules(window)
    totals = staged_stream(spark, feeds).agg(
        F.count(F.lit(1)).alias("_checked"), *[failed_count(r.fails).alias(f"_failed_{i}") for i, r in enumerate(rules)]
    )

    def shape(batch: DataFrame) -> DataFrame:
        rows = [
            F.struct(
                F.lit(1).cast("long").alias("check_id"),
                F.lit("dq_row_count").alias("check_name"),
                F.lit("INFO").alias("check_status"),
                F.col("_checked").cast("long").alias("checked_rows"),
                F.lit(0).cast("long").alias("failed_rows"),
            )
        ]
        for i, r in enumerate(rules):
            failed = F.col(f"_failed_{i}")
            rows.append(
                F.struct(
                    F.lit(i + 2).cast("long").alias("check_id"),
                    F.lit(r.name).alias("check_name"),
                    F.when(failed == 0, "PASS").otherwise("FAIL").alias("check_status"),
                    F.col("_checked").cast("long").alias("checked_rows"),
                    failed.cast("long").alias("failed_rows"),
                )
            )
        return batch.select(F.inline(F.array(*rows)))

    _run(_by_batch(totals, output, checkpoint, "complete", shape))
    return latest_complete(spark, output)


def _valid_fact_stream(spark: SparkSession, feeds: Sequence[TripFeed], window) -> DataFrame:
    staged = staged_stream(spark, feeds)
    return star.fact_rows(star.valid_trips(staged, window), dt.datetime(1970, 1, 1)).withColumn(
        "load_datetime", F.current_timestamp().cast("timestamp_ntz")
    )


def stream_daily_report(
    spark: SparkSession, feeds: Sequence[TripFeed], output: str, checkpoint: str, window=DEFAULT_WINDOW
) -> DataFrame:
    """The daily report kept current over valid arriving trips."""
    fact = _valid_fact_stream(spark, feeds, window)
    per_day = fact.groupBy(F.to_date("pickup_datetime").alias("report_date")).agg(
        F.count(F.lit(1)).alias("trips_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_trip_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )
    _run(_by_batch(per_day, output, checkpoint, "complete"))
    return latest_complete(spark, output).orderBy("report_date")


def stream_hourly_zone_counts(
    spark: SparkSession, feeds: Sequence[TripFeed], output: str, checkpoint: str, window=DEFAULT_WINDOW
) -> DataFrame:
    """Valid trips and revenue per clock hour of pickup and pickup zone."""
    fact = _valid_fact_stream(spark, feeds, window)
    hourly = fact.groupBy(F.window("pickup_datetime", "1 hour").alias("w"), "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips_count"), F.sum("total_amount").alias("total_revenue")
    )
    flat = hourly.select(
        F.col("w.start").alias("window_start"), "pickup_location_id", "trips_count", "total_revenue"
    )
    _run(_by_batch(flat, output, checkpoint, "update"))
    return latest_per_key(spark, output, ["window_start", "pickup_location_id"])


def stream_dedup_fact(
    spark: SparkSession, feeds: Sequence[TripFeed], output: str, checkpoint: str, window=DEFAULT_WINDOW
) -> DataFrame:
    """Append each valid trip to the fact the first time its source row hash arrives.

    The hashes seen so far are kept on the executors' disks, as they grow with all trips.
    """
    fact = _valid_fact_stream(spark, feeds, window).dropDuplicates(["source_row_hash"])
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, DISK_STATE_STORE)
    try:  # a query takes over the session's settings when it starts
        query = _append(fact, output, checkpoint)
    finally:
        spark.conf.set(STATE_STORE_CONF, before)
    _run(query)
    return spark.read.parquet(output)
