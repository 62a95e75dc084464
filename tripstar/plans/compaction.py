"""Merging the small files that repeated loads leave in the stored fact.

Each load adds a folder of its own, so a pickup date that many loads touch ends up in many small
files. Only such dates are rewritten; the rest of the fact stays where it is. File names, sizes
and row counts decide what to do, so no column is read for a date that needs nothing.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.plans import star
from tripstar.plans.load import fact_files
from tripstar.plans.warehouse import Warehouse

SMALL_FILE_BYTES = 32 * 1024 * 1024
# Merged files are at least this many times as large as a small one, where a date has the data.
MERGED_SIZE = 4


def _merged_rows(fact: DataFrame, crowded: list, files: DataFrame) -> DataFrame:
    """The rows of crowded dates, dealt to one task per file to write.

    A row's place within its date follows from its file and its position there. Equal stretches of
    places make files of equal size, and rows that lay together stay together.
    """
    first = [0, *accumulate(r["pieces"] for r in crowded)]
    plan = fact.sparkSession.createDataFrame(
        [(r["pickup_date_id"], r["rows"], r["pieces"], n) for r, n in zip(crowded, first)],
        "pickup_date_id int, _total long, _pieces long, _first long",
    )
    earlier = Window.partitionBy("pickup_date_id").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    places = files.join(plan, "pickup_date_id").select(
        "_file", "_total", "_pieces", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    rows = fact.where(F.col("pickup_date_id").isin([r["pickup_date_id"] for r in crowded])).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    piece = F.expr("cast(_first + (_before + _row) * _pieces div _total as int)")
    # One small row per file goes to every task, so that each trip is shuffled once.
    placed = star.with_packed_hash(rows.join(F.broadcast(places), "_file")).repartitionById(first[-1], piece)
    return star.with_hash_text(placed).select(*fact.columns)


def compact_fact(wh: Warehouse, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Rewrite the pickup dates that hold two or more files below `small_bytes`; files per date before and after.

    A rewritten date keeps at most one small file. Rows keep every value, ids and load times
    included. The merged files go live in one publish, so a failure leaves the fact as it was, and
    a second run finds nothing to do. Earlier loads can still be returned to.
    """
    live = wh.current_paths()
    paths = live["fact_trips"]
    fact = wh.read_path(paths)
    files = fact_files(fact)
    per_date = files.groupBy("pickup_date_id").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("_size").alias("bytes"),
        F.count_if(F.col("_size") < small_bytes).alias("small"),
    )
    # Fewer files than before, even where large ones are merged along.
    pieces = F.greatest(F.lit(1), F.least(F.col("files") - 1, F.expr(f"bytes div {MERGED_SIZE * small_bytes}")))
    # One row per pickup date, however many trips there are.
    crowded = per_date.where("small > 1").withColumn("pieces", pieces).orderBy("pickup_date_id").collect()
    if crowded:
        merged = wh.write(
            "fact_trips",
            _merged_rows(fact, crowded, files),
            partition_by="pickup_date_id",
            sort_by=["trip_id"],
            clustered=True,
            rows_per_file=0,
        )
        dates = {r["pickup_date_id"] for r in crowded}
        paths = [*wh.without_partitions(paths, "pickup_date_id", lambda value: int(value) in dates), merged]
        # The latest load reads the merged files from now on, and its small ones are no longer needed.
        load = next((x for x in wh.loads()[-1:] if x.paths.get("fact_trips") == live["fact_trips"]), False)
        tables = {name: live[name] for name in load.paths} if load else {}
        wh.publish({**tables, "fact_trips": paths}, load)
    after = fact_files(wh.read_path(paths)).groupBy("pickup_date_id").agg(F.count(F.lit(1)).alias("files_after"))
    return per_date.join(after, "pickup_date_id").select(
        "pickup_date_id",
        F.col("rows").alias("fact_rows"),
        F.col("files").alias("files_before"),
        "files_after",
        (F.col("small") > 1).alias("rewritten"),
    )
