"""Splitting a table into shards of equal size by ranges of a key.

A size-weighted sample of keys gives boundaries between many small ranges. A range that still
holds too many rows, as one frequent key can cause, is subdivided. Running sizes within the
pieces, added to the sizes before them, place every row in the whole table's order. Cutting
that order into equal parts gives shards whose sizes differ by about one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.frames import Scratch, read_documents, without

SHARDS = 16
RANGES = 512
SAMPLED_KEYS = 8192
PIECE_ROWS = 200_000


def _splitters(rows: DataFrame, total: int, ranges: int, sampled: int) -> list:
    """At most `ranges` keys that part the sampled size into equal ranges."""
    # a row is drawn once for every step of total/sampled that its size covers, on average
    step = max(1.0, total / sampled)
    uniform = F.pmod(F.xxhash64("_row"), F.lit(1 << 30)) / (1 << 30)
    drawn = rows.select("_key", F.floor(F.col("_size") / step + uniform).alias("draws")).where("draws > 0 AND _key IS NOT NULL")
    keys = drawn.groupBy("_key").agg(F.sum("draws").alias("draws"))
    upto = F.sum("draws").over(Window.orderBy("_key"))
    count = F.sum("draws").over(Window.partitionBy())
    part = lambda draws: F.floor(draws * ranges / count)
    cuts = keys.select("_key", part(upto).alias("to"), part(upto - F.col("draws")).alias("from")).where("to > from")
    return [r["_key"] for r in cuts.orderBy("_key").collect()]


def _range_of(key: F.Column, splitters: list) -> F.Column:
    """How many splitters are not above the key, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = F.array(*[F.lit(s) for s in splitters])
    steps = [1 << b for b in reversed(range(len(splitters).bit_length()))]
    reached = lambda at, step: F.coalesce(F.get(bounds, at + step - 1) <= key, F.lit(False))
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(reached(at, step), at + step).otherwise(at)
    )


def shard_rows(
    rows: DataFrame,
    key: str,
    size: str,
    shards: int = SHARDS,
    *,
    ranges: int = RANGES,
    sampled: int = SAMPLED_KEYS,
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """rows with `shard` (0 to shards-1) and `slot` (0, 1, 2 ... within the shard).

    Rows are laid out in order of `key`, and each shard takes an equal share of the total
    `size`. Rows with equal keys lie together and part only where a shard or an overfull range
    ends. Null keys come first; a null or non-positive size counts as 1; columns named shard
    or slot are replaced. The rows are written once, so pass the columns that
    identify a row rather than long texts.
    """
    scratch = Scratch(rows.sparkSession)
    names = without(rows, ["shard", "slot"]).columns
    table = scratch.write(
        without(rows, ["shard", "slot"]).select(
            "*",
            rows[key].alias("_key"),
            F.greatest(F.coalesce(rows[size].cast("long"), F.lit(1)), F.lit(1)).alias("_size"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    total = table.agg(F.sum("_size")).first()[0] or 1
    ranged = table.withColumn("_range", _range_of(F.col("_key"), _splitters(table, total, ranges, sampled)))

    counts = ranged.groupBy("_range").agg(F.ceil(F.count(F.lit(1)) / piece_rows).alias("_pieces"))
    pieces = ranged.join(F.broadcast(counts), "_range").withColumn("_piece", F.pmod(F.xxhash64("_row"), "_pieces"))
    place = ["_range", "_piece"]
    sums = pieces.groupBy(*place).agg(F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *place,
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
    )
    inside = Window.partitionBy(*place).orderBy("_key", "_row").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_bytes_before") + F.sum("_size").over(inside) - F.col("_size") / 2
    placed = scratch.write(
        pieces.join(F.broadcast(starts), place).select(
            *names,
            F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("_rows_before") + F.row_number().over(inside)).alias("_position"),
        )
    )
    firsts = placed.groupBy("shard").agg(F.min("_position").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *names, "shard", (F.col("_position") - F.col("_first")).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal bytes, copies of one text side by side."""
    docs = read_documents(spark, data_dir)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
