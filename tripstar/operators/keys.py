"""Surrogate keys numbered 1 to N without a single-task row_number().

A global row_number() would pull every row through one task. Here rows are put in order over
many tasks, and each task numbers its own rows from the count of all rows before them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.session import drop_checkpoint, ensure_checkpoint_dir

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# Rows that one task sorts and one file holds.
RANGE_ROWS = 1_000_000


def with_row_numbers(df: DataFrame, name: str, after: int = 0) -> DataFrame:
    """Add `name`, a bigint numbering the rows from `after` + 1 by position, as the first column.

    Each row keeps its partition: the per-partition counts (one small row per partition)
    become running offsets that are broadcast back, so the data is never shuffled. Row order
    inside each partition must be reproducible, as in a file scan or a checkpoint; rows
    straight from a shuffle come in fetch order, which can change when a task is recomputed.
    """
    tagged = df.withColumn("_rid", F.monotonically_increasing_id())
    partition = F.shiftright(F.col("_rid"), _POSITION_BITS)
    position = F.col("_rid").bitwiseAND(F.lit(_POSITION_MASK))
    counts = tagged.select(partition.alias("_pid")).groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), partition == F.col("_pid"))
    return numbered.select(
        (F.col("_offset") + position + (after + 1)).cast("long").alias(name), *[F.col(f"`{c}`") for c in df.columns]
    )


def in_total_order(df: DataFrame, order: Sequence[Column], rows: int | None = None) -> DataFrame:
    """df sorted over ranges of about `rows` rows, checkpointed so that every read sees one order.

    Rows equal in `order` must be equal everywhere. Their copies are told apart by where they
    were read, so a row repeated any number of times is spread over as many ranges as it fills.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = max(df.count() // (rows or RANGE_ROWS) + 1, df.sparkSession.sparkContext.defaultParallelism)
    keys = [f"_key{i}" for i in range(len(order))]
    keyed = df.select("*", *[c.alias(k) for c, k in zip(order, keys, strict=True)], F.monotonically_increasing_id().alias("_copy"))
    ranged = keyed.repartitionByRange(ranges, *keys, "_copy").sortWithinPartitions(*keys)
    return ranged.drop(*keys, "_copy").checkpoint()


def with_content_numbers(df: DataFrame, name: str, order: Sequence[Column] | None = None) -> DataFrame:
    """Add `name`, a bigint numbering the rows 1 to N in `order`, by default that of all columns.

    The number depends only on the multiset of rows, never on file layout, partitioning,
    sampling or retries, so rebuilding the same rows gives the same numbers.
    """
    return with_row_numbers(in_total_order(df, order or [F.col(f"`{c}`") for c in df.columns]), name)


def _planned_cells(cells: DataFrame, keys: Sequence[str], order: Sequence[Column], rows: int) -> DataFrame:
    """Where the rows of each cell go: `_range`, the task that sorts them, and `_shift`, what to add to
    their place there to get their place among all rows. Cells of more than `rows` rows have no range.
    """
    ranged = F.col("_rows") <= rows
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = cells.agg(F.sum("_rows")).first()[0] or 0
    share = min(rows, total // cells.sparkSession.sparkContext.defaultParallelism + 1)
    return (
        cells.withColumn("_all", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .withColumn("_kind", F.coalesce(F.sum(F.when(ranged, F.col("_rows"))).over(before), F.lit(0)))
        .withColumn("_kind", F.when(ranged, F.col("_kind")).otherwise(F.col("_all") - F.col("_kind")))
        .withColumn("_range", F.when(ranged, F.expr(f"cast(_kind div {share} as int)")))
        .withColumn("_first", F.when(ranged, F.min("_kind").over(Window.partitionBy("_range"))).otherwise(0))
        .select(*keys, "_range", (F.col("_all") - F.col("_kind") + F.col("_first")).alias("_shift"))
    )


def with_numbers_by_cell(
    df: DataFrame,
    name: str,
    order: Mapping[str, Column],
    cells: Mapping[str, Column],
    cell_order: Sequence[Column],
    rows: int | None = None,
    after: int = 0,
) -> tuple[DataFrame, list[DataFrame]]:
    """Add `name`, numbering the rows from `after` + 1 in `order`, with one shuffle and no stored copy.

    `cells` cut the order into stretches: `cell_order`, on their values, ranks cells as `order` ranks
    their rows. There should be few, as each task gets one row per cell. Counting the rows of each cell tells
    every task where its numbers begin. As rows equal in `order` must be equal everywhere, a task that
    is repeated gives the same numbers. Cells of more than `rows` rows, such as many copies of
    one row, are spread over several tasks by `in_total_order`.

    Rows come sorted within each task. Also returns the checkpoints to drop once the rows are written.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = rows or RANGE_ROWS
    counts = df.groupBy(*[c.alias(k) for k, c in cells.items()]).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    plan = _planned_cells(counts, list(cells), cell_order, rows).checkpoint()
    drop_checkpoint(counts)
    last, crowded = plan.agg(F.max("_range"), F.count_if(F.col("_range").isNull())).first()

    def placed(part: DataFrame, where: Column) -> DataFrame:
        match = [c.eqNullSafe(F.col(k)) for k, c in cells.items()]
        return part.join(F.broadcast(plan.where(where)), match).drop(*cells)

    columns = [F.col(f"`{c}`") for c in df.columns]
    ranged = placed(df, F.col("_range").isNotNull()).repartitionById((last or 0) + 1, F.col("_range")).drop("_range")
    ranged = ranged.withColumns(dict(order)).sortWithinPartitions(*order)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK))
    numbered = ranged.select((F.col("_shift") + position + (after + 1)).alias(name), *columns)
    if not crowded:
        return numbered, [plan]
    spread = in_total_order(placed(df, F.col("_range").isNull()).select(*columns), list(order.values()), rows)
    own = placed(with_row_numbers(spread, name, after), F.col("_range").isNull())
    return numbered.unionByName(own.withColumn(name, F.col(name) + F.col("_shift")).drop("_range", "_shift")), [plan, spread]
