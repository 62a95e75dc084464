"""Reading trip files: the scan, the file tag, per-file row counts and the row cap in file order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column that carries a row's file name once file metadata is no longer reachable.
SOURCE_FILE_COLUMN = "_source_file"


def file_name() -> F.Column:
    """Base name of the file a scanned row came from."""
    return F.col("_metadata.file_name")


def file_path() -> F.Column:
    return F.col("_metadata.file_path")


def row_index() -> F.Column:
    """Position of a scanned row within its file, counted from 0."""
    return F.col("_metadata.row_index")


def read_trip_files(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = None
) -> DataFrame:
    """Scan one or more Parquet trip files. A missing path fails here, before any write."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def raw_row_counts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per file: its base name and how many rows it holds.

    Each file is scanned on its own so files of differing schemas can be counted together;
    only file metadata columns are read, so Parquet answers from its footers.
    """
    frames = [
        read_trip_files(spark, p)
        .select(file_name().alias("source_file"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("raw_rows"))
        for p in paths
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def first_rows_in_file_order(raw: DataFrame, cap: int | None) -> DataFrame:
    """Keep the first `cap` rows of a file scan: files ordered by name, rows by position.

    The choice depends only on the files, never on partitioning: each row's position is
    its row index within its file plus the row counts of the files before it. The
    per-file offsets have one row per file, so broadcasting them is bounded by the file count.
    With several files the result carries each row's file name in SOURCE_FILE_COLUMN,
    since the join leaves the scan's file metadata behind.
    """
    if cap is None:
        return raw
    files = raw.inputFiles()
    if len(files) <= 1:
        return raw.where(row_index() < F.lit(cap))
    counts = raw.select(file_name().alias("_file_name"), file_path().alias("_file_path")).groupBy(
        "_file_name", "_file_path"
    ).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file_name", "_file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_file_path", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    ).where(F.col("_offset") < F.lit(cap))
    tagged = raw.select(
        "*", file_path().alias("_file_path"), row_index().alias("_row_index"), file_name().alias(SOURCE_FILE_COLUMN)
    )
    kept = tagged.join(F.broadcast(offsets), "_file_path").where(
        F.col("_offset") + F.col("_row_index") < F.lit(cap)
    )
    return kept.drop("_file_path", "_row_index", "_offset")
