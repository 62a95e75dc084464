"""Staging: conform raw trip files of any column types to the fixed 21-column staging table.

Staging is one scan and one projection per file, with no shuffle. Nothing is filtered
except by the optional row cap; invalid rows stay and are scored by the quality rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.coerce import cast_measure, checked_flag, coerce_integer, coerce_timestamp
from tripstar.functions.dates import ntz_literal
from tripstar.operators.conform import column_mapping, conform_columns
from tripstar.schema import (
    CONFORMED_COLUMNS,
    FLAG_COLUMN,
    ID_COLUMNS,
    SOURCE_RENAMES,
    STAGING_SCHEMA,
    TIME_COLUMNS,
)
from tripstar.sources.files import SOURCE_FILE_COLUMN, file_name, first_rows_in_file_order, raw_row_counts, read_trip_files

CONFORMED_SCHEMA = T.StructType([STAGING_SCHEMA[c] for c in CONFORMED_COLUMNS])


def convert_trip_column(c: Column, source_type: T.DataType, field: T.StructField) -> Column:
    """Coerce one source column to its staging type by the staging rules."""
    if field.name in ID_COLUMNS:
        return coerce_integer(c, source_type, field.name)
    if field.name in TIME_COLUMNS:
        return coerce_timestamp(c, source_type)
    if field.name == FLAG_COLUMN:
        return checked_flag(c, source_type, field.name)
    return cast_measure(c, source_type, field.name)


def stage(
    raw: DataFrame, load_ts: dt.datetime | Column, source_file: Column | None = None
) -> DataFrame:
    """Conform a trip file scan to staging: 19 trip columns, the file's base name, the load time.

    `raw` must come straight from a file scan (batch or stream) so that each row's file
    name is known. `load_ts` is one run time, or a Column such as a stream's batch time.
    """
    cols = conform_columns(raw, CONFORMED_SCHEMA, SOURCE_RENAMES, convert_trip_column)
    if source_file is not None:
        tag = source_file
    elif SOURCE_FILE_COLUMN in raw.columns:
        tag = F.col(SOURCE_FILE_COLUMN)
    else:
        tag = file_name()
    stamp = load_ts if isinstance(load_ts, Column) else ntz_literal(load_ts)
    return raw.select(
        *cols,
        tag.cast("string").alias("source_file"),
        stamp.cast("timestamp_ntz").alias("load_datetime"),
    )


def stage_files(
    spark: SparkSession,
    paths: Sequence[str],
    load_ts: dt.datetime,
    cap: int | None = None,
) -> DataFrame:
    """Stage several trip files of differing schemas as one table with one load time.

    Each file is conformed by its own column types, then the results are unioned; the
    row cap, if any, follows file name order across all files.
    """
    ordered = sorted(paths, key=lambda p: (p.rstrip("/").rsplit("/", 1)[-1], p))
    staged = []
    rows_before = 0
    for i, path in enumerate(ordered):
        raw = read_trip_files(spark, path)
        if cap is not None:
            kept = first_rows_in_file_order(raw, max(0, cap - rows_before))
            if i + 1 < len(ordered):
                # Parquet answers a bare count from file footers.
                rows_before += raw.count()
            raw = kept
        files = raw.inputFiles()
        tag = F.lit(unquote(files[0].rsplit("/", 1)[-1])) if len(files) == 1 else None
        staged.append(stage(raw, load_ts, tag))
    out = staged[0]
    for s in staged[1:]:
        out = out.unionByName(s)
    return out


def stage_trip_file(
    spark: SparkSession, path: str, load_ts: dt.datetime, cap: int | None = None
) -> DataFrame:
    """Stage one trip file, optionally keeping only its first `cap` rows in file order.

    When the path is a single file its base name is a constant, which keeps file metadata
    out of the scan; a folder of files tags each row from the scan's file metadata.
    """
    raw = read_trip_files(spark, path)
    files = raw.inputFiles()
    tag = F.lit(unquote(files[0].rsplit("/", 1)[-1])) if len(files) == 1 else None
    return stage(first_rows_in_file_order(raw, cap), load_ts, tag)


def null_profile(staging: DataFrame, columns: Sequence[str] = CONFORMED_COLUMNS) -> DataFrame:
    """Per source file and conformed column: NULL count, row count and NULL share. One pass."""
    per_file = staging.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count")) for i, c in enumerate(columns)]
    )
    return per_file.select("source_file", "row_count", F.inline(pairs)).select(
        "source_file",
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        F.col("row_count").cast("long").alias("row_count"),
        (F.col("null_count") / F.col("row_count")).cast("double").alias("null_share"),
    )


def schema_check(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Per file: which columns map to staging, which staging columns are missing, which are dropped.

    Only file footers are read.
    """
    rows = []
    for path in paths:
        df = read_trip_files(spark, path)
        name = path.rstrip("/").rsplit("/", 1)[-1]
        for column, target, status in column_mapping(df.columns, CONFORMED_COLUMNS, SOURCE_RENAMES):
            rows.append((name, column, target, status))
    return spark.createDataFrame(
        rows, "source_file string, column_name string, target_name string, status string"
    )


def row_counts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Rows per raw trip file, counting repeated and defective rows alike."""
    return raw_row_counts(spark, paths).select("source_file", F.col("raw_rows").cast("long"))


def _duckdb_measure(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN CAST({column} AS DECIMAL(18,4)) END"


# Reference SQL (DuckDB) for staging the raw trip file, view taxi_trips_raw, without the
# run-dependent load_datetime column.
STAGING_RAW_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
       tpep_pickup_datetime,
       tpep_dropoff_datetime,
       {_duckdb_measure("passenger_count")} AS passenger_count,
       {_duckdb_measure("trip_distance")} AS trip_distance,
       {_duckdb_measure("RatecodeID")} AS ratecode_id,
       store_and_fwd_flag,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(payment_type AS INTEGER) AS payment_type_id,
       {_duckdb_measure("fare_amount")} AS fare_amount,
       {_duckdb_measure("extra")} AS extra,
       {_duckdb_measure("mta_tax")} AS mta_tax,
       {_duckdb_measure("tip_amount")} AS tip_amount,
       {_duckdb_measure("tolls_amount")} AS tolls_amount,
       {_duckdb_measure("improvement_surcharge")} AS improvement_surcharge,
       {_duckdb_measure("total_amount")} AS total_amount,
       {_duckdb_measure("congestion_surcharge")} AS congestion_surcharge,
       {_duckdb_measure("Airport_fee")} AS airport_fee,
       'taxi_trips_raw.parquet' AS source_file
FROM taxi_trips_raw
"""


def _duckdb_text_id(column: str) -> str:
    number = f"TRY_CAST({column} AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN CAST({number} AS INTEGER) END"


def _duckdb_text_time(column: str) -> str:
    shape = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
    return f"CASE WHEN regexp_matches({column}, '{shape}') THEN TRY_CAST({column} AS TIMESTAMP) END"


def _duckdb_text_measure(column: str) -> str:
    return f"CAST({column} AS DECIMAL(18,4))"


# Reference SQL (DuckDB) for staging the all-text export, view taxi_trips_text, without
# load_datetime. Its measures hold numeric text only, so a plain cast states them.
STAGING_TEXT_SQL = f"""
SELECT {_duckdb_text_id("VendorID")} AS vendor_id,
       {_duckdb_text_time("tpep_pickup_datetime")} AS tpep_pickup_datetime,
       {_duckdb_text_time("tpep_dropoff_datetime")} AS tpep_dropoff_datetime,
       {_duckdb_text_measure("passenger_count")} AS passenger_count,
       {_duckdb_text_measure("trip_distance")} AS trip_distance,
       {_duckdb_text_measure("RatecodeID")} AS ratecode_id,
       store_and_fwd_flag,
       {_duckdb_text_id("PULocationID")} AS pickup_location_id,
       {_duckdb_text_id("DOLocationID")} AS dropoff_location_id,
       {_duckdb_text_id("payment_type")} AS payment_type_id,
       {_duckdb_text_measure("fare_amount")} AS fare_amount,
       {_duckdb_text_measure("extra")} AS extra,
       {_duckdb_text_measure("mta_tax")} AS mta_tax,
       {_duckdb_text_measure("tip_amount")} AS tip_amount,
       {_duckdb_text_measure("tolls_amount")} AS tolls_amount,
       {_duckdb_text_measure("improvement_surcharge")} AS improvement_surcharge,
       {_duckdb_text_measure("total_amount")} AS total_amount,
       CAST(NULL AS DECIMAL(18,4)) AS congestion_surcharge,
       {_duckdb_text_measure("airport_fee")} AS airport_fee,
       'taxi_trips_text.parquet' AS source_file
FROM taxi_trips_text
"""

RAW_TRIP_COUNT_SQL = """
SELECT 'taxi_trips_raw.parquet' AS source_file, COUNT(*) AS raw_rows FROM taxi_trips_raw
UNION ALL SELECT 'taxi_trips_text.parquet', COUNT(*) FROM taxi_trips_text
"""

STAGED_FILES_SQL = f"({STAGING_RAW_SQL}) UNION ALL ({STAGING_TEXT_SQL})"

STAGING_NULL_PROFILE_SQL = f"""
WITH s AS ({STAGED_FILES_SQL}),
u AS (
    UNPIVOT (SELECT source_file, {", ".join(f"CAST({c} IS NULL AS INTEGER) AS {c}" for c in CONFORMED_COLUMNS)} FROM s)
    ON {", ".join(CONFORMED_COLUMNS)} INTO NAME column_name VALUE is_null
)
SELECT source_file, column_name, CAST(SUM(is_null) AS BIGINT) AS null_count, COUNT(*) AS row_count,
       CAST(SUM(is_null) AS DOUBLE) / COUNT(*) AS null_share
FROM u GROUP BY source_file, column_name
"""


def _values(rows) -> str:
    return ", ".join("(" + ", ".join(f"'{v}'" for v in row) + ")" for row in rows)


# Reference SQL (DuckDB): each file's columns against the staging columns. Where two file
# columns feed one target, the earlier one maps and the later one is dropped.
TRIP_FILE_SCHEMA_CHECK_SQL = f"""
WITH cols AS (
    SELECT 'taxi_trips_raw.parquet' AS source_file, column_name, ROW_NUMBER() OVER () AS pos
    FROM (DESCRIBE taxi_trips_raw)
    UNION ALL
    SELECT 'taxi_trips_text.parquet', column_name, ROW_NUMBER() OVER () FROM (DESCRIBE taxi_trips_text)
),
renames(src, tgt) AS (VALUES {_values(SOURCE_RENAMES.items())}),
targets(tgt) AS (VALUES {_values((c,) for c in CONFORMED_COLUMNS)}),
fed AS (
    SELECT c.source_file, c.column_name, c.pos, t.tgt,
           ROW_NUMBER() OVER (PARTITION BY c.source_file, t.tgt ORDER BY c.pos) AS nth
    FROM cols c
    LEFT JOIN renames r ON c.column_name = r.src
    LEFT JOIN targets t ON t.tgt = COALESCE(r.tgt, c.column_name)
),
files AS (SELECT DISTINCT source_file FROM cols)
SELECT source_file, column_name, tgt AS target_name, 'mapped' AS status FROM fed WHERE tgt IS NOT NULL AND nth = 1
UNION ALL
SELECT source_file, column_name, NULL, 'dropped' FROM fed WHERE tgt IS NULL OR nth > 1
UNION ALL
SELECT f.source_file, NULL, t.tgt, 'missing' FROM files f CROSS JOIN targets t
WHERE NOT EXISTS (SELECT 1 FROM fed WHERE fed.source_file = f.source_file AND fed.tgt = t.tgt)
"""
