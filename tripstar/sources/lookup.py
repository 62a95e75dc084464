"""Reading the zone lookup, as CSV or Parquet, and tolerating a missing lookup file."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.text import null_tokens
from tripstar.schema import LOOKUP_RENAMES, LOOKUP_SCHEMA, NA_TOKENS


def _read_any(spark: SparkSession, path: str) -> DataFrame:
    if path.lower().endswith(".csv"):
        # Header binding by name; every value arrives as text and is typed below.
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return spark.read.parquet(path)


def conform_lookup(df: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Rename and keep the four lookup columns; text equal to a missing-value token becomes NULL.

    A missing column fails. Every other text value is kept byte for byte.
    """
    missing = [c for c in LOOKUP_RENAMES if c not in df.columns]
    if missing:
        raise ValueError(f"zone lookup lacks columns: {missing}")
    cols = []
    for source, target in LOOKUP_RENAMES.items():
        c = F.col(f"`{source}`")
        if target == "location_id":
            cols.append(c.cast("int").alias(target))
        else:
            cols.append(null_tokens(c.cast("string"), tokens).alias(target))
    return df.select(*cols)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The lookup as the warehouse load reads it. A missing file fails."""
    return conform_lookup(_read_any(spark, path))


def read_optional_zone_lookup(spark: SparkSession, path: str | None) -> DataFrame:
    """The lookup, or an empty typed lookup when no file exists at path, so the load goes on."""
    if path is None:
        return spark.createDataFrame([], LOOKUP_SCHEMA)
    try:
        df = _read_any(spark, path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], LOOKUP_SCHEMA)
        raise
    return conform_lookup(df)


def _token_list_sql() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


# Reference SQL (DuckDB) for the lookup load over the zone_lookup table.
ZONE_LOOKUP_LOAD_SQL = f"""
SELECT CAST(LocationID AS INTEGER) AS location_id,
       CASE WHEN Borough IN ({_token_list_sql()}) THEN NULL ELSE Borough END AS borough,
       CASE WHEN Zone IN ({_token_list_sql()}) THEN NULL ELSE Zone END AS zone,
       CASE WHEN service_zone IN ({_token_list_sql()}) THEN NULL ELSE service_zone END AS service_zone
FROM zone_lookup
"""
