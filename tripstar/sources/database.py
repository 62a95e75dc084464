"""Loading staged rows into an existing relational table over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def truncate_and_load(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Empty the table and bulk-insert every row, keeping the table's definition.

    With `truncate` Spark issues TRUNCATE TABLE instead of dropping and recreating, so
    column types and defaults stay as the database defines them. Each executor task
    inserts its partition in batches over its own connection.
    """
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .mode("overwrite")
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_table(spark, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a relational table back."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
