"""Helpers the operators share: input columns, written intermediate tables, Arrow slices."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tripstar.session import shared_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """df less the columns that an operator is about to add, whatever the case of their names."""
    taken = {n.lower() for n in names}
    return df.select(*[df[c] for c in df.columns if c.lower() not in taken])


def with_fields(df: DataFrame, fields: list[StructField]) -> StructType:
    return StructType([*df.schema.fields, *fields])


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about `most_bytes` of one text column, so that long texts don't pile up."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > most_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


#: Whether Spark deletes a query's shuffle files at its end, instead of when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables written to the shared checkpoint folder, where every executor finds them again."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/llm-{uuid.uuid4().hex}"
        self.count = 0

    def write(self, df: DataFrame) -> DataFrame:
        """df as a table; the shuffle files behind it go as soon as it is written."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, table: DataFrame) -> None:
        """Delete a table that this object wrote and nothing reads any more."""
        for file in table.inputFiles()[:1]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(file).getParent()
            if path.getParent().getName() == self.folder.rsplit("/", 1)[1]:
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
