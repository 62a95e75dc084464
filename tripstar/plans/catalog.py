"""Lasting catalog names for a warehouse: schemas staging, dwh and mart.

Each published table keeps one name that any session on the catalog can read, whatever folders
hold it at the time. Its catalog partitions name exactly those folders, and sessions look the
partitions up at every read, so no reader keeps an older version. The report view is written
once and follows the tables.

Schema names carry a prefix of the warehouse, so two warehouses never share a name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstar.plans.star import DAILY_REPORT_VIEW_SQL

STAGING_TABLE = "stg_yellow_taxi_trips"
REPORT_VIEW = "v_daily_taxi_report"
LAYERS = ["staging", "dwh", "mart"]

#: One folder of a table: its partition values, and where it lies.
Folder = tuple[Mapping[str, str], str]


class CatalogNames:
    """The three schemas of one warehouse and the objects in them."""

    def __init__(self, spark: SparkSession, prefix: str, root: str):
        self.spark = spark
        self.prefix = prefix
        self.root = root

    def schema(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def of(self, table: str) -> str:
        """The catalog name of a warehouse table."""
        return f"{self.schema('staging')}.{STAGING_TABLE}" if table == "staging" else f"{self.schema('dwh')}.{table}"

    @property
    def report(self) -> str:
        return f"{self.schema('mart')}.{REPORT_VIEW}"

    def show(self, table: str, schema: StructType, partition_by: Sequence[str], folders: Sequence[Folder]) -> None:
        """Let the table's name stand for these folders.

        The new contents are prepared under another name, then take over the lasting one, so a
        reader never sees part of them; for an instant between the two the name is absent.
        """
        for layer in LAYERS:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema(layer)} LOCATION '{self.root}/_catalog/{layer}'")
        name = self.of(table)
        types = {f.name: f.dataType.simpleString() for f in schema.fields}
        # Partition columns come last in a catalog table.
        columns = [*[c for c in types if c not in partition_by], *partition_by]
        fields = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)
        keys = ", ".join(f"`{c}`" for c in partition_by)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}_next")
        self.spark.sql(
            f"CREATE TABLE {name}_next ({fields}) USING parquet PARTITIONED BY ({keys}) LOCATION '{self.root}/{table}'"
        )
        if folders:
            parts = [
                "PARTITION (" + ", ".join(f"`{k}` = '{v}'" for k, v in values.items()) + f") LOCATION '{path}'"
                for values, path in folders
            ]
            self.spark.sql(f"ALTER TABLE {name}_next ADD " + " ".join(parts))
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"ALTER TABLE {name}_next RENAME TO {name}")

    def show_report(self) -> None:
        """Define the report view over the lasting names, unless it is there already."""
        if not self.spark.catalog.tableExists(self.report):
            sql = DAILY_REPORT_VIEW_SQL.format(fact=self.of("fact_trips"), dim_date=self.of("dim_date"))
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.report} AS {sql}")

    def contents(self, tables: Sequence[str], session: SparkSession | None = None) -> DataFrame:
        """Layer, name, kind and row count of the given tables and the report, read by name.

        With a session other than the publishing one, this is what other readers find.
        """
        session = session or self.spark
        out = None
        for full in [*map(self.of, tables), self.report]:
            schema, name = full.split(".")
            kind = "view" if session.catalog.getTable(full).tableType == "VIEW" else "table"
            row = session.table(full).agg(
                F.lit(schema.removeprefix(f"{self.prefix}_")).alias("layer"),
                F.lit(name).alias("object_name"),
                F.lit(kind).alias("object_type"),
                F.count(F.lit(1)).cast("long").alias("row_count"),
            )
            out = row if out is None else out.unionByName(row)
        return out
