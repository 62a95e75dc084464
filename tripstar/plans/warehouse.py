"""Publishing warehouse tables safely: folders written once, an append-only publish log, catalog names.

Every write goes to a new folder under the warehouse root and is never touched again.
A table becomes live only when a publish appends one small Parquet file naming its
folders to the publish log; a load publishes all of its tables in one such append.
A job that fails before publishing therefore leaves the previous tables live and
readable, and a rerun simply writes new folders. Readers resolve each table to the
folders of its latest publish.

A table may be live in several folders. Adding rows publishes the old folders and a new one;
replacing one partition publishes the others as they are. Publishing an earlier load's
folders again returns the warehouse to that load.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.plans.catalog import CatalogNames
from tripstar.session import delete_folder, list_folders, run_id, shared_dir

LOG = "_published"
# Upper bound on rows per written file of a partitioned table (a few hundred MB of trips).
MAX_RECORDS_PER_FILE = 5_000_000
# Stored trips take about 40% less room than with Parquet's usual snappy, in the same time.
COMPRESSION = "zstd"
LOG_SCHEMA = (
    "run_id string, table_name string, path string, schema_json string, published_at timestamp_ntz, "
    "load_id string, previous_load string"
)
# The folder level, and catalog column, that tells which write a row came from.
WRITE_KEY = "load_id"


def path_key(spark: SparkSession, path: str) -> str:
    """A short name for a folder, the same however and from wherever its path is written."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    full = hadoop.Path(path)
    if full.toUri().getScheme() is None:
        full = hadoop.FileSystem.get(spark._jsc.hadoopConfiguration()).makeQualified(full)
    return hashlib.sha1(full.toString().encode()).hexdigest()[:12]


@dataclass(frozen=True)
class Load:
    """One load as published: its tables' folders, and the load that was current before it."""

    load_id: str
    previous: str | None
    paths: Mapping[str, list[str]]


class NoEarlierLoad(LookupError):
    """There is no earlier load to return to; nothing was changed."""


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.names = CatalogNames(spark, f"trips_{path_key(spark, self.root)}", self.root)
        self._schemas: dict[str, T.StructType] = {}
        self._written: list[str] = []

    @classmethod
    def for_source(cls, spark: SparkSession, source: str, purpose: str = "warehouse") -> "Warehouse":
        """The warehouse of one source folder and purpose, under the session's shared folder."""
        return cls(spark, f"{shared_dir(spark)}/{purpose}/{path_key(spark, source)}")

    # ------------------------------------------------------------------ writing

    def new_path(self, name: str) -> str:
        return f"{self.root}/{name}/{WRITE_KEY}={run_id()}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        clustered: bool = False,
        in_place: bool = False,
        rows_per_file: int = MAX_RECORDS_PER_FILE,
    ) -> str:
        """Write df to a fresh folder for table `name` and return the folder.

        Without a partition column the rows are rebalanced so adaptive execution sizes
        the files. With one, rows are rebalanced by it (adaptive execution splits a
        skewed value over several tasks), sorted by it and `sort_by` within each task,
        and written one folder per value, so a filter on the column reads only its
        folders and the sort keys give tight min/max statistics for skipping. With
        `clustered`, df is already spread evenly over tasks: each task sorts its own rows
        and writes one file per partition value it holds, without another shuffle. With
        `in_place`, each task writes its rows as they are (a map-only write of a scan).
        Files of a partitioned table hold at most `rows_per_file` rows; 0 sets no bound.
        """
        path = self.new_path(name)
        self._written.append(path)
        self._schemas[path] = df.schema
        if in_place:
            df.write.parquet(path, compression=COMPRESSION)
        elif partition_by is None:
            df.hint("rebalance").write.parquet(path, compression=COMPRESSION)
        else:
            out = df if clustered else df.hint("rebalance", partition_by)
            out = out.sortWithinPartitions(partition_by, *sort_by)
            writer = out.write.option("maxRecordsPerFile", rows_per_file).partitionBy(partition_by)
            writer.parquet(path, compression=COMPRESSION)
        return path

    # ------------------------------------------------------------------ publishing

    def publish(self, versions: Mapping[str, str | Sequence[str]], load: Load | bool = False) -> None:
        """Make the given folders live, all in one append to the publish log.

        `load` marks the tables as one load that can be returned to: True for a new one, or the
        earlier load whose folders become live again.
        """
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rid = run_id()
        if load is True:
            loads = self.loads()
            load = Load(rid, loads[-1].load_id if loads else None, {})
        mark = (load.load_id, load.previous) if load else (None, None)
        folders = {name: [p] if isinstance(p, str) else list(p) for name, p in versions.items()}
        rows = [
            (rid, name, path, self._schema_of(path).json(), stamp, *mark) for name, paths in folders.items() for path in paths
        ]
        log = self.spark.createDataFrame(rows, LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/{LOG}")
        self.show(folders)

    def show(self, folders: Mapping[str, Sequence[str]]) -> None:
        """Point the catalog names of these tables at their folders."""
        for name, paths in folders.items():
            parts = [(self._values(p), p) for p in self._partitions(paths)]
            # An empty write of a partitioned table has no partitions to show.
            keys = max((list(values) for values, _ in parts), key=len)
            shown = [(values, p) for values, p in parts if len(values) == len(keys)]
            self.names.show(name, self._schema_of(paths[0]), keys, shown)
        if {"fact_trips", "dim_date"} <= set(folders):
            self.names.show_report()

    def _partitions(self, paths: Iterable[str]) -> list[str]:
        """The folders that hold files: date folders of a partitioned table, else the paths themselves."""
        out = []
        for path in paths:
            out += [p for p in list_folders(self.spark, path) if "=" in p.rsplit("/", 1)[-1]] or [path]
        return out

    def _values(self, path: str) -> dict[str, str]:
        """The partition values that a folder's path under the root spells out."""
        return dict(part.split("=", 1) for part in path.removeprefix(self.root).split("/") if "=" in part)

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/{LOG}")

    def _logged(self, query: Callable[[DataFrame], DataFrame]) -> list[T.Row]:
        """Rows of a query over the publish log; none if nothing was published yet."""
        try:
            return query(self._log()).collect()
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def _schema_of(self, path: str) -> T.StructType:
        if path not in self._schemas:
            self.current_paths()
        return self._schemas[path]

    def current_paths(self) -> dict[str, list[str]]:
        """Table name to live folders."""
        publish = F.struct(F.collect_list("path").alias("paths"), F.first("schema_json").alias("schema_json"))
        rows = self._logged(
            lambda log: log.groupBy("table_name", "run_id")
            .agg(publish.alias("v"))
            .groupBy("table_name")
            .agg(F.max_by("v", "run_id").alias("v"))
        )
        for r in rows:
            schema = T.StructType.fromJson(json.loads(r["v"]["schema_json"]))
            for path in r["v"]["paths"]:
                self._schemas.setdefault(path, schema)
        return {r["table_name"]: sorted(r["v"]["paths"]) for r in rows}

    def read_path(self, path: str | Sequence[str], name: str | None = None) -> DataFrame:
        """Read written folders of one table with the schema they were written with (empty ones included)."""
        paths = [path] if isinstance(path, str) else list(path)
        schema = self._schema_of(paths[0])
        base = paths[0].split(f"/{WRITE_KEY}=")[0]
        reader = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(WRITE_KEY, T.StringType())]))
        return reader.option("basePath", base).parquet(*paths).select(*schema.fieldNames())

    def table(self, name: str) -> DataFrame:
        paths = self.current_paths()
        if name not in paths:
            raise KeyError(f"table {name} has not been published under {self.root}")
        return self.read_path(paths[name], name)

    def replace(self, name: str, df: DataFrame, **write_options) -> DataFrame:
        """Write, publish and read back one table."""
        path = self.write(name, df, **write_options)
        self.publish({name: path})
        return self.read_path(path, name)

    def insert(self, name: str, df: DataFrame, **write_options) -> DataFrame:
        """Append df's rows to a published table by column name; columns that df lacks become NULL.

        Earlier rows are neither read nor rewritten. An unknown column fails before anything
        is written.
        """
        paths = self.current_paths()[name]
        schema = self._schema_of(paths[0])
        unknown = set(df.columns) - set(schema.fieldNames())
        if unknown:
            raise ValueError(f"{name} has no column {', '.join(sorted(unknown))}")
        given = set(df.columns)
        rows = df.select(
            *[(F.col(f"`{f.name}`") if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
        path = self.write(name, rows, **write_options)
        self._schemas[path] = schema
        self.publish({name: [*paths, path]})
        return self.read_path([*paths, path], name)

    def without_partitions(self, paths: Sequence[str], column: str, dropped: Callable[[str], bool]) -> list[str]:
        """The folders that hold the rows of `paths` but for the partitions whose value is dropped.

        Only folder names are read. A folder without any dropped partition stays as it is.
        """
        kept = []
        for path in paths:
            parts = self._partitions([path])
            left = [p for p in parts if column not in self._values(p) or not dropped(self._values(p)[column])]
            for p in left:
                self._schemas[p] = self._schema_of(path)
            kept += [path] if len(left) == len(parts) else left
        return kept

    # ------------------------------------------------------------------ earlier loads

    def loads(self) -> list[Load]:
        """All loads in the order in which they last became current."""
        rows = self._logged(lambda log: log.where(F.col("load_id").isNotNull()))
        for r in rows:
            self._schemas.setdefault(r["path"], T.StructType.fromJson(json.loads(r["schema_json"])))
        by_run: dict[str, list[T.Row]] = {}
        for r in sorted(rows, key=lambda r: (r["run_id"], r["path"])):
            by_run.setdefault(r["run_id"], []).append(r)
        out: dict[str, Load] = {}
        for published in by_run.values():
            paths: dict[str, list[str]] = {}
            for r in published:
                paths.setdefault(r["table_name"], []).append(r["path"])
            out.pop(published[0]["load_id"], None)
            out[published[0]["load_id"]] = Load(published[0]["load_id"], published[0]["previous_load"], paths)
        return list(out.values())

    def restore_previous(self) -> Load:
        """Make the load before the current one live again, all of its tables in one publish."""
        loads = {load.load_id: load for load in self.loads()}
        current = list(loads.values())[-1] if loads else None
        earlier = loads.get(current.previous) if current else None
        if earlier is None or not all(self._exists(p) for ps in earlier.paths.values() for p in ps):
            raise NoEarlierLoad(f"no earlier load to return to under {self.root}")
        self.publish(earlier.paths, earlier)
        return earlier

    def _exists(self, path: str) -> bool:
        file = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return file.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(file)

    def remove_old_loads(self, keep: int) -> list[str]:
        """Delete what only loads older than the `keep` newest ones use; returns the deleted folders.

        Folders that a failed load left behind go too. The live tables always stay. Only folders
        that this object wrote are deleted, and none that it is about to publish may be waiting.
        """
        loads = self.loads()
        newest = sorted(loads, key=lambda load: load.load_id)[-max(keep, 1) :]
        used = {p for load in newest for paths in load.paths.values() for p in paths}
        used |= {p for paths in self.current_paths().values() for p in paths}
        tables = {name for load in loads for name in load.paths}
        removed = []
        for folder in self._written:
            if folder in used or folder.removeprefix(f"{self.root}/").split("/")[0] not in tables:
                continue
            # A load that reads some partitions of the folder keeps those.
            parts = self._partitions([folder]) if any(p.startswith(f"{folder}/") for p in used) else [folder]
            removed += [part for part in parts if part not in used]
        for part in removed:
            delete_folder(self.spark, part)
        self._written = [p for p in self._written if p not in removed]
        return removed
