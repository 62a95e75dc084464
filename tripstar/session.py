"""Session-level helpers: the shared folder for written tables and checkpoints, and run times."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    When it is unset on a local master (a test or a laptop run), a fresh private folder is
    created and set as the checkpoint directory. On a cluster it must be configured, since
    a machine-local folder is not visible to every executor.
    """
    configured = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripstar-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a reliable directory to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """The folders directly inside one, written the way `folder` is."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(f"{folder}/{s.getPath().getName()}" for s in found if s.isDirectory())


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run wrote and nothing reads any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def drop_checkpoint(df: DataFrame) -> None:
    """Delete the files of a frame that checkpoint() returned, once nothing reads it any more."""
    file = df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if file.isDefined():
        delete_folder(df.sparkSession, file.get())


def run_timestamp() -> dt.datetime:
    """The wall-clock time of this run, read once and shared by every row it writes."""
    return dt.datetime.now()


def run_id(ts: dt.datetime | None = None) -> str:
    """A sortable, unique name for one run's output folders."""
    ts = ts or dt.datetime.now(dt.timezone.utc)
    return f"{ts:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
