"""Session settings and shared storage locations.

Jobs that write (snapshots, warehouse tables, stream state) put their output
under one shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir`` (it must be visible to every executor); a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry. They are advice for whoever
# builds the session; library functions leave them as they are in a running session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ordermill",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    then registered as its checkpoint folder too. A cluster session without the
    setting is an error: a machine-local folder would lose data with its node.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            # Named in the settings but not yet given to the context: checkpoint() needs both.
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="ordermill-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    base = shared_dir(spark)
    path = f"{base}/{label}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file://"):
        os.makedirs(path.replace("file://", ""), exist_ok=True)
    return path


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """The rows of ``df``, computed once and written to a new folder under the shared folder.

    Whatever reads the result starts from the files, so neither a lost executor
    nor a second use repeats the work before them.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{label}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Python workers get at most ``rows`` rows at a time from jobs that start inside this block.

    Whole texts are large: by default up to 64 MB of them are held at once, by both
    Spark and the worker. The session has its own setting back afterwards.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows if int(before) <= 0 else min(rows, int(before)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
