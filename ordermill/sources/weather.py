"""Weather observation files: headerless (gzip) CSV with a declared schema.

Lines whose ``obs_date`` is not eight digits forming a real ``yyyyMMdd`` date
go to a quarantine table unchanged; the rest are typed and appended to the
weather table.

:func:`ingest_incremental` loads only files not loaded before. It is a
Structured Streaming query over the landing folder with an available-now
trigger: the stream's checkpoint, stored beside the tables, records which files
each micro-batch read and which batches committed. Every batch writes its rows
into its own ``batch_id`` partition with dynamic overwrite, so a batch replayed
after a stop replaces its partial output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import parse_yyyymmdd
from ordermill.schemas import WEATHER_CSV_DDL
from ordermill.streaming.runner import file_stream, run_available, write_batch_partition

COLUMNS = ["station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time"]


def read_observation_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw observation lines (obs_date still text); gzip files are decompressed by extension."""
    return spark.read.schema(WEATHER_CSV_DDL).options(header="false", mode="PERMISSIVE").csv(path)


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows with a real date, quarantined raw rows)."""
    parsed = raw.withColumn("_date", parse_yyyymmdd("obs_date"))
    typed = parsed.where(F.col("_date").isNotNull()).withColumn("obs_date", F.col("_date")).select(COLUMNS)
    bad = parsed.where(F.col("_date").isNull()).select(COLUMNS)
    return typed, bad


def ingest_files(spark: SparkSession, path: str, table: str, quarantine: str) -> DataFrame:
    """Load the files under ``path``: append typed rows to ``table`` and bad-date lines to ``quarantine``.

    Returns the typed rows of this load (exact repeats kept).
    """
    typed, bad = split_valid(read_observation_files(spark, path))
    bad.write.mode("append").parquet(quarantine)
    typed.write.mode("append").parquet(table)
    return typed


def ingest_incremental(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str,
                       max_files_per_batch: int | None = None,
                       batch_hook: Callable[[DataFrame, int], None] | None = None) -> None:
    """Load every file in ``landing`` not loaded by an earlier run, then stop.

    ``batch_hook(batch, batch_id)`` runs after a batch's rows are written and
    before the batch commits (for metrics or checks); if it raises, the run
    stops and the next run replays that batch.
    """
    stream = file_stream(spark, landing, WEATHER_CSV_DDL, fmt="csv", max_files_per_batch=max_files_per_batch,
                         header="false", mode="PERMISSIVE")

    def load(batch: DataFrame, batch_id: int) -> None:
        typed, bad = split_valid(batch)
        write_batch_partition(typed, table, batch_id)
        write_batch_partition(bad, quarantine, batch_id)

    run_available(stream, load, checkpoint, batch_hook)


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """Rows of a weather table written by :func:`ingest_incremental`."""
    schema = "station_id STRING, obs_date DATE, element STRING, value INT, m_flag STRING, q_flag STRING, " \
             "s_flag STRING, obs_time STRING, batch_id INT"
    return spark.read.schema(schema).parquet(table).select(COLUMNS)
