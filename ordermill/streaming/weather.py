"""Streaming daily temperature extremes per station."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.merge import extremes, merge_into, read_state
from ordermill.schemas import DDL
from ordermill.sources.weather import split_valid
from ordermill.streaming.runner import file_stream, run_available, write_batch_partition

RESULT_SCHEMA = "station_id STRING, obs_date DATE, tmax INT, tmin INT"


def daily_extremes(spark: SparkSession, landing: str, state: str, quarantine: str, checkpoint: str,
                   max_files_per_batch: int | None = None,
                   batch_hook: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Largest TMAX and smallest TMIN per station and day from quality-passed observations.

    Lines with unparsable dates go to the quarantine table. Max and min merge
    idempotently, so repeats and replayed batches do not change the result.
    """
    daily = extremes(["station_id", "obs_date"], {"tmax": "max", "tmin": "min"})
    stream = file_stream(spark, landing, DDL["weather_obs"], max_files_per_batch=max_files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed, bad = split_valid(batch)
        write_batch_partition(bad, quarantine, batch_id)
        temps = typed.where(F.col("q_flag").isNull() & F.col("element").isin("TMAX", "TMIN")).select(
            "station_id", "obs_date",
            F.when(F.col("element") == "TMAX", F.col("value")).alias("tmax"),
            F.when(F.col("element") == "TMIN", F.col("value")).alias("tmin"))
        merge_into(spark, state, temps, daily)

    run_available(stream, handle, checkpoint, batch_hook)
    return read_state(spark, state, daily, RESULT_SCHEMA)
