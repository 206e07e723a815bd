"""Streaming upsert of exchange listings into the latest-state table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.operators.merge import best_row, merge_into, read_state
from ordermill.schemas import DDL, LISTING_COLUMNS
from ordermill.sources import exchange as ex
from ordermill.streaming.runner import file_stream, run_available, write_batch_partition

LATEST_ORDER = ["updated", "fetched_at", "payload_id"]


def latest_listings(spark: SparkSession, landing: str, state: str, quarantine: str, checkpoint: str,
                    max_files_per_batch: int | None = None,
                    batch_hook: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Per exchange id, the listing with the greatest ``updated`` (then later fetch, higher payload id).

    Unusable payloads go to the quarantine table and do not stop the stream.
    A listing older than the stored one never overwrites it.
    """
    latest = best_row(["id"], LATEST_ORDER)
    stream = file_stream(spark, landing, DDL["exchange_payload"], max_files_per_batch=max_files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(ex.quarantine(batch).select("payload_id", "partition_key", "fetched_at", "reason"),
                              quarantine, batch_id)
        rows = ex.typed_listings(batch, ["payload_id", "fetched_at"])
        merge_into(spark, state, rows, latest)

    run_available(stream, handle, checkpoint, batch_hook)
    state_schema = StructType.fromDDL(
        "id STRING, name STRING, rank BIGINT, percentTotalVolume DOUBLE, volumeUsd DOUBLE, tradingPairs STRING, "
        "socket BOOLEAN, exchangeUrl STRING, updated DOUBLE, payload_id BIGINT, fetched_at TIMESTAMP_NTZ")
    return read_state(spark, state, latest, state_schema).select(*LISTING_COLUMNS, "payload_id")
