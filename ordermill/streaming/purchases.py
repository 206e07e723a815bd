"""Streaming deduplication of the purchases feed: each customer's first purchase."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.merge import best_row, merge_into, read_state
from ordermill.schemas import DDL, schema
from ordermill.streaming.runner import file_stream, run_available


def first_purchase_per_customer(spark: SparkSession, landing: str, state: str, checkpoint: str,
                                max_files_per_batch: int | None = None,
                                batch_hook: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Keep, per ``Customer_ID``, the purchase with the lowest ``row_seq`` as rows arrive.

    Each batch adds its customers' first rows to the state table. Keeping the lowest ``row_seq`` is
    idempotent and order-free, so later rows never replace the first one and
    the result equals the batch answer whatever the batch boundaries or restarts.
    """
    first = best_row(["Customer_ID"], ["row_seq"], "min")
    stream = file_stream(spark, landing, DDL["purchase_log"], max_files_per_batch=max_files_per_batch)
    run_available(stream, lambda batch, _: merge_into(spark, state, batch, first), checkpoint, batch_hook)
    return read_state(spark, state, first, schema("purchase_log"))
