"""Streaming daily shipped revenue from order lines that arrive out of order and repeated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import net_price
from ordermill.operators.merge import best_row, merge_into, read_state
from ordermill.schemas import DDL
from ordermill.streaming.runner import file_stream

RESULT_SCHEMA = "l_shipdate DATE, lines BIGINT, revenue DECIMAL(38,4), batch_id BIGINT"


def daily_revenue(spark: SparkSession, landing: str, state: str, checkpoint: str,
                  max_files_per_batch: int | None = None,
                  batch_hook: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Distinct lines and their revenue per ship date, however late or repeated lines arrive.

    Repeats are removed by Spark's streaming deduplication on order and line
    number, which name a line; its state lives in the checkpoint and remembers
    every line ever seen, as repeats may arrive arbitrarily far apart. The per-day aggregate is
    stateful too; each batch emits the days it changed, and the result table
    keeps the value from the newest batch per day, so a replayed batch rewrites
    the same values. No line is dropped for lateness: there is no watermark.
    """
    newest = best_row(["l_shipdate"], ["batch_id"])
    lines = file_stream(spark, landing, DDL["order_line"], max_files_per_batch=max_files_per_batch)
    per_day = lines.dropDuplicates(["l_orderkey", "l_linenumber"]).groupBy("l_shipdate").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(net_price()).cast("decimal(38,4)").alias("revenue"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, state, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), newest)

    query = (per_day.writeStream.outputMode("update")
             .foreachBatch(lambda b, i: (handle(b, i), batch_hook(b, i) if batch_hook else None))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return read_state(spark, state, newest, RESULT_SCHEMA).select(
        "l_shipdate", "lines", F.col("revenue").cast("double").alias("revenue"))
