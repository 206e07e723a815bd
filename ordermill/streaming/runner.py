"""Running a file stream to completion with a per-batch handler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def file_stream(spark: SparkSession, landing: str, schema: str, fmt: str = "parquet",
                max_files_per_batch: int | None = None, **options) -> DataFrame:
    """A stream of the files arriving in ``landing``, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(landing)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  batch_hook: Callable[[DataFrame, int], None] | None = None) -> None:
    """Process every available file through ``handler(batch, batch_id)`` and stop.

    ``batch_hook`` runs after the handler and before the batch commits; if it
    raises, the run stops and the next run replays that batch.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        # Handlers use a batch more than once.
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()
        if batch_hook:
            batch_hook(batch, batch_id)

    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``path``, replacing an earlier attempt of that batch."""
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))
