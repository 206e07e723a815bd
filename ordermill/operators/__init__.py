"""Reusable DataFrame operators: lookups, deduplication, top-k and quality rules."""

from pyspark.sql import DataFrame

from ordermill.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's reliable checkpoint folder and read it back.

    For an aggregate that a query reads twice (a filter against its own maximum
    or total): without it, each reader would scan and shuffle the source again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
