"""Appends into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_table(spark: SparkSession, name: str, schema: str | StructType, location: str) -> None:
    """Declare a parquet table at ``location`` if it does not exist yet."""
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")


def append_by_position(df: DataFrame, table: str) -> None:
    """Append ``df`` into ``table`` matching columns by position, not by name.

    Values are cast to the table's column types on the way in.
    """
    df.write.insertInto(table, overwrite=False)


def store_as_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Store a query result as a new table at ``location`` and return the stored table."""
    df.write.option("path", location).saveAsTable(name)
    return df.sparkSession.table(name)


def write_bucketed(df: DataFrame, name: str, location: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as a catalog table hashed into ``buckets`` files by ``key``, each sorted by it.

    Two tables bucketed the same way on their join keys are joined without a
    shuffle: every task reads the matching bucket of both sides.
    """
    (df.write.mode("errorifexists").format("parquet").option("path", location)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return df.sparkSession.table(name)
