"""Extracts from an operational database over JDBC.

A large table is read in parallel by ranges of a numeric key: the key's bounds
are fetched first, then ``numPartitions`` tasks each read one slice, so no
single connection streams the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple:
    """(min, max) of ``column`` in ``table``, computed by the database."""
    query = f"SELECT MIN({column}), MAX({column}) FROM {table}"
    bounds = spark.read.format("jdbc").options(url=url, query=query, **(properties or {})).load().first()
    return bounds[0], bounds[1]


def read_database(spark: SparkSession, url: str, table: str, schema: str | StructType,
                  partition_column: str | None = None, num_partitions: int = 8,
                  properties: dict | None = None) -> DataFrame:
    """Read ``table`` and apply the declared ``schema`` (names and types, in order).

    With ``partition_column`` the read is split into ``num_partitions``
    parallel range scans over that column's bounds.
    """
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
    if partition_column:
        lo, hi = key_bounds(spark, url, table, partition_column, properties)
        if lo is not None:
            reader = reader.options(partitionColumn=partition_column, lowerBound=str(lo), upperBound=str(hi),
                                    numPartitions=str(num_partitions))
    df = reader.load()
    by_name = {c.lower(): c for c in df.columns}
    return df.select([F.col(by_name[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields])


def attach_tables(spark: SparkSession, url: str, tables: list[str], properties: dict | None = None) -> None:
    """Expose another database's tables as temporary views, to join them in place."""
    for t in tables:
        spark.read.format("jdbc").options(url=url, dbtable=t, **(properties or {})).load() \
            .createOrReplaceTempView(t)
