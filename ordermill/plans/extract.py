"""Extract-and-load of the customer table into the warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermill.schemas import DDL
from ordermill.session import run_dir
from ordermill.sinks.tables import append_by_position, create_table
from ordermill.tables import tables_of

ACCOUNT_COLUMNS = ["c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal",
                   "c_mktsegment", "c_comment"]


def extract_to_warehouse(spark: SparkSession, extracted: DataFrame, table: str) -> DataFrame:
    """Append the extracted rows into ``table`` by column position; returns the rows appended."""
    append_by_position(extracted.select(ACCOUNT_COLUMNS), table)
    return extracted.select(ACCOUNT_COLUMNS)


def accounts_to_warehouse(spark: SparkSession, source, table: str | None = None,
                          location: str | None = None) -> DataFrame:
    """Extract the customer table (read with its declared schema) and append it to a warehouse table.

    The source here is the stored extract of the operational table; a live
    database is read with :func:`ordermill.sources.database.read_database`.
    Without ``table``, a new warehouse table is declared under the shared
    folder. Returns the rows of this run.
    """
    extracted = tables_of(spark, source).account
    if table is None:
        table = f"warehouse_account_{uuid.uuid4().hex[:12]}"
        create_table(spark, table, DDL["account"], location or f"{run_dir(spark, 'warehouse')}/account")
    return extract_to_warehouse(spark, extracted, table)
