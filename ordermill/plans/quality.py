"""Data-quality reports over the order tables and the deduplication of order lines."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import quality as q
from ordermill.session import run_dir
from ordermill.tables import tables_of

# Declared keys of the order tables.
DECLARED_KEYS = {
    "account": ["c_custkey"],
    "seller": ["s_suppkey"],
    "product": ["p_partkey"],
    "partsupp": ["ps_partkey", "ps_suppkey"],
    "purchase_order": ["o_orderkey"],
    "order_line": ["l_orderkey", "l_linenumber"],
}

# Columns that must never be null.
REQUIRED_COLUMNS = [
    "c_custkey", "s_suppkey", "p_partkey", "ps_partkey", "ps_suppkey", "o_orderkey", "o_custkey",
    "o_orderdate", "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_shipdate",
]

# References between the order tables: (name, referring table, its columns, referenced table, key columns).
REFERENCES = [
    ("order_line.l_orderkey->purchase_order", "order_line", ["l_orderkey"], "purchase_order", ["o_orderkey"]),
    ("order_line.l_partkey->product", "order_line", ["l_partkey"], "product", ["p_partkey"]),
    ("order_line.l_suppkey->seller", "order_line", ["l_suppkey"], "seller", ["s_suppkey"]),
    ("order_line.(l_partkey,l_suppkey)->partsupp", "order_line", ["l_partkey", "l_suppkey"], "partsupp",
     ["ps_partkey", "ps_suppkey"]),
    ("purchase_order.o_custkey->account", "purchase_order", ["o_custkey"], "account", ["c_custkey"]),
    ("partsupp.ps_partkey->product", "partsupp", ["ps_partkey"], "product", ["p_partkey"]),
    ("partsupp.ps_suppkey->seller", "partsupp", ["ps_suppkey"], "seller", ["s_suppkey"]),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def unique_keys(spark: SparkSession, source) -> DataFrame:
    """Uniqueness of each order table's declared key: rows, violations, PASS/FAIL."""
    t = tables_of(spark, source)
    return _union([q.unique_report(t[name], name, keys) for name, keys in DECLARED_KEYS.items()])


def complete_columns(spark: SparkSession, source) -> DataFrame:
    """Null counts for every column of every order table; required columns with nulls FAIL."""
    t = tables_of(spark, source)
    return _union([q.null_report(t[name], name, REQUIRED_COLUMNS) for name in DECLARED_KEYS])


def referential_integrity(spark: SparkSession, source) -> DataFrame:
    """Rows whose non-null reference matches nothing, per reference; WARN when any."""
    t = tables_of(spark, source)
    frames = []
    for name, src, cols, dst, keys in REFERENCES:
        counts = q.orphan_count(t[src], cols, t[dst], keys)
        frames.append(counts.select(F.lit(name).alias("reference"), "rows", "orphans",
                                    q.status(F.col("orphans"), "WARN").alias("status")))
    return _union(frames)


def value_ranges(spark: SparkSession, source) -> DataFrame:
    """Order-line values outside their allowed range or date order, in one pass."""

    lines = tables_of(spark, source).order_line
    rules = {
        "quantity": (F.col("l_quantity").isNotNull(), ~F.col("l_quantity").between(1, 50)),
        "discount": (F.col("l_discount").isNotNull(),
                     ~F.col("l_discount").between(F.lit(Decimal("0.00")), F.lit(Decimal("0.10")))),
        "tax": (F.col("l_tax").isNotNull(), ~F.col("l_tax").between(F.lit(Decimal("0.00")), F.lit(Decimal("0.08")))),
        "returnflag": (F.col("l_returnflag").isNotNull(), ~F.col("l_returnflag").isin("R", "A", "N")),
        "linestatus": (F.col("l_linestatus").isNotNull(), ~F.col("l_linestatus").isin("O", "F")),
        "receipt_after_ship": (F.col("l_receiptdate").isNotNull() & F.col("l_shipdate").isNotNull(),
                               F.col("l_receiptdate") < F.col("l_shipdate")),
    }
    aggs = []
    for i, (checked, bad) in enumerate(rules.values()):
        aggs += [F.count_if(checked).alias(f"c{i}"), F.count_if(checked & bad).alias(f"v{i}")]
    wide = lines.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"c{i}").alias("checked"), F.col(f"v{i}").alias("violations"))
        for i, name in enumerate(rules)
    ])).alias("r")).select("r.*")
    return stacked.withColumn("status", q.status(F.col("violations")))


def duplicate_lines(spark: SparkSession, source) -> DataFrame:
    """Order-line keys delivered in more than one row: copies and distinct full rows among them."""
    lines = tables_of(spark, source).order_line
    per_row = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("l_orderkey", "l_linenumber")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("copies") > 1)
    )


def dedup_order_lines(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Remove exact repeated order lines (NULLs equal) and write the deduplicated table.

    Returns the written table, read back, so downstream work starts from stored
    rows instead of recomputing the deduplication.
    """
    lines = tables_of(spark, source).order_line
    target = target or f"{run_dir(spark, 'dedup_order_lines')}/order_line"
    lines.distinct().write.mode("errorifexists").parquet(target)
    return spark.read.schema(lines.schema).parquet(target)
