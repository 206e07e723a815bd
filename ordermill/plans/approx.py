"""Cheap estimates for very large tables: quantiles, heavy hitters and distinct counts.

Each estimate is a single aggregation whose per-task state is bounded
(quantile summaries, HyperLogLog sketches), combined map-side, so the cost
does not grow with group sizes and hot groups stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.plans.marts import orders_with_customer
from ordermill.tables import tables_of

QUANTILES = [0.25, 0.5, 0.75, 0.99]


def order_price_quantiles(spark: SparkSession, source, accuracy: int = 10_000) -> DataFrame:
    """Per order priority (NULL its own group): order count and approximate price quartiles and p99.

    ``percentile_approx`` returns actual prices whose rank is within
    ``orders / accuracy`` of the exact rank.
    """
    orders = tables_of(spark, source).purchase_order
    q = F.percentile_approx("o_totalprice", QUANTILES, accuracy)
    out = orders.groupBy("o_orderpriority").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select("o_orderpriority", "orders",
                      *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def heavy_hitter_parts(spark: SparkSession, source, share: float = 0.01) -> DataFrame:
    """Parts carrying at least ``share`` of all order lines, with their line counts.

    Counts per part are combined map-side, so the shuffle carries one partial
    count per part and task, however hot a part is, and only parts over the
    threshold leave the final aggregation. The line total behind the threshold
    is a row count, which parquet answers from its footers without reading data.
    """
    lines = tables_of(spark, source).order_line
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= total * F.lit(share))


def part_month_distincts(spark: SparkSession, source, lg_config_k: int = 14) -> DataFrame:
    """The part-month mart's distinct counts estimated with HyperLogLog sketches; ``order_count`` exact.

    The sketches (Apache DataSketches HLL, relative error about
    ``1.04 / sqrt(2 ** lg_config_k)``, 0.8% by default) start as short lists and
    grow only with a group's cardinality, so the many small part-month groups
    stay cheap and are counted almost exactly, while large groups never hold
    more than ``2 ** lg_config_k`` registers per task.
    """
    t = tables_of(spark, source)
    lines = (
        t.order_line.select("l_orderkey", "l_partkey", "l_suppkey")
        .join(orders_with_customer(t), F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .join(t.product.select("p_partkey", F.col("p_name").alias("part_name")),
              F.col("l_partkey") == F.col("p_partkey"), "left")
        .join(t.seller.select("s_suppkey", F.col("s_name").alias("supplier_name")),
              F.col("l_suppkey") == F.col("s_suppkey"), "left")
    )
    def estimate(c: str):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)), F.lit(0)).cast("bigint")

    return lines.groupBy(F.month("o_orderdate").alias("month"), "part_name").agg(
        F.count(F.lit(1)).alias("order_count"),
        estimate("o_orderkey").alias("unique_orders"),
        estimate("customer_name").alias("unique_customers"),
        estimate("supplier_name").alias("unique_suppliers"),
    )
