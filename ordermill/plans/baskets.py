"""Parts that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import stored
from ordermill.tables import tables_of

# Orders with more parts are not expanded into all their pairs.
MOST_PARTS = 1000


def _pairs(items: DataFrame) -> DataFrame:
    """``part_a``, ``part_b`` and ``orders`` for each two parts of one order."""
    a, b = (items.select("order", F.col("part").alias(name)) for name in ("part_a", "part_b"))
    return a.join(b, "order").where("part_a < part_b").groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("orders"))


def pairs_together(items: DataFrame, min_orders: int, most_parts: int = MOST_PARTS) -> DataFrame:
    """``part_a``, ``part_b`` and ``orders`` for pairs that at least ``min_orders`` orders hold.

    ``items`` have one row for each ``order`` and ``part``. Parts in fewer orders
    form no pairs. A very large order forms none of its own either: it is asked for the
    pairs that other orders hold. What is left are pairs held by large orders
    only, which need parts that enough of these share.
    """
    frequent = items.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders).select("part")
    kept = items.join(frequent, "part")
    sizes = kept.groupBy("order").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1")
    sized = stored(kept.join(sizes, "order"), "order_parts")
    small = stored(_pairs(sized.where(F.col("parts") <= most_parts)), "pairs_of_parts")
    large = sized.where(F.col("parts") > most_parts).select("order", "part")
    if large.isEmpty():
        return small.where(F.col("orders") >= min_orders)

    also = (small.join(large.withColumnRenamed("part", "part_a"), "part_a").join(large.withColumnRenamed("part", "part_b"), ["order", "part_b"])
            .select("part_a", "part_b", F.lit(1).cast("long").alias("orders")))
    shared = large.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders).select("part")
    only_large = _pairs(large.join(shared, "part")).join(small, ["part_a", "part_b"], "left_anti")
    return (small.union(also).union(only_large).groupBy("part_a", "part_b").agg(F.sum("orders").alias("orders"))
            .where(F.col("orders") >= min_orders))


def parts_bought_together(spark: SparkSession, source, min_orders: int = 2) -> DataFrame:
    """Pairs of parts in at least ``min_orders`` orders, and how much more often than by chance they meet.

    A part counts once per order, however many lines name it. ``lift`` is 1 for
    parts that meet as often as independent ones would.
    """
    lines = tables_of(spark, source).order_line
    items = stored(lines.select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part")).distinct(), "order_parts")
    orders = items.agg(F.count_distinct("order")).scalar()
    per_part = items.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    pairs = pairs_together(items, min_orders)
    for side in ("a", "b"):
        pairs = pairs.join(per_part.select(F.col("part").alias(f"part_{side}"), F.col("n").alias(f"orders_{side}")), f"part_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("part_a", "part_b", F.col("orders").alias("orders_both"), "orders_a", "orders_b",
                        (F.col("orders").cast("double") * orders / by_chance).alias("lift"))


PARTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT l_orderkey, l_partkey FROM order_line),
n AS (SELECT l_partkey, count(*) AS n FROM i GROUP BY l_partkey)
SELECT a.l_partkey AS part_a, b.l_partkey AS part_b, count(*) AS orders_both, any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT l_orderkey) FROM i)::DOUBLE / (any_value(na.n) * any_value(nb.n)) AS lift
FROM i a JOIN i b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
JOIN n na ON na.l_partkey = a.l_partkey JOIN n nb ON nb.l_partkey = b.l_partkey
GROUP BY 1, 2 HAVING count(*) >= 2
"""
