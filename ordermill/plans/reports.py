"""Eighteen business reports over the order warehouse, modelled on TPC-H Q1-Q18.

Several deliberately differ from the TPC-H specification; each docstring states
what is computed. Money is summed exactly in decimals and shown as double.
Date windows are half-open unless a docstring says otherwise. ``LIKE``
patterns ignore ASCII case. Each report has a DuckDB statement of the same
result (``*_SQL``) that the test suite runs as an independent check.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions import exact_mean, net_price, shift_date, year_text
from ordermill.operators import materialize
from ordermill.operators.topk import top_k
from ordermill.tables import Tables, tables_of

D = "double"


def _nations_in_region(t: Tables, region: str) -> DataFrame:
    """The nations of one region. A subset of the nation table, so it shares that
    table's checked size bound and is broadcast wherever it is joined."""
    regions = t.trade_region.where(F.col("r_name") == region).select("r_regionkey")
    return t.broadcast_lookup(t.trade_nation.join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left_semi"))


def pricing_summary(spark: SparkSession, source, as_of: str = "1998-12-01", days: int = 90) -> DataFrame:
    """Totals and means of lines shipped on or before ``as_of - days``, per return flag and status."""
    t = tables_of(spark, source)
    lines = t.order_line.where(F.col("l_shipdate") <= shift_date(as_of, f"-{days} day"))
    net = net_price()
    return (
        lines.groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.sum("l_extendedprice").cast(D).alias("sum_extendedprice"),
            F.sum("l_quantity").cast(D).alias("sum_quantity"),
            F.sum(net).cast(D).alias("sum_discountedprice"),
            F.sum(net * (F.lit(1) + F.col("l_tax"))).cast(D).alias("sum_discounted_with_tax"),
            exact_mean("l_quantity").alias("avg_quantity"),
            exact_mean("l_extendedprice").alias("avg_extprice"),
            exact_mean("l_discount").alias("avg_discount"),
            F.count(F.lit(1)).alias("count_order"),
        )
        .orderBy("l_returnflag", "l_linestatus")
    )


PRICING_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus,
       CAST(SUM(l_extendedprice) AS DOUBLE) AS sum_extendedprice,
       CAST(SUM(l_quantity) AS DOUBLE) AS sum_quantity,
       CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS sum_discountedprice,
       CAST(SUM(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS DOUBLE) AS sum_discounted_with_tax,
       CAST(SUM(l_quantity) AS DOUBLE) / COUNT(l_quantity) AS avg_quantity,
       CAST(SUM(l_extendedprice) AS DOUBLE) / COUNT(l_extendedprice) AS avg_extprice,
       CAST(SUM(l_discount) AS DOUBLE) / COUNT(l_discount) AS avg_discount,
       COUNT(*) AS count_order
FROM order_line
WHERE l_shipdate <= DATE '1998-12-01' - INTERVAL 90 DAY
GROUP BY l_returnflag, l_linestatus
ORDER BY l_returnflag, l_linestatus
"""


def min_cost_supplier(spark: SparkSession, source, region: str = "EUROPE") -> DataFrame:
    """Offers, from any region, priced at the single lowest supply cost among ``region``'s sellers.

    The lowest cost is one number over all parts; no size, type or row limit applies.
    """
    t = tables_of(spark, source)
    region_sellers = t.seller.join(
        _nations_in_region(t, region), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi"
    )
    lowest = (
        t.partsupp.join(region_sellers, F.col("ps_suppkey") == F.col("s_suppkey"), "left_semi")
        .agg(F.min("ps_supplycost").alias("lowest_cost"))
    )
    offers = t.partsupp.where(F.col("ps_supplycost") == lowest.scalar())
    # Nations with their region: bounded by the nation and region tables' checked sizes.
    nations = t.broadcast_lookup(t.trade_nation.join(t.trade_region, F.col("n_regionkey") == F.col("r_regionkey")))
    return (
        offers.join(t.product, F.col("ps_partkey") == F.col("p_partkey"))
        .join(t.seller, F.col("ps_suppkey") == F.col("s_suppkey"))
        .join(nations, F.col("s_nationkey") == F.col("n_nationkey"))
        .select(
            F.col("s_acctbal").alias("acc_balance"), "s_name", F.col("n_name").alias("nation"),
            "p_partkey", "p_mfgr", "s_address", "s_phone", "s_comment",
        )
        .orderBy(F.desc("acc_balance"), "nation", "s_name", "p_partkey")
    )


MIN_COST_SUPPLIER_SQL = """
WITH lowest AS (
  SELECT MIN(ps_supplycost) AS c FROM partsupp
  JOIN seller ON ps_suppkey = s_suppkey
  JOIN trade_nation ON s_nationkey = n_nationkey
  JOIN trade_region ON n_regionkey = r_regionkey
  WHERE r_name = 'EUROPE')
SELECT s_acctbal AS acc_balance, s_name, n_name AS nation, p_partkey, p_mfgr, s_address, s_phone, s_comment
FROM partsupp JOIN product ON ps_partkey = p_partkey
JOIN seller ON ps_suppkey = s_suppkey
JOIN trade_nation ON s_nationkey = n_nationkey
JOIN trade_region ON n_regionkey = r_regionkey
WHERE ps_supplycost = (SELECT c FROM lowest)
ORDER BY acc_balance DESC, nation, s_name, p_partkey
"""


def shipping_priority(spark: SparkSession, source, segment: str = "BUILDING",
                      day: str = "1995-03-15") -> DataFrame:
    """Revenue per order of ``segment`` customers, ordered before ``day`` and shipped after it."""
    t = tables_of(spark, source)
    d = shift_date(day)
    customers = t.account.where(F.col("c_mktsegment") == segment).select("c_custkey")
    orders = t.purchase_order.where(F.col("o_orderdate") < d).join(
        customers, F.col("o_custkey") == F.col("c_custkey"), "left_semi"
    )
    lines = t.order_line.where(F.col("l_shipdate") > d)
    return (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_orderkey", "o_orderdate", "o_shippriority")
        .agg(F.sum(net_price()).cast(D).alias("revenue"))
        .select("o_shippriority", "revenue", "l_orderkey", "o_orderdate")
        .orderBy(F.desc("revenue"), "o_orderdate", "l_orderkey")
    )


SHIPPING_PRIORITY_SQL = """
SELECT o_shippriority, CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue,
       l_orderkey, o_orderdate
FROM account JOIN purchase_order ON c_custkey = o_custkey JOIN order_line ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'BUILDING' AND o_orderdate < DATE '1995-03-15' AND l_shipdate > DATE '1995-03-15'
GROUP BY l_orderkey, o_orderdate, o_shippriority
ORDER BY revenue DESC, o_orderdate, l_orderkey
"""


def order_priority(spark: SparkSession, source, start: str = "1993-07-01") -> DataFrame:
    """Orders of one quarter with a line shipped after its commit date, counted per priority."""
    t = tables_of(spark, source)
    late = t.order_line.where(F.col("l_shipdate") > F.col("l_commitdate")).select("l_orderkey")
    orders = t.purchase_order.where(
        (F.col("o_orderdate") >= shift_date(start)) & (F.col("o_orderdate") < shift_date(start, "+3 month"))
    )
    return (
        orders.join(late, F.col("o_orderkey") == F.col("l_orderkey"), "left_semi")
        .groupBy("o_orderpriority")
        .agg(F.count(F.lit(1)).alias("count_orders"))
        .select("count_orders", "o_orderpriority")
        .orderBy(F.asc_nulls_last("o_orderpriority"))
    )


ORDER_PRIORITY_SQL = """
SELECT COUNT(*) AS count_orders, o_orderpriority FROM purchase_order
WHERE o_orderdate >= DATE '1993-07-01' AND o_orderdate < DATE '1993-10-01'
  AND EXISTS (SELECT 1 FROM order_line WHERE l_orderkey = o_orderkey AND l_shipdate > l_commitdate)
GROUP BY o_orderpriority ORDER BY o_orderpriority NULLS LAST
"""


def nation_revenue(spark: SparkSession, source, region: str = "ASIA", start: str = "1994-01-01") -> DataFrame:
    """Revenue per customer nation of ``region`` for one year, times the nation's seller count.

    Sellers are matched on nation only, not on the line, so each nation's
    revenue is multiplied by how many sellers it has; nations without sellers
    drop out. Revenue is aggregated per nation before that multiplication
    instead of joining every line to every seller of its nation.
    """
    t = tables_of(spark, source)
    nations = _nations_in_region(t, region).select("n_nationkey", "n_name")
    orders = t.purchase_order.where(
        (F.col("o_orderdate") >= shift_date(start)) & (F.col("o_orderdate") < shift_date(start, "+1 year"))
    ).select("o_orderkey", "o_custkey")
    customers = t.account.join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left_semi")
    base = (
        t.order_line.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .groupBy("c_nationkey")
        .agg(F.sum(net_price()).alias("base"))
    )
    sellers = (t.seller.join(nations, F.col("s_nationkey") == F.col("n_nationkey"), "left_semi")
               .groupBy("s_nationkey").agg(F.count(F.lit(1)).alias("sellers")))
    return (
        base.join(sellers, F.col("c_nationkey") == F.col("s_nationkey"))
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
        .select("n_name", (F.col("base") * F.col("sellers")).cast(D).alias("revenue"))
        .orderBy(F.desc("revenue"), "n_name")
    )


NATION_REVENUE_SQL = """
SELECT n_name, CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue
FROM account JOIN purchase_order ON c_custkey = o_custkey
JOIN order_line ON l_orderkey = o_orderkey
JOIN seller ON c_nationkey = s_nationkey
JOIN trade_nation ON s_nationkey = n_nationkey
JOIN trade_region ON n_regionkey = r_regionkey
WHERE r_name = 'ASIA' AND o_orderdate >= DATE '1994-01-01' AND o_orderdate < DATE '1995-01-01'
GROUP BY n_name ORDER BY revenue DESC, n_name
"""


def revenue_forecast(spark: SparkSession, source, start: str = "1994-01-01", discount: str = "0.06",
                     quantity: int = 24) -> DataFrame:
    """Revenue added by dropping discounts within ``discount +- 0.01`` (inclusive, exact) for one year."""
    t = tables_of(spark, source)
    d = Decimal(str(discount))
    lo, hi = F.lit(d - Decimal("0.01")), F.lit(d + Decimal("0.01"))
    lines = t.order_line.where(
        (F.col("l_shipdate") >= shift_date(start))
        & (F.col("l_shipdate") < shift_date(start, "+1 year"))
        & F.col("l_discount").between(lo, hi)
        & (F.col("l_quantity") < F.lit(quantity))
    )
    return lines.agg(F.sum(F.col("l_extendedprice") * F.col("l_discount")).cast(D).alias("revenue_increase"))


REVENUE_FORECAST_SQL = """
SELECT CAST(SUM(l_extendedprice * l_discount) AS DOUBLE) AS revenue_increase FROM order_line
WHERE l_shipdate >= DATE '1994-01-01' AND l_shipdate < DATE '1995-01-01'
  AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24
"""


def volume_shipping(spark: SparkSession, source, a: str = "FRANCE", b: str = "GERMANY") -> DataFrame:
    """Revenue shipped between nations ``a`` and ``b``, both ways, per ship year 1995-1996."""
    t = tables_of(spark, source)
    pair = t.trade_nation.where(F.col("n_name").isin(a, b))
    sellers = t.seller.join(pair, F.col("s_nationkey") == F.col("n_nationkey")).select(
        "s_suppkey", F.col("n_name").alias("s_nation"))
    customers = t.account.join(pair, F.col("c_nationkey") == F.col("n_nationkey")).select(
        "c_custkey", F.col("n_name").alias("c_nation"))
    lines = t.order_line.where(F.col("l_shipdate").between(shift_date("1995-01-01"), shift_date("1996-12-31")))
    return (
        lines.join(sellers, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(t.purchase_order, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .where(((F.col("s_nation") == a) & (F.col("c_nation") == b))
               | ((F.col("s_nation") == b) & (F.col("c_nation") == a)))
        .groupBy("s_nation", "c_nation", year_text("l_shipdate").alias("l_year"))
        .agg(F.sum(net_price()).cast(D).alias("revenue"))
        .orderBy("s_nation", "c_nation", "l_year")
    )


VOLUME_SHIPPING_SQL = """
SELECT n1.n_name AS s_nation, n2.n_name AS c_nation, strftime(l_shipdate, '%Y') AS l_year,
       CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue
FROM order_line JOIN seller ON l_suppkey = s_suppkey JOIN purchase_order ON l_orderkey = o_orderkey
JOIN account ON o_custkey = c_custkey
JOIN trade_nation n1 ON s_nationkey = n1.n_nationkey JOIN trade_nation n2 ON c_nationkey = n2.n_nationkey
WHERE ((n1.n_name = 'FRANCE' AND n2.n_name = 'GERMANY') OR (n1.n_name = 'GERMANY' AND n2.n_name = 'FRANCE'))
  AND l_shipdate BETWEEN DATE '1995-01-01' AND DATE '1996-12-31'
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def market_share(spark: SparkSession, source, nation: str = "BRAZIL", region: str = "AMERICA",
                 p_type: str = "ECONOMY ANODIZED STEEL") -> DataFrame:
    """Per order year 1995-1996, ``nation``'s sellers' share of ``p_type`` revenue sold into ``region``.

    Lines whose seller, or whose seller's nation, is missing count nowhere.
    """
    t = tables_of(spark, source)
    parts = t.product.where(F.col("p_type") == p_type).select("p_partkey")
    customers = t.account.join(
        _nations_in_region(t, region), F.col("c_nationkey") == F.col("n_nationkey"), "left_semi"
    ).select("c_custkey")
    orders = t.purchase_order.where(
        F.col("o_orderdate").between(shift_date("1995-01-01"), shift_date("1996-12-31"))
    ).select("o_orderkey", "o_custkey", "o_orderdate")
    sellers = t.seller.join(t.trade_nation, F.col("s_nationkey") == F.col("n_nationkey")).select("s_suppkey", "n_name")
    net = net_price()
    return (
        t.order_line.join(parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi")
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customers, F.col("o_custkey") == F.col("c_custkey"), "left_semi")
        .join(sellers, F.col("l_suppkey") == F.col("s_suppkey"))
        .groupBy(year_text("o_orderdate").alias("o_year"))
        .agg(
            F.sum(F.when(F.col("n_name") == nation, net).otherwise(F.lit(0))).alias("home"),
            F.sum(net).alias("total"),
        )
        .select(F.try_divide(F.col("home").cast(D), F.col("total").cast(D)).alias("mkt_share"), "o_year")
        .orderBy("o_year")
    )


MARKET_SHARE_SQL = """
SELECT CASE WHEN SUM(net) = 0 THEN NULL
            ELSE CAST(SUM(CASE WHEN s_nation = 'BRAZIL' THEN net ELSE 0 END) AS DOUBLE) / CAST(SUM(net) AS DOUBLE)
       END AS mkt_share, o_year
FROM (
  SELECT strftime(o_orderdate, '%Y') AS o_year, l_extendedprice * (1 - l_discount) AS net,
         (SELECT n_name FROM seller JOIN trade_nation ON s_nationkey = n_nationkey WHERE s_suppkey = l_suppkey) AS s_nation
  FROM order_line JOIN product ON l_partkey = p_partkey
  JOIN purchase_order ON l_orderkey = o_orderkey JOIN account ON o_custkey = c_custkey
  JOIN trade_nation n ON c_nationkey = n.n_nationkey JOIN trade_region ON n.n_regionkey = r_regionkey
  WHERE r_name = 'AMERICA' AND p_type = 'ECONOMY ANODIZED STEEL'
    AND o_orderdate BETWEEN DATE '1995-01-01' AND DATE '1996-12-31') x
WHERE s_nation IS NOT NULL
GROUP BY o_year ORDER BY o_year
"""


def domestic_profit(spark: SparkSession, source, pattern: str = "%green%") -> DataFrame:
    """Profit per nation and order year on matching parts, only where customer and seller share a nation."""
    t = tables_of(spark, source)
    parts = t.product.where(F.col("p_name").ilike(pattern)).select("p_partkey")
    profit = net_price() - F.col("ps_supplycost") * F.col("l_quantity")
    return (
        t.order_line.join(parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi")
        .join(t.partsupp, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")))
        .join(t.seller.select("s_suppkey", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey"))
        .join(t.purchase_order.select("o_orderkey", "o_custkey", "o_orderdate"),
              F.col("l_orderkey") == F.col("o_orderkey"))
        .join(t.account.select("c_custkey", "c_nationkey"),
              (F.col("o_custkey") == F.col("c_custkey")) & (F.col("c_nationkey") == F.col("s_nationkey")))
        .join(t.trade_nation, F.col("s_nationkey") == F.col("n_nationkey"))
        .groupBy(F.col("n_name").alias("nation"), year_text("o_orderdate").alias("o_year"))
        .agg(F.sum(profit).cast(D).alias("sum_profit"))
        .select("sum_profit", "o_year", "nation")
        .orderBy("nation", F.desc("o_year"))
    )


DOMESTIC_PROFIT_SQL = """
SELECT CAST(SUM(l_extendedprice * (1 - l_discount) - ps_supplycost * l_quantity) AS DOUBLE) AS sum_profit,
       strftime(o_orderdate, '%Y') AS o_year, n_name AS nation
FROM order_line JOIN product ON l_partkey = p_partkey
JOIN partsupp ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
JOIN seller ON l_suppkey = s_suppkey JOIN purchase_order ON l_orderkey = o_orderkey
JOIN account ON o_custkey = c_custkey JOIN trade_nation ON s_nationkey = n_nationkey
WHERE p_name ILIKE '%green%' AND c_nationkey = s_nationkey
GROUP BY nation, o_year ORDER BY nation, o_year DESC
"""


def returned_items(spark: SparkSession, source, start: str = "1993-10-01", k: int = 20) -> DataFrame:
    """Top ``k`` customer groups by revenue lost to returned lines ordered in ``(start, start + 3 months]``.

    Groups are the customer's descriptive columns, not the customer key.
    """
    t = tables_of(spark, source)
    orders = t.purchase_order.where(
        (F.col("o_orderdate") > shift_date(start)) & (F.col("o_orderdate") <= shift_date(start, "+3 month"))
    ).select("o_orderkey", "o_custkey")
    keys = ["c_name", "c_acctbal", "c_phone", "n_name", "c_address", "c_comment"]
    per_order = (
        t.order_line.where(F.col("l_returnflag") == "R")
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("o_custkey").agg(F.sum(net_price()).alias("lost"))
    )
    grouped = (
        per_order.join(t.account, F.col("o_custkey") == F.col("c_custkey"))
        .join(t.trade_nation, F.col("c_nationkey") == F.col("n_nationkey"))
        .groupBy(*keys).agg(F.sum("lost").cast(D).alias("lost_revenue"))
    )
    ranked = top_k(grouped, k, [F.desc("lost_revenue"), *[F.asc(c) for c in keys]])
    return ranked.select("c_name", "c_address", "n_name", "c_phone", "c_acctbal", "c_comment", "lost_revenue")


RETURNED_ITEMS_SQL = """
SELECT c_name, c_address, n_name, c_phone, c_acctbal, c_comment,
       CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS lost_revenue
FROM order_line JOIN purchase_order ON l_orderkey = o_orderkey JOIN account ON o_custkey = c_custkey
JOIN trade_nation ON c_nationkey = n_nationkey
WHERE l_returnflag = 'R' AND o_orderdate > DATE '1993-10-01' AND o_orderdate <= DATE '1994-01-01'
GROUP BY c_name, c_acctbal, c_phone, n_name, c_address, c_comment
ORDER BY lost_revenue DESC, c_name, c_acctbal, c_phone, n_name, c_address, c_comment LIMIT 20
"""


def important_stock(spark: SparkSession, source, nation: str = "GERMANY", fraction: str = "0.0001",
                    k: int = 10) -> DataFrame:
    """Top ``k`` parts whose stock value at ``nation``'s sellers exceeds ``fraction`` of the nation's total."""
    t = tables_of(spark, source)
    sellers = t.seller.join(
        t.trade_nation.where(F.col("n_name") == nation), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi"
    )
    offers = t.partsupp.join(sellers, F.col("ps_suppkey") == F.col("s_suppkey"), "left_semi").withColumn(
        "value", F.col("ps_availqty") * F.col("ps_supplycost"))
    # The per-part values are read twice (their total, then the filter): computed once.
    per_part = materialize(offers.groupBy("ps_partkey").agg(F.sum("value").alias("part_value")))
    total = per_part.agg(F.sum("part_value")).scalar()
    kept = per_part.where(F.col("part_value") > total * F.lit(Decimal(str(fraction))))
    ranked = top_k(kept, k, [F.desc("part_value"), F.asc("ps_partkey")])
    return ranked.select("ps_partkey", F.col("part_value").cast(D).alias("part_value"))


IMPORTANT_STOCK_SQL = """
WITH offers AS (
  SELECT ps_partkey, ps_availqty * ps_supplycost AS value FROM partsupp
  JOIN seller ON ps_suppkey = s_suppkey JOIN trade_nation ON s_nationkey = n_nationkey
  WHERE n_name = 'GERMANY')
SELECT ps_partkey, CAST(SUM(value) AS DOUBLE) AS part_value FROM offers GROUP BY ps_partkey
HAVING SUM(value) > (SELECT SUM(value) FROM offers) * 0.0001
ORDER BY SUM(value) DESC, ps_partkey LIMIT 10
"""


def shipping_modes(spark: SparkSession, source, modes: Sequence[str] = ("MAIL", "SHIP"),
                   start: str = "1994-01-01") -> DataFrame:
    """Lines received late in one year per ship mode, split by high and low order priority."""
    t = tables_of(spark, source)
    lines = t.order_line.where(
        F.col("l_shipmode").isin(*modes)
        & (F.col("l_commitdate") < F.col("l_receiptdate"))
        & (F.col("l_shipdate") < F.col("l_commitdate"))
        & (F.col("l_receiptdate") >= shift_date(start))
        & (F.col("l_receiptdate") < shift_date(start, "+1 year"))
    )
    high = F.col("o_orderpriority").isin("1-URGENT", "2-HIGH")
    return (
        lines.join(t.purchase_order.select("o_orderkey", "o_orderpriority"), F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_shipmode")
        .agg(
            F.count_if(high).alias("high_line"),
            F.count_if(F.col("o_orderpriority").isNotNull() & ~high).alias("low_line"),
        )
    )


SHIPPING_MODES_SQL = """
SELECT l_shipmode,
       COUNT(*) FILTER (WHERE o_orderpriority IN ('1-URGENT', '2-HIGH')) AS high_line,
       COUNT(*) FILTER (WHERE o_orderpriority IS NOT NULL AND o_orderpriority NOT IN ('1-URGENT', '2-HIGH')) AS low_line
FROM order_line JOIN purchase_order ON l_orderkey = o_orderkey
WHERE l_shipmode IN ('MAIL', 'SHIP') AND l_commitdate < l_receiptdate AND l_shipdate < l_commitdate
  AND l_receiptdate >= DATE '1994-01-01' AND l_receiptdate < DATE '1995-01-01'
GROUP BY l_shipmode
"""


def customer_distribution(spark: SparkSession, source, exclude: str = "%special%requests%") -> DataFrame:
    """Histogram of customers by their number of orders whose comment is present and not like ``exclude``.

    Orders are counted per customer first, then joined to every account, so
    accounts without orders land in the zero bucket.
    """
    t = tables_of(spark, source)
    counted = (
        t.purchase_order.where(F.col("o_comment").isNotNull() & ~F.col("o_comment").ilike(exclude))
        .groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n"))
    )
    per_customer = t.account.select("c_custkey").join(
        counted, F.col("c_custkey") == F.col("o_custkey"), "left"
    ).select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("c_count"))
    return (
        per_customer.groupBy("c_count").agg(F.count(F.lit(1)).alias("c_dist"))
        .orderBy(F.desc("c_count"), F.desc("c_dist"))
    )


CUSTOMER_DISTRIBUTION_SQL = """
SELECT c_count, COUNT(*) AS c_dist FROM (
  SELECT c_custkey, COUNT(o_orderkey) AS c_count FROM account LEFT JOIN purchase_order
    ON c_custkey = o_custkey AND o_comment IS NOT NULL AND o_comment NOT ILIKE '%special%requests%'
  GROUP BY c_custkey) c
GROUP BY c_count ORDER BY c_count DESC, c_dist DESC
"""


def promotion_effect(spark: SparkSession, source, start: str = "1995-09-01") -> DataFrame:
    """Percentage of revenue shipped in ``(start, start + 1 month]`` that came from ``PROMO%`` types."""
    t = tables_of(spark, source)
    lines = t.order_line.where(
        (F.col("l_shipdate") > shift_date(start)) & (F.col("l_shipdate") <= shift_date(start, "+1 month"))
    )
    net = net_price()
    joined = lines.join(t.product.select("p_partkey", "p_type"), F.col("l_partkey") == F.col("p_partkey"))
    return joined.agg(
        F.try_divide(
            F.lit(100.0) * F.sum(F.when(F.col("p_type").ilike("PROMO%"), net).otherwise(F.lit(0))).cast(D),
            F.sum(net).cast(D),
        ).alias("promo_revenue")
    )


PROMOTION_EFFECT_SQL = """
SELECT CASE WHEN SUM(l_extendedprice * (1 - l_discount)) = 0 THEN NULL ELSE
  100.0 * CAST(SUM(CASE WHEN p_type ILIKE 'PROMO%' THEN l_extendedprice * (1 - l_discount) ELSE 0 END) AS DOUBLE)
  / CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) END AS promo_revenue
FROM order_line JOIN product ON l_partkey = p_partkey
WHERE l_shipdate > DATE '1995-09-01' AND l_shipdate <= DATE '1995-10-01'
"""


def top_supplier(spark: SparkSession, source, start: str = "1996-01-01") -> DataFrame:
    """Every seller tied for the highest revenue shipped in ``(start, start + 3 months]`` (exact decimals)."""
    t = tables_of(spark, source)
    # Revenue per seller is read twice (its maximum, then the filter): computed once.
    revenue = materialize(
        t.order_line.where(
            (F.col("l_shipdate") > shift_date(start)) & (F.col("l_shipdate") <= shift_date(start, "+3 month"))
        )
        .groupBy("l_suppkey").agg(F.sum(net_price()).alias("total_revenue"))
    )
    best = revenue.where(F.col("total_revenue") == revenue.agg(F.max("total_revenue")).scalar())
    return (
        t.seller.join(best, F.col("s_suppkey") == F.col("l_suppkey"))
        .select("s_suppkey", "s_name", "s_address", F.col("total_revenue").cast(D).alias("total_revenue"))
        .orderBy("s_suppkey")
    )


TOP_SUPPLIER_SQL = """
WITH revenue AS (
  SELECT l_suppkey, SUM(l_extendedprice * (1 - l_discount)) AS total FROM order_line
  WHERE l_shipdate > DATE '1996-01-01' AND l_shipdate <= DATE '1996-04-01' GROUP BY l_suppkey)
SELECT s_suppkey, s_name, s_address, CAST(total AS DOUBLE) AS total_revenue
FROM seller JOIN revenue ON s_suppkey = l_suppkey
WHERE total = (SELECT MAX(total) FROM revenue) ORDER BY s_suppkey
"""


def part_supplier_counts(spark: SparkSession, source, sizes: Sequence[int] = (49, 14, 23, 45, 19, 3, 36, 9),
                         brand: str = "Brand#45", type_pattern: str = "MEDIUM POLISHED%") -> DataFrame:
    """Distinct acceptable sellers per brand, type and size, excluding sellers with complaints."""
    t = tables_of(spark, source)
    parts = t.product.where(
        (F.col("p_brand") != brand) & ~F.col("p_type").ilike(type_pattern) & F.col("p_size").isin(*sizes)
    ).select("p_partkey", "p_brand", "p_type", "p_size")
    complaints = t.seller.where(F.col("s_comment").ilike("%Customer%Complaints%")).select("s_suppkey")
    return (
        t.partsupp.select("ps_partkey", "ps_suppkey")
        .join(complaints, F.col("ps_suppkey") == F.col("s_suppkey"), "left_anti")
        .join(parts, F.col("ps_partkey") == F.col("p_partkey"))
        .groupBy("p_brand", "p_type", "p_size")
        .agg(F.count_distinct("ps_suppkey").alias("supplier_cnt"))
        .orderBy(F.desc("supplier_cnt"), "p_brand", "p_type", "p_size")
    )


PART_SUPPLIER_COUNTS_SQL = """
SELECT p_brand, p_type, p_size, COUNT(DISTINCT ps_suppkey) AS supplier_cnt
FROM partsupp JOIN product ON p_partkey = ps_partkey
WHERE p_brand <> 'Brand#45' AND p_type NOT ILIKE 'MEDIUM POLISHED%' AND p_size IN (49, 14, 23, 45, 19, 3, 36, 9)
  AND ps_suppkey NOT IN (SELECT s_suppkey FROM seller WHERE s_comment ILIKE '%Customer%Complaints%')
GROUP BY p_brand, p_type, p_size ORDER BY supplier_cnt DESC, p_brand, p_type, p_size
"""


def small_quantity_revenue(spark: SparkSession, source, brand: str = "Brand#23",
                           container: str = "MED BOX") -> DataFrame:
    """Yearly revenue (over 7 years) of lines below 20% of their part's mean quantity, for one brand and container.

    Lines are first summed per part and quantity, which leaves few rows of even
    the most frequent part. The comparison ``q < 0.2 * sum / n`` is evaluated
    exactly as ``5 * q * n < sum``.
    """
    t = tables_of(spark, source)
    parts = t.product.where((F.col("p_brand") == brand) & (F.col("p_container") == container)).select("p_partkey")
    by_quantity = (
        t.order_line.join(parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi")
        .groupBy("l_partkey", "l_quantity").agg(F.count(F.lit(1)).alias("lines"), F.sum("l_extendedprice").alias("price"))
    )
    part = Window.partitionBy("l_partkey")
    small = by_quantity.select(
        "l_quantity", "price", F.sum("lines").over(part).alias("qty_n"),
        F.sum(F.col("l_quantity") * F.col("lines")).over(part).alias("qty_sum"),
    ).where(F.lit(5) * F.col("l_quantity") * F.col("qty_n") < F.col("qty_sum"))
    return small.agg((F.sum("price").cast(D) / F.lit(7.0)).alias("avg_yearly"))


SMALL_QUANTITY_REVENUE_SQL = """
WITH lines AS (SELECT l_partkey, l_quantity, l_extendedprice FROM order_line JOIN product ON l_partkey = p_partkey
               WHERE p_brand = 'Brand#23' AND p_container = 'MED BOX')
SELECT CAST(SUM(l_extendedprice) AS DOUBLE) / 7.0 AS avg_yearly FROM lines l
WHERE l_quantity < 0.2 * (SELECT AVG(l_quantity) FROM lines i WHERE i.l_partkey = l.l_partkey)
"""


def large_orders(spark: SparkSession, source, min_qty: int = 300, k: int = 100) -> DataFrame:
    """The ``k`` cheapest orders whose total line quantity exceeds ``min_qty``.

    Line quantities are summed per order before the join, so only qualifying
    orders meet the order and customer tables.
    """
    t = tables_of(spark, source)
    big = (
        t.order_line.groupBy("l_orderkey").agg(F.sum("l_quantity").alias("qty"))
        .where(F.col("qty") > F.lit(min_qty))
    )
    joined = (
        big.join(t.purchase_order, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(t.account, F.col("o_custkey") == F.col("c_custkey"))
    )
    ranked = top_k(joined, k, [F.asc("o_totalprice"), F.asc("o_orderdate"), F.asc("o_orderkey")])
    return ranked.select("c_custkey", "c_name", "o_orderkey", "o_orderdate", "o_totalprice",
                         F.col("qty").cast(D).alias("qty"))


LARGE_ORDERS_SQL = """
SELECT c_custkey, c_name, o_orderkey, o_orderdate, o_totalprice, CAST(qty AS DOUBLE) AS qty
FROM (SELECT l_orderkey, SUM(l_quantity) AS qty FROM order_line GROUP BY l_orderkey HAVING SUM(l_quantity) > 300) q
JOIN purchase_order ON l_orderkey = o_orderkey JOIN account ON o_custkey = c_custkey
ORDER BY o_totalprice, o_orderdate, o_orderkey LIMIT 100
"""


# Brand, containers, quantities and largest size of each kind of goods; bounds are inclusive.
DISCOUNTED_GOODS = [
    ("Brand#12", ["SM CASE", "SM BOX", "SM PACK", "SM PKG"], (1, 11), 5),
    ("Brand#23", ["MED BAG", "MED BOX", "MED PKG", "MED PACK"], (10, 20), 10),
    ("Brand#34", ["LG CASE", "LG BOX", "LG PACK", "LG PKG"], (20, 30), 15),
]


def discounted_revenue(spark: SparkSession, source) -> DataFrame:
    """Revenue from air-shipped, personally delivered lines of three kinds of goods; NULL if there are none."""
    t = tables_of(spark, source)
    wanted = F.lit(False)
    for brand, containers, quantities, size in DISCOUNTED_GOODS:
        wanted |= ((F.col("p_brand") == brand) & F.col("p_container").isin(containers)
                   & F.col("l_quantity").between(*quantities) & F.col("p_size").between(1, size))
    lines = t.order_line.where(F.col("l_shipmode").isin("AIR", "REG AIR") & (F.col("l_shipinstruct") == "DELIVER IN PERSON"))
    return (lines.join(t.product, (F.col("l_partkey") == F.col("p_partkey")) & wanted)
            .agg(F.sum(net_price()).cast(D).alias("revenue")))


DISCOUNTED_REVENUE_SQL = """
SELECT CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue FROM order_line JOIN product ON l_partkey = p_partkey
WHERE l_shipmode IN ('AIR', 'REG AIR') AND l_shipinstruct = 'DELIVER IN PERSON' AND (
  (p_brand = 'Brand#12' AND p_container IN ('SM CASE', 'SM BOX', 'SM PACK', 'SM PKG')
   AND l_quantity BETWEEN 1 AND 11 AND p_size BETWEEN 1 AND 5)
  OR (p_brand = 'Brand#23' AND p_container IN ('MED BAG', 'MED BOX', 'MED PKG', 'MED PACK')
      AND l_quantity BETWEEN 10 AND 20 AND p_size BETWEEN 1 AND 10)
  OR (p_brand = 'Brand#34' AND p_container IN ('LG CASE', 'LG BOX', 'LG PACK', 'LG PKG')
      AND l_quantity BETWEEN 20 AND 30 AND p_size BETWEEN 1 AND 15))
"""


def _sellers_of_nation(t: Tables, nation: str) -> DataFrame:
    nations = t.broadcast_lookup(t.trade_nation.where(F.col("n_name") == nation))
    return t.seller.join(nations, F.col("s_nationkey") == F.col("n_nationkey"), "left_semi")


def excess_stock_suppliers(spark: SparkSession, source, prefix: str = "forest", nation: str = "CANADA",
                           start: str = "1994-01-01") -> DataFrame:
    """Sellers of ``nation`` with more stock of a part than half of what they shipped of it in the year from ``start``.

    Only parts whose name begins with ``prefix`` (in any case) count, and only offers that shipped in that year.
    """
    t = tables_of(spark, source)
    parts = t.product.where(F.col("p_name").ilike(f"{prefix}%")).select("p_partkey")
    first = F.lit(start).cast("date")
    shipped = (t.order_line.where((F.col("l_shipdate") >= first) & (F.col("l_shipdate") < F.add_months(first, 12)))
               .groupBy("l_partkey", "l_suppkey").agg(F.sum("l_quantity").alias("shipped")))
    excess = (t.partsupp.join(parts, F.col("ps_partkey") == F.col("p_partkey"), "left_semi")
              .join(shipped, (F.col("ps_partkey") == F.col("l_partkey")) & (F.col("ps_suppkey") == F.col("l_suppkey")))
              .where(2 * F.col("ps_availqty") > F.col("shipped")))
    return (_sellers_of_nation(t, nation).join(excess, F.col("s_suppkey") == F.col("ps_suppkey"), "left_semi")
            .select("s_suppkey", "s_name", "s_address").orderBy("s_name", "s_suppkey"))


EXCESS_STOCK_SUPPLIERS_SQL = """
SELECT s_suppkey, s_name, s_address FROM seller JOIN trade_nation ON s_nationkey = n_nationkey
WHERE n_name = 'CANADA' AND s_suppkey IN (
  SELECT ps_suppkey FROM partsupp WHERE ps_partkey IN (SELECT p_partkey FROM product WHERE p_name ILIKE 'forest%')
    AND ps_availqty > (SELECT 0.5 * SUM(l_quantity) FROM order_line WHERE l_partkey = ps_partkey AND l_suppkey = ps_suppkey
                       AND l_shipdate >= DATE '1994-01-01' AND l_shipdate < DATE '1995-01-01'))
ORDER BY s_name, s_suppkey
"""


def waiting_suppliers(spark: SparkSession, source, nation: str = "SAUDI ARABIA") -> DataFrame:
    """Sellers of ``nation`` that alone were late in finished orders with several sellers, with their late lines.

    One aggregation over the lines tells both: an order has several sellers if
    the smallest and greatest differ, and one late seller if those of the late lines agree.
    """
    t = tables_of(spark, source)
    late_seller = F.when(F.col("l_receiptdate") > F.col("l_commitdate"), F.col("l_suppkey"))
    waited = (
        t.order_line.groupBy("l_orderkey")
        .agg(F.min("l_suppkey").alias("least"), F.max("l_suppkey").alias("greatest"), F.min(late_seller).alias("late"),
             F.max(late_seller).alias("last_late"), F.count(late_seller).alias("late_lines"))
        .where((F.col("least") != F.col("greatest")) & (F.col("late") == F.col("last_late")))
    )
    finished = t.purchase_order.where(F.col("o_orderstatus") == "F")
    per_seller = (waited.join(finished, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
                  .groupBy("late").agg(F.sum("late_lines").alias("numwait")))
    return (_sellers_of_nation(t, nation).join(per_seller, F.col("s_suppkey") == F.col("late"))
            .select("s_suppkey", "s_name", "numwait").orderBy(F.desc("numwait"), "s_name", "s_suppkey"))


WAITING_SUPPLIERS_SQL = """
SELECT s_suppkey, s_name, COUNT(*) AS numwait FROM seller JOIN trade_nation ON s_nationkey = n_nationkey
JOIN order_line l ON s_suppkey = l.l_suppkey JOIN purchase_order ON l.l_orderkey = o_orderkey
WHERE n_name = 'SAUDI ARABIA' AND o_orderstatus = 'F' AND l.l_receiptdate > l.l_commitdate
  AND EXISTS (SELECT 1 FROM order_line o WHERE o.l_orderkey = l.l_orderkey AND o.l_suppkey <> l.l_suppkey)
  AND NOT EXISTS (SELECT 1 FROM order_line o WHERE o.l_orderkey = l.l_orderkey AND o.l_suppkey <> l.l_suppkey
                  AND o.l_receiptdate > o.l_commitdate)
GROUP BY s_suppkey, s_name ORDER BY numwait DESC, s_name, s_suppkey
"""


def dormant_customers(spark: SparkSession, source,
                      codes: Sequence[str] = ("13", "31", "23", "29", "30", "18", "17")) -> DataFrame:
    """Customers without orders whose balance exceeds the mean positive one, per telephone country code.

    The mean covers accounts of the given codes; ``balance > sum / n`` is evaluated as ``balance * n > sum``.
    """
    t = tables_of(spark, source)
    accounts = t.account.withColumn("cntrycode", F.substring("c_phone", 1, 2)).where(F.col("cntrycode").isin(*codes))
    positive = accounts.where(F.col("c_acctbal") > 0)
    rich = accounts.where(F.col("c_acctbal") * positive.agg(F.count(F.lit(1))).scalar() > positive.agg(F.sum("c_acctbal")).scalar())
    return (rich.join(t.purchase_order, F.col("c_custkey") == F.col("o_custkey"), "left_anti")
            .groupBy("cntrycode").agg(F.count(F.lit(1)).alias("numcust"), F.sum("c_acctbal").alias("totacctbal"))
            .orderBy("cntrycode"))


DORMANT_CUSTOMERS_SQL = """
WITH a AS (SELECT substr(c_phone, 1, 2) AS cntrycode, c_acctbal, c_custkey FROM account
           WHERE substr(c_phone, 1, 2) IN ('13', '31', '23', '29', '30', '18', '17'))
SELECT cntrycode, COUNT(*) AS numcust, SUM(c_acctbal) AS totacctbal FROM a
WHERE c_acctbal > (SELECT AVG(c_acctbal) FROM a WHERE c_acctbal > 0)
  AND NOT EXISTS (SELECT 1 FROM purchase_order WHERE o_custkey = c_custkey)
GROUP BY cntrycode ORDER BY cntrycode
"""
