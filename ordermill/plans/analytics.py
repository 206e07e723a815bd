"""Operational analytics over the order tables: trade flows, delivery performance,
customer rankings, revenue trends, account summaries and per-order list views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions import (array_count, array_filter_above, array_get, exact_mean, month_start,
                                 net_price, quarter_start, strip_unicode_space)
from ordermill.operators.ranking import rank_desc
from ordermill.operators.topk import top_k_per_group
from ordermill.tables import tables_of

D = "double"


def nation_pair_trade_volume(spark: SparkSession, source) -> DataFrame:
    """Shipped revenue and line count per seller nation, customer nation and ship year.

    Orders meet their customers first, so the lines are shuffled for the order
    and the seller only, and are summed map-side into the few nation pairs.
    """
    t = tables_of(spark, source)
    sellers = t.seller.join(t.trade_nation, F.col("s_nationkey") == F.col("n_nationkey")).select(
        "s_suppkey", F.col("n_name").alias("s_nation"))
    customers = t.account.join(t.trade_nation, F.col("c_nationkey") == F.col("n_nationkey")).select(
        "c_custkey", F.col("n_name").alias("c_nation"))
    orders = t.purchase_order.join(customers, F.col("o_custkey") == F.col("c_custkey")).select("o_orderkey", "c_nation")
    return (
        t.order_line.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(sellers, F.col("l_suppkey") == F.col("s_suppkey"))
        .groupBy("s_nation", "c_nation", F.year("l_shipdate").alias("l_year"))
        .agg(F.sum(net_price()).cast(D).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )


NATION_PAIR_TRADE_VOLUME_SQL = """
SELECT sn.n_name AS s_nation, cn.n_name AS c_nation, CAST(year(l_shipdate) AS INTEGER) AS l_year,
       CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue, COUNT(*) AS lines
FROM order_line JOIN purchase_order ON l_orderkey = o_orderkey JOIN account ON o_custkey = c_custkey
JOIN seller ON l_suppkey = s_suppkey JOIN trade_nation sn ON s_nationkey = sn.n_nationkey
JOIN trade_nation cn ON c_nationkey = cn.n_nationkey
GROUP BY 1, 2, 3
"""


def supplier_late_delivery_rate(spark: SparkSession, source) -> DataFrame:
    """Per seller, lines with both dates known and the share received after the commit date."""
    t = tables_of(spark, source)
    per_seller = (
        t.order_line.where(F.col("l_commitdate").isNotNull() & F.col("l_receiptdate").isNotNull())
        .groupBy("l_suppkey")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count_if(F.col("l_receiptdate") > F.col("l_commitdate")).alias("late_lines"))
    )
    return (
        per_seller.join(t.seller, F.col("l_suppkey") == F.col("s_suppkey"))
        .select("s_suppkey", "s_name", "lines", "late_lines",
                (F.col("late_lines").cast(D) / F.col("lines").cast(D)).alias("late_share"))
    )


SUPPLIER_LATE_DELIVERY_RATE_SQL = """
SELECT s_suppkey, s_name, COUNT(*) AS lines, COUNT(*) FILTER (WHERE l_receiptdate > l_commitdate) AS late_lines,
       CAST(COUNT(*) FILTER (WHERE l_receiptdate > l_commitdate) AS DOUBLE) / COUNT(*) AS late_share
FROM order_line JOIN seller ON l_suppkey = s_suppkey
WHERE l_commitdate IS NOT NULL AND l_receiptdate IS NOT NULL
GROUP BY s_suppkey, s_name
"""


def ship_mode_delay_profile(spark: SparkSession, source) -> DataFrame:
    """Transit days and late lines per ship mode and ship year."""
    lines = tables_of(spark, source).order_line.where(
        F.col("l_shipmode").isNotNull() & F.col("l_receiptdate").isNotNull())
    transit = F.datediff("l_receiptdate", "l_shipdate")
    return lines.groupBy("l_shipmode", F.year("l_shipdate").alias("ship_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        exact_mean(transit).alias("avg_transit_days"),
        F.max(transit).alias("max_transit_days"),
        F.count_if(F.col("l_commitdate").isNotNull() & (F.col("l_receiptdate") > F.col("l_commitdate")))
        .alias("late_lines"),
    )


SHIP_MODE_DELAY_PROFILE_SQL = """
SELECT l_shipmode, CAST(year(l_shipdate) AS INTEGER) AS ship_year, COUNT(*) AS lines,
       AVG(l_receiptdate - l_shipdate) AS avg_transit_days, CAST(MAX(l_receiptdate - l_shipdate) AS INTEGER) AS max_transit_days,
       COUNT(*) FILTER (WHERE l_commitdate IS NOT NULL AND l_receiptdate > l_commitdate) AS late_lines
FROM order_line WHERE l_shipmode IS NOT NULL AND l_receiptdate IS NOT NULL
GROUP BY 1, 2
"""


def top_customers_per_nation(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest order revenue in each nation (ties by key)."""
    t = tables_of(spark, source)
    per_order = t.order_line.groupBy("l_orderkey").agg(F.sum(net_price()).alias("rev"))
    per_customer = (
        per_order.join(t.purchase_order.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("o_custkey").agg(F.sum("rev").alias("revenue"))
    )
    ranked_input = (
        per_customer.join(t.account, F.col("o_custkey") == F.col("c_custkey"))
        .join(t.trade_nation, F.col("c_nationkey") == F.col("n_nationkey"))
        .select("n_name", "c_custkey", "c_name", "revenue")
    )
    ranked = top_k_per_group(ranked_input, ["n_name"], [F.desc("revenue"), F.asc("c_custkey")], k)
    return ranked.select("n_name", F.col("rank").cast("int").alias("rank"), "c_custkey", "c_name",
                         F.col("revenue").cast(D).alias("revenue"))


TOP_CUSTOMERS_PER_NATION_SQL = """
SELECT n_name, CAST(rank AS INTEGER) AS rank, c_custkey, c_name, CAST(revenue AS DOUBLE) AS revenue FROM (
  SELECT n_name, c_custkey, c_name, revenue,
         ROW_NUMBER() OVER (PARTITION BY n_name ORDER BY revenue DESC, c_custkey) AS rank
  FROM (SELECT o_custkey, SUM(l_extendedprice * (1 - l_discount)) AS revenue
        FROM order_line JOIN purchase_order ON l_orderkey = o_orderkey GROUP BY o_custkey) r
  JOIN account ON o_custkey = c_custkey JOIN trade_nation ON c_nationkey = n_nationkey) x
WHERE rank <= 10
"""


def returned_revenue_by_month(spark: SparkSession, source) -> DataFrame:
    """Monthly shipped revenue, revenue of returned lines, and the returned share."""
    lines = tables_of(spark, source).order_line
    net = net_price()
    return (
        lines.groupBy(month_start("l_shipdate").alias("month"))
        .agg(F.sum(net).alias("revenue"),
             F.sum(F.when(F.col("l_returnflag") == "R", net).otherwise(F.lit(0))).alias("returned_revenue"))
        .select("month", F.col("revenue").cast(D).alias("revenue"),
                F.col("returned_revenue").cast(D).alias("returned_revenue"),
                F.try_divide(F.col("returned_revenue").cast(D), F.col("revenue").cast(D)).alias("returned_share"))
    )


RETURNED_REVENUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', l_shipdate) AS DATE) AS month,
       CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue,
       CAST(SUM(CASE WHEN l_returnflag = 'R' THEN l_extendedprice * (1 - l_discount) ELSE 0 END) AS DOUBLE) AS returned_revenue,
       CASE WHEN SUM(l_extendedprice * (1 - l_discount)) = 0 THEN NULL ELSE
         CAST(SUM(CASE WHEN l_returnflag = 'R' THEN l_extendedprice * (1 - l_discount) ELSE 0 END) AS DOUBLE)
         / CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) END AS returned_share
FROM order_line GROUP BY 1
"""


def supplier_quarterly_revenue(spark: SparkSession, source) -> DataFrame:
    """Revenue per seller and calendar quarter, with the seller's rank in that quarter (ties share).

    A quarter holds every seller, so the rank is computed by the range-based
    parallel ranking rather than a window that would put a whole quarter in one task.
    """
    lines = tables_of(spark, source).order_line
    per = lines.groupBy("l_suppkey", quarter_start("l_shipdate").alias("quarter")).agg(
        F.sum(net_price()).alias("revenue"))
    ranked = rank_desc(per, "quarter", "revenue")
    return ranked.select("l_suppkey", "quarter", F.col("revenue").cast(D).alias("revenue"), "rank")


SUPPLIER_QUARTERLY_REVENUE_SQL = """
SELECT l_suppkey, quarter, CAST(revenue AS DOUBLE) AS revenue,
       CAST(RANK() OVER (PARTITION BY quarter ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT l_suppkey, CAST(date_trunc('quarter', l_shipdate) AS DATE) AS quarter,
             SUM(l_extendedprice * (1 - l_discount)) AS revenue FROM order_line GROUP BY 1, 2) x
"""


def segment_balance_summary(spark: SparkSession, source) -> DataFrame:
    """Accounts and balances per normalised market segment and nation."""
    t = tables_of(spark, source)
    segment = F.upper(strip_unicode_space("c_mktsegment"))
    return (
        t.account.join(t.trade_nation, F.col("c_nationkey") == F.col("n_nationkey"))
        .groupBy(segment.alias("segment"), "n_name")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_if(F.col("c_acctbal") < 0).alias("negative_accounts"),
            F.sum("c_acctbal").cast("decimal(25,2)").alias("total_acctbal"),
            exact_mean("c_acctbal").alias("avg_acctbal"),
        )
    )


SEGMENT_BALANCE_SUMMARY_SQL = """
SELECT upper(trim(c_mktsegment)) AS segment, n_name, COUNT(*) AS accounts,
       COUNT(*) FILTER (WHERE c_acctbal < 0) AS negative_accounts,
       CAST(SUM(c_acctbal) AS DECIMAL(25,2)) AS total_acctbal, CAST(SUM(c_acctbal) AS DOUBLE) / COUNT(c_acctbal) AS avg_acctbal
FROM account JOIN trade_nation ON c_nationkey = n_nationkey GROUP BY 1, 2
"""


def trim_account_text(spark: SparkSession, source) -> DataFrame:
    """Customer name, address and segment with leading and trailing Unicode white space removed."""
    acc = tables_of(spark, source).account
    return acc.select("c_custkey", *[strip_unicode_space(c).alias(c) for c in ("c_name", "c_address", "c_mktsegment")])


def order_line_arrays(spark: SparkSession, source, index: int = 1, hot_value: int = 50,
                      threshold: int = 3) -> DataFrame:
    """Per order, list views of its distinct lines ordered by line number.

    ``second_qty`` is the quantity at ``index`` (0-based, NULL when absent),
    ``distinct_parts`` the parts in first-appearance order, ``hot_lines`` how
    many quantities equal ``hot_value``, ``big_qtys`` the quantities above
    ``threshold`` in order. Lists are built per order, which is small.
    """
    lines = tables_of(spark, source).order_line
    packed = lines.groupBy("l_orderkey").agg(
        F.array_sort(F.collect_set(F.struct(
            F.col("l_linenumber"), F.col("l_quantity").cast("int").alias("q"), F.col("l_partkey")))).alias("rows"))
    qty = F.transform("rows", lambda r: r["q"])
    parts = F.array_distinct(F.transform("rows", lambda r: r["l_partkey"]))
    return packed.select(
        "l_orderkey",
        array_get(qty, index).alias("second_qty"),
        parts.alias("distinct_parts"),
        array_count(qty, hot_value).alias("hot_lines"),
        array_filter_above(qty, threshold).alias("big_qtys"),
    )


def sample_order_lines_by_mode(spark: SparkSession, source, fraction: float = 0.01,
                               fractions: dict | None = None, seed: int = 17) -> DataFrame:
    """Stratified sample of order lines: ``fraction`` of each ship mode, or a per-mode fraction.

    Every row is kept or dropped by a hash of its contents and the seed, so the
    sample needs no shuffle, is the same on every run and under task retries,
    and takes close to the requested fraction of every mode (NULL mode included).
    """
    lines = tables_of(spark, source).order_line
    u = F.pmod(F.xxhash64(F.lit(seed), *lines.columns), F.lit(1_000_000)) / F.lit(1_000_000.0)
    rate = F.lit(float(fraction))
    for mode, f in (fractions or {}).items():
        rate = F.when(F.col("l_shipmode") == mode, F.lit(float(f))).otherwise(rate)
    return lines.where(u < rate)


def supplier_offer_coverage(spark: SparkSession, source) -> DataFrame:
    """Per seller and ship quarter: lines, lines backed by an offer in ``partsupp``, and that share.

    Lines without an offer point at stock the seller never listed; a falling
    share flags catalogue gaps. Offers are unique per (part, seller), so the
    left join that flags each line never multiplies lines.
    """
    t = tables_of(spark, source)
    lines = t.order_line.select("l_partkey", "l_suppkey", quarter_start("l_shipdate").alias("quarter"))
    offers = t.partsupp.select(F.col("ps_partkey").alias("l_partkey"), F.col("ps_suppkey").alias("l_suppkey"),
                               F.lit(True).alias("offered"))
    flagged = lines.join(offers, ["l_partkey", "l_suppkey"], "left")
    return flagged.groupBy("l_suppkey", "quarter").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("offered").isNotNull()).alias("offered_lines"),
    ).withColumn("offered_share", F.col("offered_lines").cast(D) / F.col("lines").cast(D))


SUPPLIER_OFFER_COVERAGE_SQL = """
SELECT l_suppkey, CAST(date_trunc('quarter', l_shipdate) AS DATE) AS quarter, COUNT(*) AS lines,
       COUNT(ps_partkey) AS offered_lines, CAST(COUNT(ps_partkey) AS DOUBLE) / COUNT(*) AS offered_share
FROM order_line LEFT JOIN partsupp ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
GROUP BY 1, 2
"""


def order_fulfilment_lag(spark: SparkSession, source) -> DataFrame:
    """Days from order date to the order's last receipt, per order priority and order year.

    Lines are reduced to one row per order (its last receipt date) before
    meeting the orders, so the join carries orders, not lines. Orders with no
    received line are left out.
    """
    t = tables_of(spark, source)
    last = t.order_line.where(F.col("l_receiptdate").isNotNull()).groupBy("l_orderkey").agg(
        F.max("l_receiptdate").alias("last_receipt"))
    lag = F.datediff("last_receipt", "o_orderdate")
    return (
        last.join(t.purchase_order, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("o_orderpriority", F.year("o_orderdate").alias("order_year"))
        .agg(F.count(F.lit(1)).alias("orders"), exact_mean(lag).alias("avg_lag_days"),
             F.max(lag).alias("max_lag_days"))
    )


ORDER_FULFILMENT_LAG_SQL = """
SELECT o_orderpriority, CAST(year(o_orderdate) AS INTEGER) AS order_year, COUNT(*) AS orders,
       AVG(last_receipt - o_orderdate) AS avg_lag_days, CAST(MAX(last_receipt - o_orderdate) AS INTEGER) AS max_lag_days
FROM (SELECT l_orderkey, MAX(l_receiptdate) AS last_receipt FROM order_line
      WHERE l_receiptdate IS NOT NULL GROUP BY l_orderkey) l
JOIN purchase_order ON l_orderkey = o_orderkey
GROUP BY 1, 2
"""


def cohort_retention(spark: SparkSession, source) -> DataFrame:
    """Per month of first order and months since, how many of these customers ordered, and their share."""
    def month_number(column: str) -> Column:
        return F.year(column) * 12 + F.month(column)

    months = (tables_of(spark, source).purchase_order.where(F.col("o_custkey").isNotNull())
              .select("o_custkey", month_start("o_orderdate").alias("month")).distinct())
    # A customer has one row for each month with orders.
    since = months.withColumn("cohort", F.min("month").over(Window.partitionBy("o_custkey")))
    active = since.groupBy("cohort", (month_number("month") - month_number("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"))
    # Everyone orders in the first month.
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_since", size.alias("cohort_size"), "customers",
                         (F.col("customers") / size).alias("retention"))


COHORT_RETENTION_SQL = """
WITH first AS (SELECT o_custkey, date_trunc('month', MIN(o_orderdate))::DATE AS cohort FROM purchase_order GROUP BY 1),
active AS (SELECT cohort, CAST(datediff('month', cohort, o_orderdate) AS INTEGER) AS months_since,
                  COUNT(DISTINCT o_custkey) AS customers FROM purchase_order JOIN first USING (o_custkey) GROUP BY 1, 2),
size AS (SELECT cohort, COUNT(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort, months_since, cohort_size, customers, customers / cohort_size AS retention FROM active JOIN size USING (cohort)
"""
