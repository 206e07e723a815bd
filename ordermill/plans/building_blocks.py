"""Small queries over the order tables, one per relational building block.

Each isolates one operator the reports and marts rely on (a filter, a join
shape, an aggregate form, a window frame, a scalar function), so it can be
checked and timed on its own. All run over whole tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions import (array_count, array_filter_above, array_get, exact_mean, net_price,
                                 shift_date, year_text)
from ordermill.operators import materialize
from ordermill.operators.joins import not_in
from ordermill.session import run_dir, stored
from ordermill.sinks.tables import store_as_table
from ordermill.tables import tables_of

D = "double"


def _t(spark, source):
    return tables_of(spark, source)


# Projections and filters


def project_alias(spark: SparkSession, source) -> DataFrame:
    """Every line column (``l.*``) plus its order date and net price under new names."""
    t = _t(spark, source)
    lines = t.order_line.alias("l")
    return lines.join(t.purchase_order.alias("o"), F.col("l.l_orderkey") == F.col("o.o_orderkey"), "left").select(
        "l.*", F.col("o.o_orderdate").alias("order_date"), net_price("l.l_extendedprice", "l.l_discount")
        .alias("net_price"))


PROJECT_ALIAS_SQL = """
SELECT l.*, o.o_orderdate AS order_date, l.l_extendedprice * (1 - l.l_discount) AS net_price
FROM order_line l LEFT JOIN purchase_order o ON l.l_orderkey = o.o_orderkey
"""


def filter_compare(spark: SparkSession, source) -> DataFrame:
    """Lines with a large quantity, a discount, and a ship date before the commit date."""
    lines = _t(spark, source).order_line
    return lines.where((F.col("l_quantity") >= 45) & (F.col("l_discount") != 0)
                       & (F.col("l_shipdate") < F.col("l_commitdate")))


FILTER_COMPARE_SQL = """
SELECT * FROM order_line WHERE l_quantity >= 45 AND l_discount <> 0 AND l_shipdate < l_commitdate
"""


def filter_boolean(spark: SparkSession, source) -> DataFrame:
    """Lines that are urgent air shipments or large mail shipments (nested AND / OR across tables)."""
    t = _t(spark, source)
    joined = t.order_line.join(t.purchase_order, F.col("l_orderkey") == F.col("o_orderkey"))
    cond = (((F.col("l_shipmode") == "AIR") & (F.col("o_orderpriority") == "1-URGENT"))
            | ((F.col("l_shipmode") == "MAIL") & (F.col("l_quantity") > 40)))
    return joined.where(cond).select("l_orderkey", "l_linenumber", "l_shipmode", "o_orderpriority", "l_quantity")


FILTER_BOOLEAN_SQL = """
SELECT l_orderkey, l_linenumber, l_shipmode, o_orderpriority, l_quantity
FROM order_line JOIN purchase_order ON l_orderkey = o_orderkey
WHERE (l_shipmode = 'AIR' AND o_orderpriority = '1-URGENT') OR (l_shipmode = 'MAIL' AND l_quantity > 40)
"""


def filter_between(spark: SparkSession, source, start: str = "1995-01-01", end: str = "1995-12-31") -> DataFrame:
    """Lines with quantity 10-20 shipped between two dates, both ends inclusive."""
    lines = _t(spark, source).order_line
    return lines.where(F.col("l_quantity").between(10, 20)
                       & F.col("l_shipdate").between(shift_date(start), shift_date(end)))


FILTER_BETWEEN_SQL = """
SELECT * FROM order_line
WHERE l_quantity BETWEEN 10 AND 20 AND l_shipdate BETWEEN DATE '1995-01-01' AND DATE '1995-12-31'
"""


def filter_in_list(spark: SparkSession, source) -> DataFrame:
    """Lines shipped by mail or ship."""
    return _t(spark, source).order_line.where(F.col("l_shipmode").isin("MAIL", "SHIP"))


FILTER_IN_LIST_SQL = "SELECT * FROM order_line WHERE l_shipmode IN ('MAIL', 'SHIP')"


def filter_like(spark: SparkSession, source) -> DataFrame:
    """Products whose name holds 'red' and whose type is not promotional (ASCII case ignored)."""
    products = _t(spark, source).product
    return products.where(F.col("p_name").ilike("%red%") & ~F.col("p_type").ilike("PROMO%"))


FILTER_LIKE_SQL = "SELECT * FROM product WHERE p_name ILIKE '%red%' AND p_type NOT ILIKE 'PROMO%'"


# Joins and subqueries


def join_inner(spark: SparkSession, source) -> DataFrame:
    """Each line with its order date, customer, customer nation and region (inner joins)."""
    t = _t(spark, source)
    return (
        t.order_line.join(t.purchase_order, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(t.account, F.col("o_custkey") == F.col("c_custkey"))
        .join(t.trade_nation, F.col("c_nationkey") == F.col("n_nationkey"))
        .join(t.trade_region, F.col("n_regionkey") == F.col("r_regionkey"))
        .select("l_orderkey", "l_linenumber", "o_orderdate", "c_name", "n_name", "r_name")
    )


JOIN_INNER_SQL = """
SELECT l_orderkey, l_linenumber, o_orderdate, c_name, n_name, r_name
FROM order_line JOIN purchase_order ON l_orderkey = o_orderkey JOIN account ON o_custkey = c_custkey
JOIN trade_nation ON c_nationkey = n_nationkey JOIN trade_region ON n_regionkey = r_regionkey
"""


def join_composite_key(spark: SparkSession, source) -> DataFrame:
    """Each line with the supply cost of its offer, joined on part and seller together."""
    t = _t(spark, source)
    return t.order_line.join(
        t.partsupp, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey"))
    ).select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "ps_supplycost")


JOIN_COMPOSITE_KEY_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, ps_supplycost
FROM order_line JOIN partsupp ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
"""


def join_role_playing(spark: SparkSession, source) -> DataFrame:
    """Each line with the nation of its customer and the nation of its seller (one table, two roles)."""
    t = _t(spark, source)
    cn = t.trade_nation.select(F.col("n_nationkey").alias("cn_key"), F.col("n_name").alias("customer_nation"))
    sn = t.trade_nation.select(F.col("n_nationkey").alias("sn_key"), F.col("n_name").alias("supplier_nation"))
    return (
        t.order_line.join(t.purchase_order, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(t.account, F.col("o_custkey") == F.col("c_custkey"))
        .join(t.seller, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(cn, F.col("c_nationkey") == F.col("cn_key"))
        .join(sn, F.col("s_nationkey") == F.col("sn_key"))
        .select("l_orderkey", "l_linenumber", "customer_nation", "supplier_nation")
    )


JOIN_ROLE_PLAYING_SQL = """
SELECT l_orderkey, l_linenumber, cn.n_name AS customer_nation, sn.n_name AS supplier_nation
FROM order_line JOIN purchase_order ON l_orderkey = o_orderkey JOIN account ON o_custkey = c_custkey
JOIN seller ON l_suppkey = s_suppkey JOIN trade_nation cn ON c_nationkey = cn.n_nationkey
JOIN trade_nation sn ON s_nationkey = sn.n_nationkey
"""


def join_left(spark: SparkSession, source) -> DataFrame:
    """Every line with its order and customer where they exist (left joins keep orphan lines)."""
    t = _t(spark, source)
    return (
        t.order_line.join(t.purchase_order, F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .join(t.account, F.col("o_custkey") == F.col("c_custkey"), "left")
        .select("l_orderkey", "l_linenumber", "o_orderdate", "c_name")
    )


JOIN_LEFT_SQL = """
SELECT l_orderkey, l_linenumber, o_orderdate, c_name FROM order_line
LEFT JOIN purchase_order ON l_orderkey = o_orderkey LEFT JOIN account ON o_custkey = c_custkey
"""


def join_left_residual(spark: SparkSession, source) -> DataFrame:
    """Urgent orders per account; the urgency test sits inside the join, so every account stays."""
    t = _t(spark, source)
    urgent = t.purchase_order.where(F.col("o_orderpriority") == "1-URGENT")
    return (
        t.account.join(urgent, F.col("c_custkey") == F.col("o_custkey"), "left")
        .groupBy("c_custkey").agg(F.count("o_orderkey").alias("urgent_orders"))
    )


JOIN_LEFT_RESIDUAL_SQL = """
SELECT c_custkey, COUNT(o_orderkey) AS urgent_orders FROM account
LEFT JOIN purchase_order ON c_custkey = o_custkey AND o_orderpriority = '1-URGENT' GROUP BY c_custkey
"""


def join_semi_exists(spark: SparkSession, source) -> DataFrame:
    """Orders with at least one returned line (EXISTS)."""
    t = _t(spark, source)
    returned = t.order_line.where(F.col("l_returnflag") == "R")
    return t.purchase_order.join(returned, F.col("o_orderkey") == F.col("l_orderkey"), "left_semi")


JOIN_SEMI_EXISTS_SQL = """
SELECT * FROM purchase_order o WHERE EXISTS (SELECT 1 FROM order_line WHERE l_orderkey = o.o_orderkey AND l_returnflag = 'R')
"""


def join_anti_not_in(spark: SparkSession, source) -> DataFrame:
    """Offers whose seller is NOT IN the sellers with complaints (NULL-aware, as in SQL)."""
    t = _t(spark, source)
    complained = t.seller.where(F.col("s_comment").ilike("%Customer%Complaints%"))
    return not_in(t.partsupp, "ps_suppkey", complained, "s_suppkey")


JOIN_ANTI_NOT_IN_SQL = """
SELECT * FROM partsupp WHERE ps_suppkey NOT IN (SELECT s_suppkey FROM seller WHERE s_comment ILIKE '%Customer%Complaints%')
"""


def subquery_scalar(spark: SparkSession, source) -> DataFrame:
    """Orders priced above the average order price (uncorrelated scalar subquery)."""
    orders = _t(spark, source).purchase_order
    return orders.where(F.col("o_totalprice") > orders.agg(F.avg("o_totalprice")).scalar())


SUBQUERY_SCALAR_SQL = "SELECT * FROM purchase_order WHERE o_totalprice > (SELECT AVG(o_totalprice) FROM purchase_order)"


def subquery_correlated(spark: SparkSession, source) -> DataFrame:
    """Lines whose quantity exceeds their part's mean quantity (aggregated once, joined back).

    The aggregate is stored first: Spark then splits the lines of a part that holds many of them.
    """
    lines = _t(spark, source).order_line
    per_part = lines.groupBy(F.col("l_partkey").alias("_p")).agg(
        F.sum("l_quantity").alias("_s"), F.count("l_quantity").alias("_n"))
    return (lines.join(stored(per_part, "part_quantities"), F.col("l_partkey") == F.col("_p"))
            .where(F.col("l_quantity") * F.col("_n") > F.col("_s")).drop("_p", "_s", "_n"))


SUBQUERY_CORRELATED_SQL = """
SELECT * FROM order_line l WHERE l_quantity > (SELECT AVG(l_quantity) FROM order_line i WHERE i.l_partkey = l.l_partkey)
"""


def subquery_cte(spark: SparkSession, source) -> DataFrame:
    """Sellers whose shipped revenue beats the mean seller revenue (a derived table read twice)."""
    lines = _t(spark, source).order_line
    revenue = materialize(lines.groupBy("l_suppkey").agg(F.sum(net_price()).alias("revenue")))
    mean = revenue.agg(F.avg("revenue")).scalar()
    return revenue.where(F.col("revenue") > mean).select("l_suppkey", F.col("revenue").cast(D).alias("revenue"))


SUBQUERY_CTE_SQL = """
WITH r AS (SELECT l_suppkey, SUM(l_extendedprice * (1 - l_discount)) AS revenue FROM order_line GROUP BY l_suppkey)
SELECT l_suppkey, CAST(revenue AS DOUBLE) FROM r WHERE revenue > (SELECT AVG(revenue) FROM r)
"""


# Aggregations


def agg_global(spark: SparkSession, source) -> DataFrame:
    """One row over all lines: count, total quantity, lowest and highest price (one row even when empty)."""
    lines = _t(spark, source).order_line
    return lines.agg(F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").cast(D).alias("quantity"),
                     F.min("l_extendedprice").cast(D).alias("min_price"),
                     F.max("l_extendedprice").cast(D).alias("max_price"))


AGG_GLOBAL_SQL = """
SELECT COUNT(*), CAST(SUM(l_quantity) AS DOUBLE), CAST(MIN(l_extendedprice) AS DOUBLE), CAST(MAX(l_extendedprice) AS DOUBLE)
FROM order_line
"""


def agg_grouped(spark: SparkSession, source) -> DataFrame:
    """Per ship mode and return flag: sum, mean, min, max of quantity and the line count."""
    lines = _t(spark, source).order_line
    return lines.groupBy("l_shipmode", "l_returnflag").agg(
        F.sum("l_quantity").cast(D).alias("sum_qty"), exact_mean("l_quantity").alias("avg_qty"),
        F.min("l_quantity").cast(D).alias("min_qty"), F.max("l_quantity").cast(D).alias("max_qty"),
        F.count(F.lit(1)).alias("lines"))


AGG_GROUPED_SQL = """
SELECT l_shipmode, l_returnflag, CAST(SUM(l_quantity) AS DOUBLE), CAST(SUM(l_quantity) AS DOUBLE) / COUNT(l_quantity),
       CAST(MIN(l_quantity) AS DOUBLE), CAST(MAX(l_quantity) AS DOUBLE), COUNT(*)
FROM order_line GROUP BY 1, 2
"""


def agg_by_expression(spark: SparkSession, source) -> DataFrame:
    """Orders and revenue per order month number (grouped by an expression)."""
    orders = _t(spark, source).purchase_order
    return orders.groupBy(F.month("o_orderdate").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").cast(D).alias("revenue"))


AGG_BY_EXPRESSION_SQL = """
SELECT CAST(month(o_orderdate) AS INTEGER), COUNT(*), CAST(SUM(o_totalprice) AS DOUBLE) FROM purchase_order GROUP BY 1
"""


def agg_count_non_null(spark: SparkSession, source) -> DataFrame:
    """Per account, its orders that carry a comment; 0 for accounts without orders."""
    t = _t(spark, source)
    return (t.account.join(t.purchase_order, F.col("c_custkey") == F.col("o_custkey"), "left")
            .groupBy("c_custkey").agg(F.count("o_comment").alias("commented_orders")))


AGG_COUNT_NON_NULL_SQL = """
SELECT c_custkey, COUNT(o_comment) FROM account LEFT JOIN purchase_order ON c_custkey = o_custkey GROUP BY c_custkey
"""


def agg_count_distinct(spark: SparkSession, source) -> DataFrame:
    """Per ship year: distinct orders, parts and sellers (three exact distinct counts at once)."""
    lines = _t(spark, source).order_line
    return lines.groupBy(F.year("l_shipdate").alias("ship_year")).agg(
        F.count_distinct("l_orderkey").alias("orders"), F.count_distinct("l_partkey").alias("parts"),
        F.count_distinct("l_suppkey").alias("sellers"))


AGG_COUNT_DISTINCT_SQL = """
SELECT CAST(year(l_shipdate) AS INTEGER), COUNT(DISTINCT l_orderkey), COUNT(DISTINCT l_partkey), COUNT(DISTINCT l_suppkey)
FROM order_line GROUP BY 1
"""


def agg_conditional(spark: SparkSession, source) -> DataFrame:
    """Per ship mode: large lines, returned revenue, and mean price of discounted lines."""
    lines = _t(spark, source).order_line
    return lines.groupBy("l_shipmode").agg(
        F.count_if(F.col("l_quantity") > 40).alias("large_lines"),
        F.sum(F.when(F.col("l_returnflag") == "R", net_price()).otherwise(F.lit(0))).cast(D).alias("returned"),
        exact_mean(F.when(F.col("l_discount") > Decimal("0.05"), F.col("l_extendedprice"))).alias("discounted_avg"))


AGG_CONDITIONAL_SQL = """
SELECT l_shipmode, COUNT(*) FILTER (WHERE l_quantity > 40),
       CAST(SUM(CASE WHEN l_returnflag = 'R' THEN l_extendedprice * (1 - l_discount) ELSE 0 END) AS DOUBLE),
       CAST(SUM(l_extendedprice) FILTER (WHERE l_discount > 0.05) AS DOUBLE) / COUNT(l_extendedprice) FILTER (WHERE l_discount > 0.05)
FROM order_line GROUP BY 1
"""


def agg_ratio(spark: SparkSession, source) -> DataFrame:
    """Per ship mode, the share of revenue from returned lines; NULL when revenue is zero."""
    lines = _t(spark, source).order_line
    net = net_price()
    return lines.groupBy("l_shipmode").agg(F.try_divide(
        F.sum(F.when(F.col("l_returnflag") == "R", net).otherwise(F.lit(0))).cast(D), F.sum(net).cast(D))
        .alias("returned_share"))


AGG_RATIO_SQL = """
SELECT l_shipmode, CASE WHEN SUM(l_extendedprice * (1 - l_discount)) = 0 THEN NULL ELSE
  CAST(SUM(CASE WHEN l_returnflag = 'R' THEN l_extendedprice * (1 - l_discount) ELSE 0 END) AS DOUBLE)
  / CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) END
FROM order_line GROUP BY 1
"""


def agg_having(spark: SparkSession, source, min_orders: int = 20) -> DataFrame:
    """Customers with more than ``min_orders`` orders (a filter on an aggregate)."""
    orders = _t(spark, source).purchase_order
    return orders.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") > min_orders)


AGG_HAVING_SQL = "SELECT o_custkey, COUNT(*) FROM purchase_order GROUP BY o_custkey HAVING COUNT(*) > 20"


def agg_two_level(spark: SparkSession, source) -> DataFrame:
    """How many orders have each number of lines (an aggregate of an aggregate)."""
    lines = _t(spark, source).order_line
    per_order = lines.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("line_count"))
    return per_order.groupBy("line_count").agg(F.count(F.lit(1)).alias("orders"))


AGG_TWO_LEVEL_SQL = """
SELECT line_count, COUNT(*) FROM (SELECT l_orderkey, COUNT(*) AS line_count FROM order_line GROUP BY 1) GROUP BY 1
"""


# Windows over monthly line counts per part name, ordered by month (NULL last), frames in rows.


def _monthly(spark, source) -> DataFrame:
    t = _t(spark, source)
    lines = (t.order_line.join(t.purchase_order, F.col("l_orderkey") == F.col("o_orderkey"), "left")
             .join(t.product, F.col("l_partkey") == F.col("p_partkey"), "left"))
    return lines.groupBy(F.col("p_name").alias("part_name"), F.month("o_orderdate").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("l_quantity").alias("total_quantity"),
        F.sum("l_extendedprice").alias("total_extendedprice"), F.sum("l_discount").alias("total_discount"),
        F.sum("l_tax").alias("total_tax"))


def _by_month(lo, hi):
    return Window.partitionBy("part_name").orderBy(F.asc_nulls_last("month")).rowsBetween(lo, hi)

_MONTHLY_SQL = """
WITH m AS (SELECT p_name AS part_name, month(o_orderdate) AS month, COUNT(*) AS order_count,
                  SUM(l_quantity) AS q, SUM(l_extendedprice) AS e, SUM(l_discount) AS d, SUM(l_tax) AS t
           FROM order_line LEFT JOIN purchase_order ON l_orderkey = o_orderkey
           LEFT JOIN product ON l_partkey = p_partkey GROUP BY 1, 2)
SELECT part_name, CAST(month AS INTEGER), {expr} OVER (PARTITION BY part_name ORDER BY month NULLS LAST ROWS BETWEEN {frame}) FROM m
"""


def window_avg_trailing_2(spark: SparkSession, source) -> DataFrame:
    """Mean line count over the previous and current month rows of each part name."""
    return _monthly(spark, source).select("part_name", "month", F.avg("order_count").over(
        _by_month(-1, 0)).alias("avg_order_count_last_2_months"))


WINDOW_AVG_TRAILING_2_SQL = _MONTHLY_SQL.format(expr="AVG(order_count)", frame="1 PRECEDING AND CURRENT ROW")


def window_avg_trailing_6(spark: SparkSession, source) -> DataFrame:
    """Mean quantity over the five previous and current month rows of each part name."""
    w = _by_month(-5, 0)
    return _monthly(spark, source).select("part_name", "month", (
        F.sum("total_quantity").over(w).cast(D) / F.count("total_quantity").over(w)).alias("avg_quantity_last_6_months"))


WINDOW_AVG_TRAILING_6_SQL = _MONTHLY_SQL.replace(
    "{expr} OVER (PARTITION BY part_name ORDER BY month NULLS LAST ROWS BETWEEN {frame})",
    "CAST(SUM(q) OVER w AS DOUBLE) / COUNT(q) OVER w",
) + " WINDOW w AS (PARTITION BY part_name ORDER BY month NULLS LAST ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)"


def window_sum_spanning(spark: SparkSession, source) -> DataFrame:
    """Price total over three previous, the current and the next month rows of each part name."""
    return _monthly(spark, source).select("part_name", "month", F.sum("total_extendedprice").over(
        _by_month(-3, 1)).cast(D).alias("total_extendedprice_last_4_months"))


WINDOW_SUM_SPANNING_SQL = _MONTHLY_SQL.format(expr="CAST(SUM(e)", frame="3 PRECEDING AND 1 FOLLOWING) AS DOUBLE")


def window_max_lagged(spark: SparkSession, source) -> DataFrame:
    """Largest discount total from the first month row up to three rows back; NULL on the first three."""
    return _monthly(spark, source).select("part_name", "month", F.max("total_discount").over(
        _by_month(Window.unboundedPreceding, -3)).cast(D).alias("max_discount_up_to_last_4_months"))


WINDOW_MAX_LAGGED_SQL = _MONTHLY_SQL.format(expr="CAST(MAX(d)", frame="UNBOUNDED PRECEDING AND 3 PRECEDING) AS DOUBLE")


def window_min_leading(spark: SparkSession, source) -> DataFrame:
    """Smallest tax total over the current and next two month rows of each part name."""
    return _monthly(spark, source).select("part_name", "month", F.min("total_tax").over(
        _by_month(0, 2)).cast(D).alias("min_tax_next_3_months"))


WINDOW_MIN_LEADING_SQL = _MONTHLY_SQL.format(expr="CAST(MIN(t)", frame="CURRENT ROW AND 2 FOLLOWING) AS DOUBLE")


# Sorting


def sort_multi_key(spark: SparkSession, source) -> DataFrame:
    """Orders by priority ascending (NULL last), price descending, then key."""
    orders = _t(spark, source).purchase_order
    return orders.orderBy(F.asc_nulls_last("o_orderpriority"), F.desc("o_totalprice"), "o_orderkey")


SORT_MULTI_KEY_SQL = "SELECT * FROM purchase_order ORDER BY o_orderpriority NULLS LAST, o_totalprice DESC, o_orderkey"


def top_k(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` most expensive orders, ties broken by key."""
    orders = _t(spark, source).purchase_order
    return orders.orderBy(F.desc("o_totalprice"), "o_orderkey").limit(k)


TOP_K_SQL = "SELECT * FROM purchase_order ORDER BY o_totalprice DESC, o_orderkey LIMIT 10"


# Scalar functions


def fn_arithmetic(spark: SparkSession, source) -> DataFrame:
    """Per line: net price, charge with tax, and profit over the offer's supply cost (exact decimals)."""
    t = _t(spark, source)
    net = net_price()
    return t.order_line.join(
        t.partsupp, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey"))
    ).select("l_orderkey", "l_linenumber", net.alias("net"), (net * (F.lit(1) + F.col("l_tax"))).alias("charge"),
             (net - F.col("ps_supplycost") * F.col("l_quantity")).alias("profit"))


FN_ARITHMETIC_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice * (1 - l_discount), l_extendedprice * (1 - l_discount) * (1 + l_tax),
       l_extendedprice * (1 - l_discount) - ps_supplycost * l_quantity
FROM order_line JOIN partsupp ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
"""


def fn_case_when(spark: SparkSession, source) -> DataFrame:
    """Lines labelled by size; a NULL test falls through to the next branch."""
    lines = _t(spark, source).order_line
    label = (F.when(F.col("l_quantity") >= 40, "large").when(F.col("l_quantity") >= 10, "medium")
             .when(F.col("l_shipmode") == "AIR", "small air").otherwise("small"))
    return lines.select("l_orderkey", "l_linenumber", label.alias("size_class"))


FN_CASE_WHEN_SQL = """
SELECT l_orderkey, l_linenumber, CASE WHEN l_quantity >= 40 THEN 'large' WHEN l_quantity >= 10 THEN 'medium'
       WHEN l_shipmode = 'AIR' THEN 'small air' ELSE 'small' END FROM order_line
"""


def fn_cast(spark: SparkSession, source) -> DataFrame:
    """Weather fields converted: value to double, date text to a date (NULL when it does not convert)."""
    obs = _t(spark, source).weather_obs
    return obs.select("station_id", F.col("value").cast(D).alias("value"),
                      F.try_to_date("obs_date", "yyyyMMdd").alias("obs_day"),
                      F.col("obs_time").try_cast("int").alias("obs_time"))


def fn_date_shift(spark: SparkSession, source) -> DataFrame:
    """Order dates moved by -90 days, +3 months and +1 year."""
    orders = _t(spark, source).purchase_order
    d = F.col("o_orderdate")
    return orders.select("o_orderkey", F.date_add(d, -90).alias("minus_90_days"),
                         F.add_months(d, 3).alias("plus_3_months"), F.add_months(d, 12).alias("plus_1_year"))


def fn_year_text(spark: SparkSession, source) -> DataFrame:
    """Order count per order year, the year as four-digit text."""
    orders = _t(spark, source).purchase_order
    return orders.groupBy(year_text("o_orderdate").alias("o_year")).agg(F.count(F.lit(1)).alias("orders"))


FN_YEAR_TEXT_SQL = "SELECT strftime(o_orderdate, '%Y'), COUNT(*) FROM purchase_order GROUP BY 1"


def fn_month(spark: SparkSession, source) -> DataFrame:
    """Order count per month number 1-12."""
    orders = _t(spark, source).purchase_order
    return orders.groupBy(F.month("o_orderdate").alias("month")).agg(F.count(F.lit(1)).alias("orders"))


FN_MONTH_SQL = "SELECT CAST(month(o_orderdate) AS INTEGER), COUNT(*) FROM purchase_order GROUP BY 1"


def _quantities(spark, source) -> DataFrame:
    lines = _t(spark, source).order_line
    packed = lines.groupBy("l_orderkey").agg(F.array_sort(F.collect_set(F.struct(
        "l_linenumber", F.col("l_quantity").cast("int").alias("q"), "l_partkey"))).alias("rows"))
    return packed.select("l_orderkey", F.transform("rows", lambda r: r["q"]).alias("quantities"),
                         F.transform("rows", lambda r: r["l_partkey"]).alias("parts"))


def fn_array_get(spark: SparkSession, source, index: int = 1) -> DataFrame:
    """Per order, the quantity at a 0-based line position; NULL past the end."""
    return _quantities(spark, source).select("l_orderkey", array_get("quantities", index).alias("qty"))


def fn_array_distinct(spark: SparkSession, source) -> DataFrame:
    """Per order, its distinct parts in first-appearance order."""
    return _quantities(spark, source).select("l_orderkey", F.array_distinct("parts").alias("distinct_parts"))


def fn_array_count(spark: SparkSession, source, value: int = 50) -> DataFrame:
    """Per order, how many line quantities equal ``value``."""
    return _quantities(spark, source).select("l_orderkey", array_count("quantities", value).alias("matches"))


def fn_array_filter(spark: SparkSession, source, threshold: int = 3) -> DataFrame:
    """Per order, the line quantities above ``threshold``, in line order."""
    return _quantities(spark, source).select("l_orderkey", array_filter_above("quantities", threshold).alias("big"))


def scan_table(spark: SparkSession, source, name: str = "order_line") -> DataFrame:
    """A raw table read with its declared schema."""
    return _t(spark, source)[name]


def store_result_as_table(spark: SparkSession, source, name: str | None = None,
                          location: str | None = None) -> DataFrame:
    """Store orders with a returned line as a new catalog table and return the stored table."""
    import uuid


    name = name or f"returned_orders_{uuid.uuid4().hex[:12]}"
    location = location or f"{run_dir(spark, 'tables')}/{name}"
    return store_as_table(join_semi_exists(spark, source), name, location)
