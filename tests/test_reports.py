import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.plans import reports
from ordermill.schemas import DDL
from ordermill.tables import Tables
from tests.helpers import assert_same_rows, duck, rows_of

REPORTS = [
    ("pricing_summary", reports.PRICING_SUMMARY_SQL),
    ("min_cost_supplier", reports.MIN_COST_SUPPLIER_SQL),
    ("shipping_priority", reports.SHIPPING_PRIORITY_SQL),
    ("order_priority", reports.ORDER_PRIORITY_SQL),
    ("nation_revenue", reports.NATION_REVENUE_SQL),
    ("revenue_forecast", reports.REVENUE_FORECAST_SQL),
    ("volume_shipping", reports.VOLUME_SHIPPING_SQL),
    ("market_share", reports.MARKET_SHARE_SQL),
    ("domestic_profit", reports.DOMESTIC_PROFIT_SQL),
    ("returned_items", reports.RETURNED_ITEMS_SQL),
    ("important_stock", reports.IMPORTANT_STOCK_SQL),
    ("shipping_modes", reports.SHIPPING_MODES_SQL),
    ("customer_distribution", reports.CUSTOMER_DISTRIBUTION_SQL),
    ("promotion_effect", reports.PROMOTION_EFFECT_SQL),
    ("top_supplier", reports.TOP_SUPPLIER_SQL),
    ("part_supplier_counts", reports.PART_SUPPLIER_COUNTS_SQL),
    ("small_quantity_revenue", reports.SMALL_QUANTITY_REVENUE_SQL),
    ("large_orders", reports.LARGE_ORDERS_SQL),
    ("discounted_revenue", reports.DISCOUNTED_REVENUE_SQL),
    ("excess_stock_suppliers", reports.EXCESS_STOCK_SUPPLIERS_SQL),
    ("waiting_suppliers", reports.WAITING_SUPPLIERS_SQL),
    ("dormant_customers", reports.DORMANT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("name,sql", REPORTS, ids=[r[0] for r in REPORTS])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_report_matches_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    got = rows_of(getattr(reports, name)(spark, root))
    expected = duck(root).sql(sql).fetchall()
    assert got, "an empty result would match trivially"
    assert_same_rows(got, expected)


def test_small_quantity_revenue_selects_lines(spark, sf):
    con = duck(sf)
    brand, container = con.sql(
        "SELECT p_brand, p_container FROM order_line JOIN product ON l_partkey = p_partkey "
        "WHERE p_container IS NOT NULL GROUP BY 1, 2 ORDER BY COUNT(*) DESC LIMIT 1").fetchall()[0]
    sql = reports.SMALL_QUANTITY_REVENUE_SQL.replace("Brand#23", brand).replace("MED BOX", container)
    got = rows_of(reports.small_quantity_revenue(spark, sf, brand=brand, container=container))
    assert got[0][0] is not None
    assert_same_rows(got, con.sql(sql).fetchall())


def test_report_order(spark, sf):
    rows = rows_of(reports.shipping_priority(spark, sf))
    keys = [(-r.revenue, r.o_orderdate, r.l_orderkey) for r in rows]
    assert keys == sorted(keys)
    stock = rows_of(reports.important_stock(spark, sf))
    assert [r.part_value for r in stock] == sorted((r.part_value for r in stock), reverse=True)


def _frames(spark, **tables):
    frames = {}
    for name, rows in tables.items():
        frames[name] = spark.createDataFrame(rows, StructType.fromDDL(DDL[name]))
    return Tables(spark, frames=frames)


def _nation_tables(spark):
    return dict(
        trade_region=[(0, "EUROPE", "r"), (1, "ASIA", "r")],
        trade_nation=[(0, "FRANCE", 0, "n"), (1, "JAPAN", 1, "n"), (2, "CHINA", 1, "n")],
    )


def test_min_cost_offer_outside_region_is_returned(spark):
    t = _frames(
        spark, **_nation_tables(spark),
        seller=[(1, "S1", "a", 0, "p", Decimal("5.00"), None), (2, "S2", "b", 1, "p", Decimal("9.00"), "c")],
        product=[(10, "red bolt", "M#1", "Brand#1", "T", 1, None, Decimal("1.00"), "c")],
        partsupp=[(10, 1, 5, Decimal("2.00"), "c"), (10, 2, 5, Decimal("2.00"), "c"), (10, 2, 5, Decimal("3.00"), "c")],
    )
    got = rows_of(reports.min_cost_supplier(spark, t, region="EUROPE"))
    assert [(r.s_name, r.nation) for r in got] == [("S2", "JAPAN"), ("S1", "FRANCE")]


def test_nation_revenue_multiplies_by_seller_count(spark):
    d = dt.date(1994, 3, 1)
    t = _frames(
        spark, **_nation_tables(spark),
        seller=[(s, f"S{s}", "a", 1, "p", Decimal("1.00"), None) for s in (1, 2, 3)],
        account=[(1, "C1", None, 1, None, Decimal("0.00"), "X", None), (2, "C2", None, 2, None, Decimal("0.00"), "X", None)],
        purchase_order=[(1, 1, "F", Decimal("1.00"), d, None, "c", 0, None), (2, 2, "F", Decimal("1.00"), d, None, "c", 0, None)],
        order_line=[(o, 1, 1, 1, Decimal("1.00"), Decimal("100.00"), Decimal("0.10"), Decimal("0.00"), "N", "O", d,
                     None, None, "x", None, None) for o in (1, 2)],
    )
    got = rows_of(reports.nation_revenue(spark, t, region="ASIA", start="1994-01-01"))
    assert got == [("JAPAN", 270.0)]


def test_date_window_excludes_start_and_includes_end(spark):
    day = dt.date(1996, 1, 1)
    lines = [(1, 1, s, 1, Decimal("1.00"), Decimal("10.00"), Decimal("0.00"), Decimal("0.00"), "N", "O", d,
              None, None, "x", None, None)
             for s, d in [(1, day), (2, dt.date(1996, 4, 1)), (2, dt.date(1996, 1, 2))]]
    t = _frames(spark, order_line=lines,
                seller=[(s, f"S{s}", "a", 0, "p", Decimal("1.00"), None) for s in (1, 2, 3)])
    got = rows_of(reports.top_supplier(spark, t, start="1996-01-01"))
    assert [(r.s_suppkey, r.total_revenue) for r in got] == [(2, 20.0)]


def test_top_supplier_returns_ties(spark):
    d = dt.date(1996, 2, 1)
    lines = [(1, 1, s, 1, Decimal("1.00"), Decimal("10.00"), Decimal("0.00"), Decimal("0.00"), "N", "O", d,
              None, None, "x", None, None) for s in (1, 2)]
    t = _frames(spark, order_line=lines, seller=[(s, f"S{s}", "a", 0, "p", Decimal("1.00"), None) for s in (1, 2)])
    assert [r.s_suppkey for r in rows_of(reports.top_supplier(spark, t))] == [1, 2]


def test_customer_distribution_counts_customers_without_orders(spark):
    d = dt.date(1996, 2, 1)
    t = _frames(
        spark,
        account=[(c, f"C{c}", None, 0, None, Decimal("0.00"), "X", None) for c in (1, 2, 3)],
        purchase_order=[(1, 2, "F", Decimal("1.00"), d, None, "c", 0, None),
                        (2, 3, "F", Decimal("1.00"), d, None, "c", 0, "ok"),
                        (3, 3, "F", Decimal("1.00"), d, None, "c", 0, "Special REQUESTS here"),
                        (4, 3, "F", Decimal("1.00"), d, None, "c", 0, "spécial requests")],
    )
    assert sorted(rows_of(reports.customer_distribution(spark, t))) == [(0, 2), (2, 1)]


def test_revenue_forecast_includes_both_discount_bounds(spark):
    d = dt.date(1994, 6, 1)
    lines = [(1, 1, 1, i, Decimal("1.00"), Decimal("100.00"), Decimal(disc), Decimal("0.00"), "N", "O", d,
              None, None, "x", None, None) for i, disc in enumerate(["0.05", "0.07", "0.08"])]
    t = _frames(spark, order_line=lines)
    assert rows_of(reports.revenue_forecast(spark, t)) == [(12.0,)]


def test_returned_items_and_promotion_windows_exclude_start_include_end(spark):
    start, end = dt.date(1996, 10, 1), dt.date(1997, 1, 1)
    orders = [(o, o, "F", Decimal("1.00"), d, None, "c", 0, None)
              for o, d in [(1, start), (2, end), (3, dt.date(1996, 11, 5))]]
    accounts = [(c, f"C{c}", "addr", 0, "phone", Decimal("1.00"), "X", None) for c in (1, 2, 3)]
    lines = [(o, 1, 1, 1, Decimal("1.00"), Decimal("10.00"), Decimal("0.00"), Decimal("0.00"), "R", "F",
              d, None, None, "x", None, None)
             for o, d in [(1, dt.date(1995, 9, 1)), (2, dt.date(1995, 10, 1)), (3, dt.date(1995, 9, 15))]]
    t = _frames(spark, purchase_order=orders, account=accounts, order_line=lines,
                trade_nation=[(0, "FRANCE", 0, "n")],
                product=[(1, "red bolt", "M", "B", "PROMO BRUSHED TIN", 1, None, Decimal("1.00"), "c")])
    got = rows_of(reports.returned_items(spark, t, start="1996-10-01"))
    assert sorted(r.c_name for r in got) == ["C2", "C3"]
    promo = rows_of(reports.promotion_effect(spark, t, start="1995-09-01"))
    assert promo == [(100.0,)]
    none = rows_of(reports.promotion_effect(spark, t, start="1990-01-01"))
    assert none == [(None,)]


def test_market_share_leaves_out_lines_without_a_seller(spark, odd):
    t = Tables(spark, odd)
    brazil = t.trade_nation.where("n_name = 'BRAZIL'").first().n_nationkey
    # Every product has the wanted type, half of the sellers are missing, and half of the others are at home.
    frames = {"product": t.product.withColumn("p_type", F.lit("ECONOMY ANODIZED STEEL")),
              "seller": t.seller.where("s_suppkey % 2 = 0").withColumn(
                  "s_nationkey", F.when(F.col("s_suppkey") % 4 == 0, brazil).otherwise(F.col("s_nationkey")).cast("bigint"))}
    con = duck(odd)
    con.execute(f"CREATE OR REPLACE VIEW product AS SELECT * REPLACE ('ECONOMY ANODIZED STEEL' AS p_type) FROM '{odd}/product.parquet'")
    con.execute(f"CREATE OR REPLACE VIEW seller AS SELECT * REPLACE (CASE WHEN s_suppkey % 4 = 0 THEN {brazil} ELSE s_nationkey END AS s_nationkey) "
                f"FROM '{odd}/seller.parquet' WHERE s_suppkey % 2 = 0")
    got = reports.market_share(spark, Tables(spark, odd, frames=frames)).collect()
    assert any(row.mkt_share for row in got)
    assert_same_rows(got, con.sql(reports.MARKET_SHARE_SQL).fetchall())
    known = t.order_line.join(frames["seller"], F.col("l_suppkey") == F.col("s_suppkey"), "left_semi")
    assert known.count() < t.order_line.count()
    assert_same_rows(got, reports.market_share(spark, Tables(spark, odd, frames=frames | {"order_line": known})).collect())
