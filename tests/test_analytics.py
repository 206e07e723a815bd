import math

import pytest

from ordermill.plans import analytics, approx
from ordermill.tables import Tables
from tests.helpers import assert_same_rows, duck, rows_of

ANALYTICS = [
    ("cohort_retention", analytics.COHORT_RETENTION_SQL),
    ("nation_pair_trade_volume", analytics.NATION_PAIR_TRADE_VOLUME_SQL),
    ("supplier_late_delivery_rate", analytics.SUPPLIER_LATE_DELIVERY_RATE_SQL),
    ("ship_mode_delay_profile", analytics.SHIP_MODE_DELAY_PROFILE_SQL),
    ("top_customers_per_nation", analytics.TOP_CUSTOMERS_PER_NATION_SQL),
    ("returned_revenue_by_month", analytics.RETURNED_REVENUE_BY_MONTH_SQL),
    ("supplier_quarterly_revenue", analytics.SUPPLIER_QUARTERLY_REVENUE_SQL),
    ("segment_balance_summary", analytics.SEGMENT_BALANCE_SUMMARY_SQL),
    ("supplier_offer_coverage", analytics.SUPPLIER_OFFER_COVERAGE_SQL),
    ("order_fulfilment_lag", analytics.ORDER_FULFILMENT_LAG_SQL),
]


@pytest.mark.parametrize("name,sql", ANALYTICS, ids=[a[0] for a in ANALYTICS])
def test_analytics_match_sql(spark, odd, name, sql):
    got = rows_of(getattr(analytics, name)(spark, odd))
    assert got
    assert_same_rows(got, duck(odd).sql(sql).fetchall())


def test_trim_account_text(spark, odd):
    got = {r.c_custkey: r for r in rows_of(analytics.trim_account_text(spark, odd))}
    raw = {r.c_custkey: r for r in rows_of(Tables(spark, odd).account)}
    for key, r in raw.items():
        for c in ("c_name", "c_address", "c_mktsegment"):
            v = getattr(r, c)
            assert getattr(got[key], c) == (None if v is None else v.strip())


def test_order_line_arrays(spark, odd):
    got = {r.l_orderkey: r for r in rows_of(analytics.order_line_arrays(spark, odd))}
    lines = sorted(set(tuple(r) for r in rows_of(Tables(spark, odd).order_line)), key=lambda r: (r[0], r[3]))
    per_order = {}
    for r in lines:
        per_order.setdefault(r[0], []).append(r)
    assert set(got) == set(per_order)
    for key, rows in per_order.items():
        q = [int(r[4]) for r in rows]
        parts = list(dict.fromkeys(r[1] for r in rows))
        g = got[key]
        assert g.second_qty == (q[1] if len(q) > 1 else None)
        assert list(g.distinct_parts) == parts
        assert g.hot_lines == q.count(50)
        assert list(g.big_qtys) == [x for x in q if x > 3]


def test_sample_is_stratified_and_stable(spark, sf):
    lines = Tables(spark, sf).order_line
    a = analytics.sample_order_lines_by_mode(spark, sf, fraction=0.2)
    b = analytics.sample_order_lines_by_mode(spark, sf, fraction=0.2)
    assert a.exceptAll(b).count() == 0
    total = {r[0]: r[1] for r in lines.groupBy("l_shipmode").count().collect()}
    taken = {r[0]: r[1] for r in a.groupBy("l_shipmode").count().collect()}
    for mode, n in total.items():
        assert abs(taken.get(mode, 0) / n - 0.2) < 0.05


def test_price_quantiles_within_rank_error(spark, odd):
    orders = rows_of(Tables(spark, odd).purchase_order)
    groups = {}
    for o in orders:
        groups.setdefault(o.o_orderpriority, []).append(float(o.o_totalprice))
    for r in rows_of(approx.order_price_quantiles(spark, odd)):
        prices = sorted(groups[r.o_orderpriority])
        assert r.orders == len(prices)
        for q, v in zip(approx.QUANTILES, [r.p25, r.p50, r.p75, r.p99]):
            assert v in prices
            exact = math.ceil(q * len(prices))
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert min(abs(k - exact) for k in ranks) <= max(1, 0.01 * len(prices))


def test_heavy_hitters(spark, odd):
    con = duck(odd)
    n = con.sql("SELECT COUNT(*) FROM order_line").fetchall()[0][0]
    exact = dict(con.sql(f"SELECT l_partkey, COUNT(*) FROM order_line GROUP BY 1 HAVING COUNT(*) >= {0.01 * n}")
                 .fetchall())
    got = {r.l_partkey: r.lines for r in rows_of(approx.heavy_hitter_parts(spark, odd))}
    assert exact and set(exact) <= set(got)
    for k, v in got.items():
        assert v >= 0.009 * n
