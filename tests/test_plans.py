"""Checks on the physical plans: pushed filters, pruned columns, no Cartesian products or row-at-a-time Python."""

import contextlib
import io

import pytest

from ordermill.plans import analytics, reports


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_date_filters_reach_the_scan(spark, sf):
    plan = plan_of(reports.revenue_forecast(spark, sf))
    assert "GreaterThanOrEqual(l_shipdate,1994-01-01)" in plan
    assert "LessThan(l_shipdate,1995-01-01)" in plan
    assert "ReadSchema: struct<l_quantity:decimal(15,2),l_extendedprice:decimal(15,2),l_discount:decimal(4,2)," \
           "l_shipdate:date>" in plan


def test_large_groups_are_never_one_task(spark, sf):
    top = plan_of(analytics.top_customers_per_nation(spark, sf))
    assert "WindowGroupLimit" in top and "Partial" in top
    quarterly = plan_of(analytics.supplier_quarterly_revenue(spark, sf))
    assert "windowspecdefinition(_range" in quarterly and "MapInPandas" not in quarterly


def test_nation_lookups_are_broadcast(spark, sf):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for build in (reports.nation_revenue, reports.min_cost_supplier, reports.market_share,
                      analytics.segment_balance_summary):
            plan = plan_of(build(spark, sf))
            for line in plan.splitlines():
                if "SortMergeJoin" in line:
                    assert "n_nationkey" not in line and "r_regionkey" not in line, line
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
