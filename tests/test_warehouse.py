import contextlib
import io

from ordermill.plans import reports
from ordermill.plans.warehouse import bucket_order_tables
from tests.helpers import assert_same_rows, rows_of


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_bucketed_tables_join_without_shuffle(spark, sf, tmp):
    t = bucket_order_tables(spark, sf, buckets=8, location=tmp, prefix="bucket_test")
    lines, orders = t.order_line, t.purchase_order
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(lines.join(orders, lines.l_orderkey == orders.o_orderkey))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan
    assert_same_rows(rows_of(reports.large_orders(spark, t)), rows_of(reports.large_orders(spark, sf)))
