import pytest

from ordermill.operators.quality import QualityGateError, gate
from ordermill.plans import quality
from tests.helpers import assert_same_rows, duck, rows_of


@pytest.fixture(scope="module", params=["sf", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_unique_keys(spark, root):
    con = duck(root)
    expected = []
    for table, keys in quality.DECLARED_KEYS.items():
        k = ", ".join(keys)
        nonnull = " AND ".join(f"{c} IS NOT NULL" for c in keys)
        rows, viol = con.sql(
            f"SELECT COUNT(*), COUNT(*) FILTER (WHERE {nonnull}) - "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT {k} FROM {table} WHERE {nonnull})) FROM {table}").fetchall()[0]
        expected.append((table, ",".join(keys), rows, viol, "PASS" if viol == 0 else "FAIL"))
    assert_same_rows(rows_of(quality.unique_keys(spark, root)), expected)


def test_complete_columns(spark, root):
    con = duck(root)
    expected = []
    for table in quality.DECLARED_KEYS:
        cols = [r[0] for r in con.sql(f"DESCRIBE {table}").fetchall()]
        for c in cols:
            rows, nulls = con.sql(f"SELECT COUNT(*), COUNT(*) - COUNT({c}) FROM {table}").fetchall()[0]
            req = c in quality.REQUIRED_COLUMNS
            expected.append((table, c, rows, nulls, req, "FAIL" if req and nulls else "PASS"))
    assert_same_rows(rows_of(quality.complete_columns(spark, root)), expected)


def test_referential_integrity(spark, root):
    con = duck(root)
    expected = []
    for name, src, cols, dst, keys in quality.REFERENCES:
        cond = " AND ".join(f"d.{k} = s.{c}" for c, k in zip(cols, keys))
        nonnull = " AND ".join(f"s.{c} IS NOT NULL" for c in cols)
        rows = con.sql(f"SELECT COUNT(*) FROM {src}").fetchall()[0][0]
        orphans = con.sql(f"SELECT COUNT(*) FROM {src} s WHERE {nonnull} AND NOT EXISTS "
                          f"(SELECT 1 FROM {dst} d WHERE {cond})").fetchall()[0][0]
        expected.append((name, rows, orphans, "PASS" if orphans == 0 else "WARN"))
    got = rows_of(quality.referential_integrity(spark, root))
    assert_same_rows(got, expected)
    assert any(r.orphans > 0 for r in got)


def test_value_ranges(spark, root):
    sql = """
    SELECT 'quantity', COUNT(l_quantity), COUNT(*) FILTER (WHERE l_quantity NOT BETWEEN 1 AND 50) FROM order_line
    UNION ALL SELECT 'discount', COUNT(l_discount), COUNT(*) FILTER (WHERE l_discount NOT BETWEEN 0 AND 0.10) FROM order_line
    UNION ALL SELECT 'tax', COUNT(l_tax), COUNT(*) FILTER (WHERE l_tax NOT BETWEEN 0 AND 0.08) FROM order_line
    UNION ALL SELECT 'returnflag', COUNT(l_returnflag), COUNT(*) FILTER (WHERE l_returnflag NOT IN ('R','A','N')) FROM order_line
    UNION ALL SELECT 'linestatus', COUNT(l_linestatus), COUNT(*) FILTER (WHERE l_linestatus NOT IN ('O','F')) FROM order_line
    UNION ALL SELECT 'receipt_after_ship', COUNT(*) FILTER (WHERE l_receiptdate IS NOT NULL AND l_shipdate IS NOT NULL),
                     COUNT(*) FILTER (WHERE l_receiptdate < l_shipdate) FROM order_line
    """
    expected = [(r, c, v, "PASS" if v == 0 else "FAIL") for r, c, v in duck(root).sql(sql).fetchall()]
    assert_same_rows(rows_of(quality.value_ranges(spark, root)), expected)


def test_duplicate_lines(spark, root):
    sql = """
    SELECT l_orderkey, l_linenumber, COUNT(*) AS copies,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_line i
             WHERE i.l_orderkey = o.l_orderkey AND i.l_linenumber = o.l_linenumber)) AS distinct_rows
    FROM order_line o GROUP BY l_orderkey, l_linenumber HAVING COUNT(*) > 1
    """
    got = rows_of(quality.duplicate_lines(spark, root))
    assert got
    assert_same_rows(got, duck(root).sql(sql).fetchall())


def test_dedup_order_lines_writes_distinct_rows(spark, root, tmp):
    out = quality.dedup_order_lines(spark, root, target=f"{tmp}/lines")
    expected = duck(root).sql("SELECT DISTINCT * FROM order_line").fetchall()
    assert_same_rows(rows_of(out), expected)
    keys = out.groupBy("l_orderkey", "l_linenumber").count().where("count > 1").count()
    assert keys == 0


def test_gate_raises_on_failure(spark):
    report = spark.createDataFrame([("r", "FAIL"), ("s", "PASS")], "rule STRING, status STRING")
    with pytest.raises(QualityGateError):
        gate(report)
    gate(report.where("status = 'PASS'"))
