from ordermill.plans import extract
from ordermill.plans import building_blocks as b
from ordermill.schemas import DDL
from ordermill.sinks.tables import create_table
from ordermill.tables import Tables
from tests.helpers import assert_same_rows, duck, rows_of


def test_accounts_append_by_position(spark, odd, tmp):
    source = Tables(spark, odd).account
    got = extract.accounts_to_warehouse(spark, odd, location=f"{tmp}/w1")
    assert_same_rows(rows_of(got), rows_of(source))
    assert [f.dataType.simpleString() for f in got.schema.fields][5] == "decimal(15,2)"
    create_table(spark, "warehouse_account_twice", DDL["account"], f"{tmp}/w2")
    extract.extract_to_warehouse(spark, source, "warehouse_account_twice")
    extract.extract_to_warehouse(spark, source, "warehouse_account_twice")
    assert spark.table("warehouse_account_twice").count() == 2 * source.count()


def test_append_matches_by_position_not_name(spark, tmp):
    create_table(spark, "positional_demo", "a INT, b STRING", f"{tmp}/p")
    spark.createDataFrame([("x", 1)], "b STRING, a INT").selectExpr("a AS b", "b AS a").write.insertInto(
        "positional_demo")
    assert [tuple(r) for r in spark.table("positional_demo").collect()] == [(1, "x")]


def test_date_shift_and_cast_blocks(spark, odd):
    got = rows_of(b.fn_date_shift(spark, odd))
    expected = duck(odd).sql(
        "SELECT o_orderkey, CAST(o_orderdate - INTERVAL 90 DAY AS DATE), CAST(o_orderdate + INTERVAL 3 MONTH AS DATE), "
        "CAST(o_orderdate + INTERVAL 1 YEAR AS DATE) FROM purchase_order").fetchall()
    assert_same_rows(got, expected)
    cast = rows_of(b.fn_cast(spark, odd))
    expected = duck(odd).sql(
        "SELECT station_id, CAST(value AS DOUBLE), CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') "
        "THEN try_strptime(obs_date, '%Y%m%d')::DATE END, TRY_CAST(obs_time AS INTEGER) FROM weather_obs").fetchall()
    assert_same_rows(cast, expected)
