import datetime as dt

import pytest

from ordermill.operators.quality import QualityGateError
from ordermill.plans import cleaning
from ordermill.schemas import DDL
from ordermill.tables import Tables
from tests.helpers import assert_same_rows, duck, rows_of

# A small made-up purchases export with repeats, gaps, outliers and odd names.
E1 = [
    (1, 1, "Ann Lee", 30, "Female", 100.0, "2024-01-01"),
    (2, 1, "Ann Lee", 30, "Female", 100.0, "2024-01-01"),
    (3, 1, "Ann Lee", 30, "Female", 300.0, "2024-01-02"),
    (4, 2, "Bo", None, "Male", 50.0, "2024-01-03"),
    (5, 3, "Cy De Vos", 31, None, None, "2024-01-04"),
    (6, 4, "Di Fox", 100, "Female", 1000.0, "2024-01-05"),
    (7, 5, "Ed Gray", 101, "Male", 10.0, "2024-01-06"),
    (8, 6, "Flo Hu", 40, "Female", 1000.25, "2024-01-07"),
    (9, 6, "Flo Hu", 40, "Female", 20.0, "2024-01-08"),
    (10, 7, None, 20, "female", 5.0, "2024-01-09"),
    (11, 8, " Pad  Ded", 15, "Non-binary", 7.0, "2024-01-09"),
]


@pytest.fixture()
def e1(spark):
    rows = [r[:6] + (dt.date.fromisoformat(r[6]),) for r in E1]
    return Tables(spark, frames={"purchase_log": spark.createDataFrame(rows, DDL["purchase_log"])})


def test_clean_first_per_customer(spark, e1, tmp):
    got = rows_of(cleaning.clean_purchases(spark, e1, target=f"{tmp}/clean"))
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("Ann", "Lee", 30, "Female", 100.0, dt.date(2024, 1, 1)),
        ("Bo", "", 0, "Male", 50.0, dt.date(2024, 1, 3)),
        ("Cy", "De", 31, None, 0.0, dt.date(2024, 1, 4)),
        ("Di", "Fox", 100, "Female", 1000.0, dt.date(2024, 1, 5)),
        (None, None, 20, "female", 5.0, dt.date(2024, 1, 9)),
        ("", "Pad", 15, "Non-binary", 7.0, dt.date(2024, 1, 9)),
    ], key=repr)


def test_clean_distinct_rows(spark, e1):
    got = rows_of(cleaning.clean_purchases_distinct(spark, e1))
    firsts = sorted((r.First_Name or "", r.Purchase_Amount) for r in got)
    assert firsts == sorted([("Ann", 100.0), ("Ann", 300.0), ("Bo", 50.0), ("Cy", 0.0), ("Di", 1000.0),
                             ("Flo", 20.0), ("", 5.0), ("", 7.0)])


def test_summaries(spark, e1):
    totals = {r.Gender: r.total_purchase_amount for r in rows_of(cleaning.total_by_gender(spark, e1))}
    assert totals == {"Female": 1100.0, "Male": 50.0, None: 0.0, "female": 5.0, "Non-binary": 7.0}
    bands = {r.Age_Group: r.avg_purchase_amount for r in rows_of(cleaning.avg_by_age_group(spark, e1))}
    assert bands == {"18-30": pytest.approx(52.5), "31-40": 0.0, "Other": pytest.approx((50 + 1000 + 7) / 3)}
    flags = {r.Customer_ID: r.Gender_Binary for r in rows_of(cleaning.gender_binary(spark, e1))}
    assert flags == {1: 0, 2: 1, 3: 1, 4: 0, 7: 1, 8: 1}


def test_quality_gate_keeps_report_and_stops(spark, e1, tmp):
    report = rows_of(cleaning.purchase_quality_gate(spark, e1, report_dir=f"{tmp}/report"))
    assert {(r.rule, r.violations, r.status) for r in report} == {("is_complete", 0, "PASS"),
                                                                  ("is_unique", 3, "FAIL")}
    with pytest.raises(QualityGateError):
        cleaning.clean_purchases(spark, e1, target=f"{tmp}/never", gate=True)
    import os
    assert not os.path.exists(f"{tmp}/never")
    assert os.path.exists(f"{tmp}/report")


def test_cleaning_matches_sql_on_tables(spark, odd):
    sql = """
    WITH firsts AS (SELECT * FROM purchase_log QUALIFY row_number() OVER (PARTITION BY Customer_ID ORDER BY row_seq) = 1),
    filled AS (SELECT * REPLACE (COALESCE(Age, 0) AS Age, COALESCE(Purchase_Amount, 0) AS Purchase_Amount) FROM firsts)
    SELECT split_part(Customer_Name, ' ', 1), split_part(Customer_Name, ' ', 2), Age, Gender, Purchase_Amount, Purchase_Date
    FROM filled WHERE Age <= 100 AND Purchase_Amount <= 1000
    """
    assert_same_rows(rows_of(cleaning.clean(Tables(spark, odd).purchase_log)), duck(odd).sql(sql).fetchall())
    monthly = """
    WITH d AS (SELECT DISTINCT Customer_ID, Customer_Name, Age, Gender, Purchase_Amount, Purchase_Date FROM purchase_log),
    f AS (SELECT * REPLACE (COALESCE(Age, 0) AS Age, COALESCE(Purchase_Amount, 0) AS Purchase_Amount) FROM d)
    SELECT CAST(date_trunc('month', Purchase_Date) AS DATE), Gender, COUNT(*), COUNT(DISTINCT Customer_ID), SUM(Purchase_Amount)
    FROM f WHERE Age <= 100 AND Purchase_Amount <= 1000 GROUP BY 1, 2
    """
    assert_same_rows(rows_of(cleaning.monthly_by_gender(spark, odd)), duck(odd).sql(monthly).fetchall())


def test_split_name_on_single_spaces_without_trimming(spark):
    # Made-up names with doubled, leading and trailing spaces.
    df = spark.createDataFrame([("A  B",), (" C D",), ("E ",), ("",), (None,)], "Customer_Name STRING")
    got = [tuple(r) for r in cleaning.split_name(df).select("First_Name", "Last_Name").collect()]
    assert got == [("A", ""), ("", "C"), ("E", ""), ("", ""), (None, None)]


def test_failed_delivery_keeps_its_report_and_the_loaded_rows(spark, odd, tmp):
    from ordermill.operators.quality import QualityGateError
    from ordermill.sinks.parts import read_parts

    log = Tables(spark, odd).purchase_log
    good, schema = cleaning.dedup_first_per_customer(log), cleaning.clean(log).schema
    cleaning.load_delivery(spark, good, f"{tmp}/target", f"{tmp}/first")
    expected = cleaning.clean(good).count()
    with pytest.raises(QualityGateError):
        cleaning.load_delivery(spark, log.union(log), f"{tmp}/target", f"{tmp}/second")
    assert "FAIL" in {row.status for row in spark.read.parquet(f"{tmp}/second").collect()}
    assert read_parts(spark, f"{tmp}/target", schema).count() == expected > 0
