import pytest
from ordermill.plans import building_blocks as b
from ordermill.plans import cleaning
from tests.helpers import assert_same_rows, duck, rows_of

BLOCKS = sorted(n[:-4].lower() for n in dir(b) if n.endswith("_SQL") and not n.startswith("_"))
CLEANING = ["first_row_per_customer", "distinct_purchase_rows", "filled_purchases", "purchases_within_bounds",
            "split_customer_names", "total_by_gender", "avg_by_age_group"]


@pytest.mark.parametrize("name", BLOCKS)
def test_block_matches_sql(spark, odd, name):
    got = rows_of(getattr(b, name)(spark, odd))
    assert got
    assert_same_rows(got, duck(odd).sql(getattr(b, name.upper() + "_SQL")).fetchall())


@pytest.mark.parametrize("name", CLEANING)
def test_cleaning_step_matches_sql(spark, odd, name):
    got = rows_of(getattr(cleaning, name)(spark, odd))
    assert got
    assert_same_rows(got, duck(odd).sql(getattr(cleaning, name.upper() + "_SQL")).fetchall())


def test_array_blocks(spark, odd):
    got = {r.l_orderkey: r for r in rows_of(b.fn_array_get(spark, odd))}
    assert got and all(r.qty is None or r.qty >= 1 for r in got.values())
    assert b.fn_array_filter(spark, odd).count() == len(got)


def test_store_result_as_table(spark, odd, tmp):
    stored = b.store_result_as_table(spark, odd, name="returned_orders_test", location=f"{tmp}/t")
    assert stored.count() == b.join_semi_exists(spark, odd).count() > 0
