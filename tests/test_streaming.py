import os

import pytest
from pyspark.sql import functions as F

from ordermill.functions import net_price
from ordermill.operators.dedup import first_by_key
from ordermill.plans import weather as batch_weather
from ordermill.streaming import order_lines, purchases, weather
from ordermill.tables import Tables
from tests.helpers import assert_same_rows, rows_of


def land(df, landing, pieces, order):
    """Write ``df`` as ``pieces`` files of consecutive rows, oldest first."""
    os.makedirs(landing, exist_ok=True)
    staged = landing + "_staged"
    df.repartitionByRange(pieces, *order).sortWithinPartitions(*order).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.startswith("part-") and f.endswith(".parquet"))
    for i, f in enumerate(files):
        os.replace(f"{staged}/{f}", f"{landing}/{i:03d}.parquet")
        os.utime(f"{landing}/{i:03d}.parquet", (1000 + i, 1000 + i))


class Crash:
    def __init__(self, at):
        self.at = at

    def __call__(self, batch, batch_id):
        if batch_id == self.at:
            raise RuntimeError("stand-in crash")


def _twice(run):
    with pytest.raises(Exception):
        run(Crash(1))
    return run(None)


def test_first_purchase_stream_equals_batch(spark, odd, tmp):
    log = Tables(spark, odd).purchase_log
    land(log, f"{tmp}/in", 5, ["row_seq"])
    got = _twice(lambda hook: purchases.first_purchase_per_customer(
        spark, f"{tmp}/in", f"{tmp}/state", f"{tmp}/ck", 1, hook))
    assert_same_rows(rows_of(got), rows_of(first_by_key(log, ["Customer_ID"], "row_seq")))


def test_daily_revenue_stream_equals_batch(spark, odd, tmp):
    lines = Tables(spark, odd).order_line
    land(lines, f"{tmp}/in", 4, ["l_shipdate"])
    got = _twice(lambda hook: order_lines.daily_revenue(spark, f"{tmp}/in", f"{tmp}/state", f"{tmp}/ck", 1, hook))
    expected = lines.distinct().groupBy("l_shipdate").agg(
        F.count(F.lit(1)), F.sum(net_price()).cast("double"))
    assert_same_rows(rows_of(got), rows_of(expected))


def test_weather_extremes_stream_equals_batch(spark, odd, tmp):
    obs = Tables(spark, odd).weather_obs
    land(obs, f"{tmp}/in", 4, ["station_id", "obs_date"])
    got = _twice(lambda hook: weather.daily_extremes(
        spark, f"{tmp}/in", f"{tmp}/state", f"{tmp}/q", f"{tmp}/ck", 1, hook))
    ok = batch_weather.quality_passed(obs).where(F.col("element").isin("TMAX", "TMIN"))
    expected = ok.groupBy("station_id", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))),
        F.min(F.when(F.col("element") == "TMIN", F.col("value"))))
    assert_same_rows(rows_of(got), rows_of(expected))
