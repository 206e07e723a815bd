from ordermill.functions import (date_from_epoch_ms, host_of, parse_yyyymmdd, shift_date,
                                 strip_unicode_space)


def test_strip_unicode_space(spark):
    df = spark.createDataFrame([("  a b\t",), ("x",), (None,), (" \n",)], "s STRING")
    assert [r[0] for r in df.select(strip_unicode_space("s")).collect()] == ["a b", "x", None, ""]


def test_parse_yyyymmdd(spark):
    df = spark.createDataFrame([("20240229",), ("20230229",), ("2O230105",), ("",), ("2023-07-04",), (None,)],
                               "s STRING")
    got = [r[0] for r in df.select(parse_yyyymmdd("s")).collect()]
    assert [str(g) if g else None for g in got] == ["2024-02-29", None, None, None, None, None]


def test_host_and_epoch(spark):
    df = spark.createDataFrame([("HTTPS://User@Ex.Test:8/p", 86_399_999), ("/rel", 86_400_000), (None, -1),
                                ("http://[::1]:8080/x", 0), ("https://a.b?q=1", 0), ("ftp://x.y/", 0)],
                               "u STRING, ms BIGINT")
    got = df.select(host_of("u"), date_from_epoch_ms("ms").cast("string")).collect()
    assert [tuple(r) for r in got] == [("ex.test", "1970-01-01"), (None, "1970-01-02"), (None, "1969-12-31"),
                                       ("[::1]", "1970-01-01"), ("a.b", "1970-01-01"), (None, "1970-01-01")]


def test_shift_date(spark):
    row = spark.range(1).select(shift_date("1998-12-01", "-90 day"), shift_date("1996-01-31", "+1 month"),
                                shift_date("1994-01-01", "+1 year")).first()
    assert [str(v) for v in row] == ["1998-09-02", "1996-02-29", "1995-01-01"]
