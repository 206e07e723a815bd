from pyspark.sql import Window
from pyspark.sql import functions as F
from ordermill.operators.dedup import first_by_key
from ordermill.operators.ranking import rank_desc
from ordermill.operators.topk import top_k_per_group
from tests.helpers import rows_of


def test_rank_desc_matches_window_rank_with_ties_and_hot_group(spark):
    # One hot group with most rows, small groups, many tied values and NULLs.
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 13).cast("string")))
        .alias("g"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise((F.col("id") * 7919 % 250).cast("double")).alias("v"),
        F.col("id"))
    got = {(r.id, r.rank) for r in rows_of(rank_desc(df, "g", "v", partitions=7))}
    w = Window.partitionBy("g").orderBy(F.desc("v"))
    expected = {(r.id, r.r) for r in rows_of(df.select("id", F.rank().over(w).alias("r")))}
    assert got == expected


def test_top_k_per_group_and_first_by_key(spark):
    df = spark.createDataFrame([("a", 3, 1), ("a", 5, 2), ("a", 5, 0), ("b", 1, 7)], "g STRING, v INT, k INT")
    top = sorted(tuple(r) for r in rows_of(top_k_per_group(df, ["g"], [F.desc("v"), F.asc("k")], 2)))
    assert top == [("a", 5, 0, 1), ("a", 5, 2, 2), ("b", 1, 7, 1)]
    first = sorted(tuple(r) for r in rows_of(first_by_key(df, ["g"], "k")))
    assert first == [("a", 5, 0), ("b", 1, 7)]


def test_rank_desc_across_small_arrow_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = spark.range(400).select((F.col("id") % 3).alias("g"), (F.col("id") % 11).cast("double").alias("v"),
                                     "id")
        got = {(r.id, r.rank) for r in rows_of(rank_desc(df, "g", "v", partitions=3))}
        w = Window.partitionBy("g").orderBy(F.desc("v"))
        assert got == {(r.id, r.r) for r in rows_of(df.select("id", F.rank().over(w).alias("r")))}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_rank_desc_null_groups_and_values_tie(spark):
    df = spark.createDataFrame([(None, None, 0), (None, None, 1), ("a", 2, 2), ("a", None, 3)],
                               "k STRING, v INT, seq BIGINT")
    got = {(r.seq, r.rank) for r in rows_of(rank_desc(df, "k", "v", partitions=2))}
    assert got == {(0, 1), (1, 1), (2, 1), (3, 2)}


def test_previous_in_group_matches_lag_over_hot_group(spark):
    from ordermill.operators.ranking import previous_in_group

    df = spark.range(3000).select(
        F.when(F.col("id") % 10 < 6, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string")))
        .alias("g"), F.col("id").alias("t"), (F.col("id") * 31 % 97).alias("v"))
    got = {(r.t, r.prev) for r in rows_of(previous_in_group(df, "g", "t", "v", "prev", partitions=9))}
    w = Window.partitionBy("g").orderBy("t")
    assert got == {(r.t, r.p) for r in rows_of(df.select("t", F.lag("v").over(w).alias("p")))}


def test_part_counts_once_it_is_in_the_log(spark, tmp):
    from ordermill.sinks.parts import add_part, live_parts, read_parts

    add_part(spark.range(3), tmp)
    # A write that stopped before its log entry.
    spark.range(50).write.parquet(f"{tmp}/stopped")
    assert read_parts(spark, tmp, "id LONG").count() == 3
    add_part(spark.range(0), tmp, replaces=live_parts(spark, tmp))
    assert read_parts(spark, tmp, "id LONG").count() == 0
