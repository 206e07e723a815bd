"""Property checks of the order-free operators on random small inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.operators.dedup import first_by_key, pick_per_key
from ordermill.operators.merge import best_row, merge_into, read_state
from ordermill.operators.ranking import rank_desc

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5) | st.none(), st.integers(0, 10**6)),
    min_size=1, max_size=40, unique_by=lambda r: r[2])

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ROWS, split=st.integers(1, 5))
def test_merge_is_batch_and_order_free(spark, tmp_path_factory, rows, split):
    df = spark.createDataFrame(rows, "k STRING, v INT, seq BIGINT")
    expected = sorted((tuple(r) for r in pick_per_key(df, ["k"], ["v", "seq"]).collect()), key=repr)
    path, rule = str(tmp_path_factory.mktemp("state")), best_row(["k"], ["v", "seq"])
    batches = [rows[i::split] for i in range(split)]
    for batch in reversed(batches):
        if batch:
            merge_into(spark, path, spark.createDataFrame(batch, df.schema), rule, most_parts=2)
    merge_into(spark, path, spark.createDataFrame(batches[0], df.schema), rule, most_parts=2)
    assert sorted((tuple(r) for r in read_state(spark, path, rule, df.schema).collect()), key=repr) == expected


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 6))
def test_rank_matches_window_rank(spark, rows, parts):
    df = spark.createDataFrame(rows, "k STRING, v INT, seq BIGINT")
    got = {(r.seq, r.rank) for r in rank_desc(df, "k", "v", partitions=parts).collect()}
    w = Window.partitionBy("k").orderBy(F.desc("v"))
    assert got == {(r.seq, r.r) for r in df.select("seq", F.rank().over(w).alias("r")).collect()}


@SETTINGS
@given(rows=ROWS)
def test_first_by_key_keeps_lowest_position(spark, rows):
    df = spark.createDataFrame(rows, "k STRING, v INT, seq BIGINT")
    got = {r.k: (r.v, r.seq) for r in first_by_key(df, ["k"], "seq").collect()}
    expected = {}
    for k, v, seq in sorted(rows, key=lambda r: r[2]):
        expected.setdefault(k, (v, seq))
    assert got == expected


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 6))
def test_previous_in_group_matches_lag(spark, rows, parts):
    from ordermill.operators.ranking import previous_in_group

    df = spark.createDataFrame(rows, "k STRING, v INT, seq BIGINT")
    got = {(r.seq, r.prev) for r in previous_in_group(df, "k", "seq", "v", "prev", partitions=parts).collect()}
    w = Window.partitionBy("k").orderBy("seq")
    assert got == {(r.seq, r.p) for r in df.select("seq", F.lag("v").over(w).alias("p")).collect()}
