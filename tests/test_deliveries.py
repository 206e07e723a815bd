"""Tables and marts that grow delivery by delivery, and what changed between two snapshots."""

import glob
from collections import Counter

import pytest

from ordermill.operators.merge import extremes, merge_into, read_state
from ordermill.sinks import parts
from ordermill.tables import Tables


def test_appends_keep_every_row_in_few_files(spark, tmp, monkeypatch):
    monkeypatch.setattr(parts, "SEGMENT_WRITES", 6)
    path, expected, begun = f"{tmp}/table", Counter(), None
    for delivery in range(30):
        rows = [(delivery % 7, None if delivery % 5 else "x")] * (delivery % 4)
        parts.append(spark.createDataFrame(rows, "n int, s string"), path, most_parts=4)
        expected.update(rows)
        if delivery == 12:
            begun, then = parts.read_parts(spark, path, "n int, s string"), Counter(expected)
    assert Counter(map(tuple, parts.read_parts(spark, path, "n int, s string").collect())) == expected
    # Whoever began to read earlier still finds the rows of that time.
    assert Counter(map(tuple, begun.collect())) == then
    assert len(parts.live_parts(spark, path)) <= 9
    assert sum(row["rows"] for row in parts.data_files(spark, path, "n int, s string").collect()) == expected.total()
    # Segments of the log don't grow, however many there are.
    segments = glob.glob(f"{path}/log/*")
    assert len(segments) > 3 and max(len(glob.glob(f"{segment}/*.parquet")) for segment in segments) <= 8


def test_large_files_are_not_written_again(spark, tmp, monkeypatch):
    monkeypatch.setattr(parts, "SMALL_FILE", 40_000)
    parts.append(spark.range(30_000), tmp)
    large = parts.live_parts(spark, tmp)
    for start in range(0, 96_000, 6_000):
        parts.append(spark.range(start, start + 6_000), tmp, most_parts=4)
        files = parts.data_files(spark, tmp, "id long").collect()
        assert sum(file.bytes < 40_000 for file in files) < 8
    assert set(large) < set(parts.live_parts(spark, tmp))
    assert parts.read_parts(spark, tmp, "id long").groupBy().sum("id").first()[0] == sum(range(30_000)) + sum(range(96_000))


def test_many_small_files_of_one_append_are_merged(spark, tmp, monkeypatch):
    monkeypatch.setattr(parts, "SMALL_FILE", 40_000)
    # Appended rows come in many files when the advisory size is far below that of a data file.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    try:
        parts.append(spark.range(200_000), tmp)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = parts.data_files(spark, tmp, "id long").collect()
    assert sum(file.rows for file in files) == 200_000 and all(file.bytes >= 40_000 for file in files)


def test_an_unlisted_part_does_not_count(spark, tmp):
    parts.append(spark.range(3), tmp)
    spark.range(9).write.parquet(f"{tmp}/left-by-a-stopped-write")
    assert parts.read_parts(spark, tmp, "id long").count() == 3


def test_state_is_the_same_however_it_was_merged(spark, tmp):
    rule = extremes(["k"], {"high": "max", "low": "min"})
    rows = [(i % 5, i * 37 % 101, i * 53 % 97) for i in range(60)]
    for at in range(0, 60, 4):
        merge_into(spark, tmp, spark.createDataFrame(rows[at:at + 4], "k long, high long, low long"), rule, most_parts=2)
    expected = [(k, max(h for o, h, _ in rows if o == k), min(n for o, _, n in rows if o == k)) for k in range(5)]
    assert sorted(map(tuple, read_state(spark, tmp, rule, "k long, high long, low long").collect())) == expected


def with_lines(spark, root, lines):
    return Tables(spark, root, frames={"order_line": lines})


BEFORE = [(i, i % 3, "same", None) for i in range(40)] + [(50, 1, "gone", 1), (51, 1, "", 1), (52, 1, "a ", 1), (53, 1, "A", None), (54, 1, None, 1)]
AFTER = [(i, i % 3, "same", None) for i in range(40)] + [(51, 1, None, 1), (52, 1, "a", 2), (53, 1, "a", None), (54, 1, "b", 1), (60, 1, "new", 1)]
