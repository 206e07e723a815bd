"""Tables made of parts: folders that are written once and listed in a log.

A part counts from the moment its row is in the log, which is written last. That row also
names the parts it replaces. A stopped write therefore changes nothing, and
replaced parts stay readable for whoever is still reading them.

Small parts are merged by levels: when a level has enough of them, one part of
the next level takes their place. A row is so written again a few times only,
however many appends there are. Appended rows whose files are large enough are never
written again. The log comes in segments. Each begins with a
list of all parts that count, so nobody reads more than the last one.

A table has one writer at a time and any number of readers.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = "part STRING, level INT, replaces ARRAY<STRING>, listed BOOLEAN, small_files INT, bytes BIGINT"

# Writes after which the log begins a new segment.
SEGMENT_WRITES = 32
# Parts of one level that a table may have before they are merged.
MOST_PARTS = 8
# Data files below this size are small.
SMALL_FILE = 32 << 20


def _segment(spark: SparkSession, path: str, number: int) -> list[Row]:
    """The rows of one log segment; empty if it has not begun."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log/{number}").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _last_segment(spark: SparkSession, path: str) -> tuple[int, list[Row]]:
    """Number and rows of the newest segment, found by doubling steps and then by halving them."""
    last, rows, step = 0, _segment(spark, path, 0), 1
    while found := rows and _segment(spark, path, last + step):
        last, rows, step = last + step, found, step * 2
    while step > 1:
        step //= 2
        if found := _segment(spark, path, last + step):
            last, rows = last + step, found
    return last, rows


def _live(log: Sequence[Row]) -> dict[str, Row]:
    replaced = {part for row in log for part in row.replaces}
    return {row.part: row for row in sorted(log) if row.part not in replaced}


def file_sizes(spark: SparkSession, path: str, parts: Sequence[str]) -> list[int]:
    """Bytes of each data file in the given parts. Neither the files nor their rows are read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load([f"{path}/{part}" for part in parts])
    return [row.length for row in files.select("length").collect()]


def live_parts(spark: SparkSession, path: str) -> list[str]:
    """Names of the parts that make up the table."""
    return list(_live(_last_segment(spark, path)[1]))


def add_part(rows: DataFrame, path: str, replaces: Sequence[str] = (), level: int = 0, prefix: str = "",
             compression: str | None = None) -> dict[str, Row]:
    """Write ``rows`` as a new part that takes the place of the parts in ``replaces``; returns the log row of each part that counts now."""
    part, spark = f"{prefix}{uuid.uuid4().hex}", rows.sparkSession
    rows.write.parquet(f"{path}/{part}", compression=compression)
    sizes = file_sizes(spark, path, [part])
    number, log = _last_segment(spark, path)
    entries = [Row(part=part, level=level, replaces=list(replaces), listed=False,
                   small_files=sum(size < SMALL_FILE for size in sizes), bytes=sum(sizes))]
    live = _live([*log, *entries])
    if sum(not row.listed for row in log) >= SEGMENT_WRITES:
        number, entries = number + 1, [Row(**row.asDict() | {"replaces": [], "listed": True}) for row in live.values()]
    # Literals in a plan are written faster than rows sent from Python.
    values = [F.struct(*[F.lit(value).alias(name) for name, value in entry.asDict().items()]) for entry in entries]
    (spark.range(1, numPartitions=1).select(F.inline(F.array(*values))).withColumn("replaces", F.col("replaces").cast("array<string>"))
     .write.mode("append").parquet(f"{path}/log/{number}"))
    return live


def read_parts(spark: SparkSession, path: str, schema: StructType | str, parts: Sequence[str] | None = None) -> DataFrame:
    """The rows of the given parts (default: all that count); empty if there are none."""
    parts = live_parts(spark, path) if parts is None else parts
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{part}" for part in parts])


def append(rows: DataFrame, path: str, merged: Callable[[DataFrame], DataFrame] | None = None,
           most_parts: int = MOST_PARTS) -> None:
    """Add ``rows`` to the table, then merge levels that are full. ``merged`` may combine rows of merged parts.

    Rows are gathered into files of the advisory size, so a small append is one file. Without ``merged``,
    only parts with small files are merged, into files that are not small any more if there are enough rows.
    """
    spark, schema = rows.sparkSession, rows.schema
    live = add_part(rows.hint("rebalance"), path)
    while True:
        levels = defaultdict(list)
        for row in live.values():
            if merged or row.small_files:
                levels[row.level].append(row)
        full = next((level for level in sorted(levels) if len(levels[level]) >= most_parts
                     or not merged and _many_small_files(levels[level], most_parts * 3 // 2)), None)
        if full is None:
            return
        parts = [row.part for row in levels[full]]
        together = read_parts(spark, path, schema, parts)
        if merged:
            together = merged(together).hint("rebalance")
        else:
            together = together.repartition(max(1, sum(row.bytes for row in levels[full]) // (SMALL_FILE * 3 // 2)))
        live = add_part(together, path, parts, full + 1)


def _many_small_files(parts: Sequence[Row], most: int) -> bool:
    """Whether parts of one level have too many small files. A part that was merged before is not merged again on its own."""
    return (len(parts) > 1 or parts[0].level == 0) and sum(row.small_files for row in parts) >= most


def data_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """``file``, ``bytes`` and ``rows`` of each data file that the table consists of; files without rows are left out."""
    return read_parts(spark, path, schema).groupBy(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).agg(
        F.count(F.lit(1)).alias("rows"))
