"""Ranking and lag inside groups that may be too large for one task.

A window over a group puts all its rows in one task. Here rows are first dealt
into ranges of (group, value), so a large group spans many ranges and ties stay
together. Spark's windows then run inside each range of a group, and a small
table with one row for each range of a group carries over what comes before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import stored

_RANGE = "_range"


def _in_ranges(df: DataFrame, partitions: int | None, *order: Column) -> DataFrame:
    """The rows, stored with the number of their range, as another run could draw other bounds."""
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(partitions, *order).withColumn(_RANGE, F.spark_partition_id()), "ranges")


def _with_carried(rows: DataFrame, carried: DataFrame, group: str) -> DataFrame:
    """Each row with ``_carried`` of its range of the group; null groups are a group."""
    carried = carried.select(F.col(group).alias("_group"), F.col(_RANGE).alias("_part"), "_carried")
    return rows.join(carried, (F.col(_RANGE) == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))


def rank_desc(df: DataFrame, group: str, value: str, rank_col: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """``df`` plus ``rank_col`` = 1 + rows of the same ``group`` with a greater ``value`` (ties share)."""
    rows = _in_ranges(df, partitions, F.asc(group), F.desc(value))
    earlier = Window.partitionBy(group).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(group, _RANGE).agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_carried", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))))
    inside = F.rank().over(Window.partitionBy(_RANGE, group).orderBy(F.desc(value)))
    ranked = _with_carried(rows.withColumn("_rank", inside), before, group)
    return ranked.select(*df.columns, (F.col("_rank") + F.col("_carried")).cast("int").alias(rank_col))


def previous_in_group(df: DataFrame, group: str, order: str, value: str, prev_col: str,
                      partitions: int | None = None) -> DataFrame:
    """``df`` plus ``prev_col`` = ``value`` of the previous row of the same ``group`` by ``order``.

    ``order`` should be unique within a group and not null.
    """
    rows = _in_ranges(df, partitions, F.asc(group), F.asc(order))
    last = (rows.groupBy(group, _RANGE).agg(F.max_by(value, order).alias("_last"))
            .withColumn("_carried", F.lag("_last").over(Window.partitionBy(group).orderBy(_RANGE))))
    inside = Window.partitionBy(_RANGE, group).orderBy(order)
    shifted = _with_carried(rows.withColumns({"_nth": F.row_number().over(inside), "_previous": F.lag(value).over(inside)}),
                            last, group)
    return shifted.select(*df.columns, F.when(F.col("_nth") == 1, F.col("_carried")).otherwise(F.col("_previous")).alias(prev_col))


def latest_in_group(df: DataFrame, group: str, order: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out`` = the last ``value`` that is not null up to each row of the same ``group`` by ``order``.

    ``order`` should be unique within a group and not null.
    """
    rows = _in_ranges(df, partitions, F.asc(group), F.asc(order))
    earlier = Window.partitionBy(group).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    last = (rows.groupBy(group, _RANGE).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_last"))
            .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)))
    inside = Window.partitionBy(_RANGE, group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = _with_carried(rows.withColumn("_own", F.last(value, ignorenulls=True).over(inside)), last, group)
    return filled.select(*df.columns, F.coalesce("_own", "_carried").alias(out))
