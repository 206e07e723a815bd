"""Data-quality rules evaluated as single aggregations.

A report has one row per rule. All rules over one table are computed in one
pass (one aggregation with a column per rule), then unpivoted into rows, so a
report costs one scan per table however many rules it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised when a quality report holds a failing rule."""

    def __init__(self, failed: list):
        super().__init__(f"quality gate failed: {failed}")
        self.failed = failed


def status(violations: Column, bad: str = "FAIL") -> Column:
    return F.when(violations == 0, F.lit("PASS")).otherwise(F.lit(bad))


def one_pass(df: DataFrame, measures: dict[str, Column], rows_name: str = "rows") -> DataFrame:
    """Aggregate ``measures`` (name -> aggregate column) plus the row count in one pass,
    then return one row per measure: ``name``, ``rows_name``, ``value``."""
    agg = df.agg(F.count(F.lit(1)).alias(rows_name), *[m.alias(f"m{i}") for i, m in enumerate(measures.values())])
    stacked = agg.select(
        rows_name,
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("name"), F.col(f"m{i}").cast("bigint").alias("value"))
            for i, name in enumerate(measures)
        ])).alias("m"),
    )
    return stacked.select(F.col("m.name").alias("name"), rows_name, F.col("m.value").alias("value"))


def key_violations(keys: Sequence[str]) -> Column:
    """Rows with a fully non-null key minus the distinct such keys."""
    all_set = F.lit(True)
    for k in keys:
        all_set = all_set & F.col(k).isNotNull()
    return F.count_if(all_set) - F.count_distinct(*[F.col(k) for k in keys])


def unique_report(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """``table, key, rows, violations, status`` for one declared key."""
    r = one_pass(df, {",".join(keys): key_violations(keys)})
    return r.select(F.lit(table).alias("table"), F.col("name").alias("key"), "rows",
                    F.col("value").alias("violations"), status(F.col("value")).alias("status"))


def null_report(df: DataFrame, table: str, required: Sequence[str]) -> DataFrame:
    """``table, column, rows, nulls, required, status`` for every column of ``df``."""
    r = one_pass(df, {c: F.count_if(F.col(c).isNull()) for c in df.columns})
    req = F.col("name").isin(*required) if required else F.lit(False)
    return r.select(
        F.lit(table).alias("table"), F.col("name").alias("column"), "rows", F.col("value").alias("nulls"),
        req.alias("required"),
        F.when(req & (F.col("value") > 0), F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
    )


def orphan_count(referring: DataFrame, keys: Sequence[str], referenced: DataFrame,
                 target_keys: Sequence[str]) -> DataFrame:
    """One row: ``rows`` of ``referring`` and ``orphans`` whose non-null reference has no match.

    References are counted per distinct key first (map-side combined, so a hot
    key costs nothing extra), and only the distinct keys meet the referenced table.
    """
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    per_key = referring.where(nonnull).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    targets = referenced.select([F.col(t).alias(k) for k, t in zip(keys, target_keys)])
    orphans = per_key.join(targets, list(keys), "left_anti").agg(F.sum("n").alias("orphans"))
    total = referring.agg(F.count(F.lit(1)).alias("rows"))
    return total.select("rows", F.coalesce(orphans.scalar(), F.lit(0)).cast("bigint").alias("orphans"))


def gate(report: DataFrame, status_col: str = "status") -> DataFrame:
    """Raise :class:`QualityGateError` if any rule of a materialised report failed.

    The report is small (one row per rule), so collecting its failures is bounded.
    """
    failed = [r.asDict() for r in report.where(F.col(status_col) == "FAIL").collect()]
    if failed:
        raise QualityGateError(failed)
    return report


def conversion_failures(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Per column: rows, NULL values, and non-NULL values that would not convert to the target type.

    Values are trimmed before the conversion is tried, so surrounding white
    space is not counted as a failure. All columns are checked in one pass.
    """
    aggs = []
    for i, (c, ty) in enumerate(targets.items()):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.count_if(F.col(c).isNotNull() & F.trim(F.col(c).cast("string")).try_cast(ty).isNull()).alias(f"f{i}"),
        ]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(ty).alias("target_type"), F.col("rows"),
                 F.col(f"n{i}").alias("nulls"), F.col(f"f{i}").alias("failures"))
        for i, (c, ty) in enumerate(targets.items())
    ])).alias("r")).select("r.*")
