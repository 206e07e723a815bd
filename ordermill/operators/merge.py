"""Keyed merges into stored tables (upserts), idempotent under retries.

A state table keeps one row per key. A rule says which: the row that ranks
highest or lowest, or the extremes of single columns. Rules are commutative and
idempotent, so the result does not depend on batch order or size, and replaying
a batch after a failure changes nothing.

A merge appends the batch's own best rows and leaves the stored ones alone, so
it costs what the batch costs. The rule is applied again when the table is read,
and when parts of one size are merged (see ``ordermill.sinks.parts``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.dedup import pick_per_key
from ordermill.sinks.parts import MOST_PARTS, append, read_parts

Rule = Callable[[DataFrame], DataFrame]


def best_row(keys: Sequence[str], order: Sequence[str], keep: str = "max") -> Rule:
    """Per key, the row whose ``order`` columns are greatest (``max``) or least (``min``)."""
    return lambda rows: pick_per_key(rows, keys, order, keep)


def extremes(keys: Sequence[str], columns: dict[str, str]) -> Rule:
    """Per key, the ``max`` or ``min`` of each of the ``columns``."""
    functions = {"max": F.max, "min": F.min}
    return lambda rows: rows.groupBy(*keys).agg(*[functions[how](c).alias(c) for c, how in columns.items()])


def merge_into(spark: SparkSession, path: str, batch: DataFrame, rule: Rule, most_parts: int = MOST_PARTS) -> None:
    """Upsert ``batch`` into the state table at ``path``."""
    append(rule(batch), path, rule, most_parts)


def read_state(spark: SparkSession, path: str, rule: Rule, schema: StructType | str) -> DataFrame:
    """The stored state, one row per key; empty when nothing was merged yet."""
    return rule(read_parts(spark, path, schema))
