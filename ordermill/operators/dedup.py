"""Deduplication operators: one row per key, chosen by an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str = "max") -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest (``max``) or least (``min``).

    Written as a ``max`` / ``min`` over a struct led by the ordering columns, so
    Spark combines rows map-side before the shuffle: a key holding a third of
    all rows costs one small partial result per task, not one huge sorted
    partition. The ordering must be unique within a key for the choice to be
    deterministic.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    agg = F.max(packed) if keep == "max" else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_pick"))
    return out.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in [*order, *others]]).select(df.columns)


def first_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the lowest ``order_col`` (e.g. file position)."""
    return pick_per_key(df, keys, [order_col], "min")
