"""Physical layout of the order tables for repeated workloads.

Most reports join order lines to their orders. Storing both tables bucketed by
the order key (same bucket count) makes that join shuffle-free for every job
that reads them afterwards: the one-time bucketing cost is paid back by each
report that no longer shuffles the line table for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ordermill.session import run_dir
from ordermill.sinks.tables import write_bucketed
from ordermill.tables import Tables, tables_of


def bucket_order_tables(spark: SparkSession, source, buckets: int, location: str | None = None,
                        prefix: str | None = None) -> Tables:
    """Store order lines and orders bucketed by order key; return tables reading them.

    The other raw tables are still read from ``source``.
    """
    t = tables_of(spark, source)
    location = location or run_dir(spark, "bucketed")
    prefix = prefix or f"ordermill_{uuid.uuid4().hex[:8]}"
    lines = f"{prefix}_order_line"
    orders = f"{prefix}_purchase_order"
    write_bucketed(t.order_line, lines, f"{location}/order_line", "l_orderkey", buckets)
    write_bucketed(t.purchase_order, orders, f"{location}/purchase_order", "o_orderkey", buckets)
    return Tables.from_catalog(spark, {"order_line": lines, "purchase_order": orders}, root=t.root)
