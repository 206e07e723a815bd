"""Connected components of an undirected graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    In each round every node joins its first neighbour, and links between
    joined nodes fall away. Smaller nodes come first in the first two rounds,
    which settles stars around their smallest node at once. After that the
    order is random in each round, so long chains shrink by a constant share.
    """
    links = stored(links.select("a", "b").where("a != b"), "links")
    nodes, rounds = links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), []
    while not links.isEmpty():
        def order(column: str) -> Column:
            shuffled = F.xxhash64(F.lit(len(rounds)), column) if len(rounds) > 1 else F.lit(0).cast("long")
            return F.struct(shuffled.alias("order"), F.col(column).alias("id"))

        joins = stored(links.union(links.select("b", "a")).groupBy("a").agg(F.min(order("b")).alias("first"))
                       .select(F.col("a").alias("old"), F.least("first", order("a"))["id"].alias("new")), "joined_nodes")
        for column in ("a", "b"):
            links = links.join(joins.withColumnRenamed("old", column), column).drop(column).withColumnRenamed("new", column)
        links = stored(links.select("a", "b").where("a != b").distinct(), "links")
        rounds.append(joins)
    names = nodes.withColumn("name", F.col("node"))
    for joins in rounds:
        names = names.join(joins, names["name"] == joins["old"], "left").select("node", F.coalesce("new", "name").alias("name"))
    names = stored(names, "node_names")
    return names.join(names.groupBy("name").agg(F.min("node").alias("component")), "name").select("node", "component")
