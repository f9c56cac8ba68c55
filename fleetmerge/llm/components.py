"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmerge.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a``, ``b``: long); the component is its smallest node.

    Each round first hangs every node's larger neighbours on its smallest one, then hangs every
    node and its smaller neighbours on the smallest of these, until only stars are left: about as
    many rounds as the logarithm of the longest path. Each round's links are written to the shared
    folder, so a lost executor costs one round, and no round makes more links than it reads. Nulls
    and links of a node to itself are ignored; an empty table has no components.
    """
    larger_first = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, state = stage(larger_first, "links"), None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        moved = hung.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = stage(least.withColumnRenamed("least", "b").unionByName(moved).distinct(), "links")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
