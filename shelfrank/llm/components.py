"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of every node on the smallest node around it.

    ``links`` holds pairs (a, b) with a > b.  ``larger`` moves the neighbours
    above a node, otherwise those below it and the node itself.
    """
    if larger:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = around.join(lowest, "a")
    if larger:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b")))
            .filter("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every linked node; root is its component's smallest node.

    ``links`` has columns a and b of one orderable type; direction, repeats,
    loops and nulls don't matter.  Each step is written to the shared folder,
    and only a checksum of it reaches the driver.  The number of steps grows
    with the logarithm of the longest path.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "links")
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        seen = mark
        edges = stored(_star(_star(edges, True), False), "links")
