"""Links between similar sets that share a bucket, without pairs of whole groups.

All nodes of a bucket gather around its smallest node.  Nodes that share many
buckets, as copies do, mostly have the same smallest node, so each node joins
few such gatherings, and any two nodes of one bucket meet in one.  There their
full sets are compared, and only links that tie components together are
returned: n nodes give at most n - 1 links.

A large gathering is dealt to several tasks, each with the gathering's
smallest node.  Only nodes that this leaves outside the main component are
compared with the nodes of the other tasks as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import attach_groups, stored, whole_groups

BLOCK_NODES, BLOCK_MEMBERS = 512, 1 << 18     # nodes and set members of a gathering that one task compares


def spanning_links(members: np.ndarray, sizes: np.ndarray, roots: np.ndarray,
                   percent: int) -> Iterator[tuple[int, int]]:
    """Links that tie sets of Jaccard similarity ``percent`` or more into components.

    ``members`` holds the sets one after another, each member once per set.
    Sets of equal ``roots`` are tied already.
    """
    ids = np.unique(members, return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    present = np.zeros(int(ids.max()) + 1 if len(ids) else 1, bool)
    left = np.arange(len(sizes))                       # sets that no component has reached yet
    flat, queue = ids, []
    while len(left) > 1 or (queue and len(left)):
        if not queue:
            queue = [int(left[0])]
            reached = left == left[0]
        else:
            reached = np.zeros(len(left), bool)
        now = queue.pop()
        mine = ids[starts[now]:starts[now] + sizes[now]]
        present[mine] = True
        ends = np.cumsum(sizes[left])
        common = np.diff(np.concatenate([[0], np.cumsum(present[flat])])[np.concatenate([[0], ends])])
        present[mine] = False
        tied = (roots[left] == roots[now]) & ~reached
        alike = (100 * common >= percent * (sizes[left] + sizes[now] - common)) & ~reached & ~tied
        once = np.zeros(len(left), bool)               # one link to each component is enough
        where = np.flatnonzero(alike)
        once[where[np.unique(roots[left[where]], return_index=True)[1]]] = True
        for other in left[once]:
            yield now, int(other)
        joined = np.isin(roots[left], roots[left[once]]) & ~reached
        queue.extend(left[tied | joined].tolist())
        reached |= tied | joined
        if reached.any():
            flat = flat[np.repeat(~reached, sizes[left])]
            left = left[~reached]


def _links_task(read_sets: Callable[[pa.Table], list[np.ndarray]], percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "place"):
            nodes, roots = table["node"].to_numpy(), table["root"].to_numpy()
            a, b = [], []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                sets = read_sets(table.slice(start, stop - start))
                for i, j in spanning_links(np.concatenate(sets), np.array([len(m) for m in sets]),
                                           roots[start:stop], percent):
                    a.append(nodes[start + i])
                    b.append(nodes[start + j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def similar_components(buckets: DataFrame, sizes: DataFrame, with_contents: Callable[[DataFrame], DataFrame],
                       read_sets: Callable[[pa.Table], list[np.ndarray]], percent: int) -> DataFrame:
    """Return (node, root) for every node that similar sets tie to another one.

    ``buckets`` has columns bucket and node (a long), each pair once, and
    ``sizes`` node and size.  ``with_contents`` adds to rows with a column node
    the columns from which ``read_sets`` then makes each row's set, an array of
    distinct numbers.  Two sets are tied if their Jaccard similarity is at least
    ``percent`` / 100 and they share a bucket.  ``root`` is the smallest node
    of a component.
    """
    def compared(placed: DataFrame) -> DataFrame:
        """Links within each place; in its order by node the centre comes first."""
        return stored(placed.join(contents, "node").repartition("place").dropDuplicates(["place", "node"])
                      .sortWithinPartitions("place", "node")
                      .mapInArrow(_links_task(read_sets, percent), "a long, b long"), "links")

    centres = buckets.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last"),
                                            F.count(F.lit(1)).alias("n")).filter("n > 1")
    centres = stored(centres, "buckets")
    pairs = centres.filter("n = 2").select("centre", F.col("last").alias("node"))
    # Merge joins at every size: what they join grows with the documents.
    larger = buckets.hint("merge").join(centres.filter("n > 2").select("bucket", "centre"), "bucket").select("centre", "node")
    around = stored(pairs.union(larger).filter("node != centre").distinct(), "gatherings")

    weighed = around.join(sizes, "node")
    gatherings = weighed.groupBy("centre").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total")).withColumn(
        "blocks", F.ceil(F.greatest(F.col("n") / BLOCK_NODES, F.col("total") / BLOCK_MEMBERS)).cast("int"))
    gatherings = stored(gatherings.select("centre", "n", "blocks"), "gathering-sizes")
    dealt = stored(attach_groups(around, gatherings, "centre", "n", around.count()).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "dealt")

    with_centres = dealt.select("centre", "node", "block").union(
        gatherings.select("centre", F.col("centre").alias("node"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    # Only nodes with a partner need their contents, which are looked up once for both comparisons.
    contents = stored(with_contents(with_centres.select("node").distinct()), "contents")
    links = compared(with_centres.select(F.xxhash64("centre", "block").alias("place"), "node",
                                         F.col("node").alias("root")))
    roots = connected_components(links)

    split = dealt.filter("blocks > 1")
    rooted = split.join(roots, "node", "left").select("centre", "node", "block", "blocks", F.coalesce("root", "node").alias("root"))
    main = (rooted.groupBy("centre", "root").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("centre").agg(F.max_by("root", "n").alias("main"), F.count(F.lit(1)).alias("parts")).filter("parts > 1"))
    rooted = stored(rooted.join(main.select("centre", "main"), "centre"), "rooted")
    # Every node outside the main component goes to all blocks, in rows of places by its own block.
    outside = rooted.filter("root != main").withColumn("column", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = outside.groupBy("centre").agg(F.collect_set("block").alias("rows"))
    inside = rooted.join(rows, "centre").select("centre", F.explode("rows").alias("row"), F.col("block").alias("column"),
                                                "node", "root")
    placed = stored(outside.select("centre", F.col("block").alias("row"), "column", "node", "root").union(inside)
                    .select(F.xxhash64("centre", "row", "column").alias("place"), "node", "root"), "placed")
    late = None if placed.isEmpty() else compared(placed)
    return roots if late is None or late.isEmpty() else connected_components(links.union(late))
