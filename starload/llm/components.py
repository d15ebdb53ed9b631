"""Connected components of a link table, by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest one, then does the
same for its smaller neighbours, until every tree is a star around its smallest
node.  The number of rounds grows with the logarithm of the number of nodes, long
chains included.  No node's neighbours are ever gathered: minima are pre-aggregated,
written, and joined to plain edges, so the join can split a node with many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.staging import stage


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction; ``edges`` are distinct (node, other) pairs of different numbers.

    ``larger``: every neighbour above the node moves to the smallest one around it.
    Otherwise: the node and its neighbours below it move to the smallest of those.
    """
    down = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    both = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other"))) if larger else down
    smallest = both.groupBy("node").agg(F.min("other").alias("to"))
    lowest = stage(smallest.select("node", F.least("node", "to").alias("to")), "lowest")
    moved = both.join(lowest, "node")
    if larger:
        out = moved.where("other > node").select(F.col("other").alias("node"), F.col("to").alias("other"))
    else:
        out = moved.select(F.col("other").alias("node"), F.col("to").alias("other")).unionByName(
            lowest.select("node", F.col("to").alias("other"))
        )
    return out.where("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``links`` has two long columns; order, repeats, self-links and nulls do not matter.
    Nodes without a link to another one are not returned.
    """
    first, second = links.columns
    edges = links.select(F.col(first).cast("long").alias("node"), F.col(second).cast("long").alias("other"))
    edges = stage(edges.where("node != other").distinct(), "links")
    state = None
    while True:
        edges = stage(_star(stage(_star(edges, larger=True), "links"), larger=False), "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other")), F.sum(F.hash("node", "other"))).first()
        if now == state or not now[0]:
            break
        state = now
    roots = edges.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
