"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), until the edge
set stops changing.  Every step is a grouped aggregate and a join, so the
work is spread over the cluster; the number of rounds grows with the
logarithm of the component size, not with its diameter.  Each round is
checkpointed so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        e.select(F.col("dst").alias("a"), F.col("src").alias("b")))


def _large_star(e: DataFrame) -> DataFrame:
    both = _both_ways(e)
    m = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (both.join(m, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    le = _both_ways(e).where(F.col("b") <= F.col("a"))
    m = le.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    to_min = le.join(m, "a").select(F.col("b").alias("src"), F.col("m").alias("dst"))
    self_to_min = m.select(F.col("a").alias("src"), F.col("m").alias("dst"))
    return to_min.unionByName(self_to_min).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """``(node, component)`` for every node named in ``edges(src, dst)``;
    ``component`` is the smallest node id of the node's component.  Self
    loops only register a node."""
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    e = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    if checkpoint:
        e = e.checkpoint()
    changed = True
    while changed:
        nxt = _small_star(_large_star(e))
        if checkpoint:
            nxt = nxt.checkpoint()
        changed = not nxt.exceptAll(e).isEmpty() or not e.exceptAll(nxt).isEmpty()
        e = nxt
    label = e.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.join(label.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
