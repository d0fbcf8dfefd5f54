"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import staged


def _closer(pairs: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it.

    ``pairs`` holds (node, near). With ``both_ways`` the larger neighbours of
    each node are moved, otherwise the node itself and its smaller ones.
    """
    if both_ways:
        pairs = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    moved = pairs.join(least.withColumn("least", F.least("node", "least")), "node")
    if both_ways:
        moved = moved.where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
    else:
        moved = (moved.select(F.explode(F.array("node", "near")).alias("node"), F.col("least").alias("near")))
    return moved.where("node > near").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    Args:
        links: columns ``a`` and ``b``, one row per link in either direction;
            repeated links and links of a node to itself do no harm, links
            with a NULL end are left out.

    Returns:
        ``node`` and ``component`` for each node that is not the smallest of
        its component; no rows for an empty graph.

    Alternates two steps, each one grouping and one join: larger neighbours
    are linked to the smallest node around a node, then smaller ones. Trees
    become stars within a number of steps that grows with the logarithm of
    the component's size. Each pair of steps is written to the shared folder.
    """
    pairs = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
    pairs, before = staged(pairs, "links"), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return pairs.select("node", F.col("near").alias("component"))
        before = now
        pairs = staged(_closer(_closer(pairs, True), False), "links")
