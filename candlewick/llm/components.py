"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import stored


def _towards_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the least among the node and its neighbours.

    ``both_ways`` relinks the neighbours above each node; otherwise the node and
    its neighbours below it. Minima are combined before the shuffle and joined
    back, so a node with very many links never fills one task. There are as many
    minima as nodes, so the join shuffles them rather than broadcast them all.
    """
    near = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if both_ways:
        near = near.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = near.groupBy("node").agg(F.min("near").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    moved = near.join(least.hint("merge"), "node")
    if both_ways:
        out = moved.where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        out = (moved.where("near > least").select(F.col("near").alias("high"), F.col("least").alias("low"))
               .unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low"))))
    return out.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: non-null, comparable).

    The component is its least node. Alternates two relinking steps, each a few
    shuffles of the links, until every link points at its component; the number
    of passes grows with the logarithm of the longest chain. Links of a node to
    itself and repeated links are ignored.
    """
    current = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                                  F.least("a", "b").alias("low")).distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        current = stored(_towards_least(_towards_least(current, True), False), "links")
    return (current.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(current.select(F.col("low").alias("node"), F.col("low").alias("component")))
            .distinct())
