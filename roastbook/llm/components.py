"""Connected components of a link table by randomised contraction.

Each round every node moves to the neighbour (or itself) with the smallest
random rank, and the links are rewritten between the nodes that remain. The
number of nodes falls by a constant factor a round in expectation, whatever the
shape of the graph, so long chains need few rounds too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastbook.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns ``a``, ``b``, long).

    ``component`` is one label per component: its smallest node. Links of a node
    with itself and null ends are ignored; nodes without other links are absent.
    """
    edges = staged(links.select("a", "b").filter("a <> b").distinct(), "links")
    labels = None
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def rank(c):
            return F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), c.alias("node"))

        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        moves = staged(
            both.groupBy("node").agg(F.min(rank(F.col("other"))).alias("best"))
            .select("node", F.least("best", rank(F.col("node"))).getField("node").alias("to")),
            "moves",
        )
        edges = staged(
            edges.join(moves.toDF("a", "a_to"), "a").join(moves.toDF("b", "b_to"), "b")
            .filter("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(),
            "links",
        )
        if labels is None:
            labels = moves.toDF("node", "label")
        else:
            labels = labels.join(moves.toDF("label", "to"), "label", "left").select(
                "node", F.coalesce("to", "label").alias("label")
            )
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = staged(labels, "labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
