"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.storage import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of a link, ``component`` being the smallest node it reaches.

    ``links`` has two columns of one orderable type, in either direction; rows
    with a null end are ignored. Each round, every node looks at its
    neighbours' labels, each group of nodes with one label takes the smallest
    label that any of its members saw, and a move to a label that itself moves
    is followed to its end. Groups at least pair up, so long chains need a
    number of rounds that grows with the logarithm of their length. Labels are checkpointed every
    round; the loop ends when no label changes.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where(
        F.col("node").isNotNull() & F.col("other").isNotNull()
    )
    pairs = cut_lineage(pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct())
    labels = cut_lineage(pairs.groupBy("node").agg(F.min("other").alias("_other")).select(
        "node", F.least("node", "_other").alias("component")
    ))
    while True:
        seen = (
            pairs.join(labels.select(F.col("node").alias("other"), F.col("component").alias("seen")), "other")
            .groupBy("node").agg(F.min("seen").alias("seen"))
        )
        moves = (
            labels.join(seen, "node").groupBy("component").agg(F.min("seen").alias("seen"))
            .select("component", F.least("component", "seen").alias("next"))
        )
        moves = cut_lineage(moves)
        if moves.where(F.col("next") != F.col("component")).isEmpty():
            return labels
        # A label moves to a label that may itself move: follow all moves to their end, twice as far each time.
        while True:
            further = moves.select(F.col("component").alias("next"), F.col("next").alias("further"))
            jumps = moves.join(further, "next", "left").select(
                "component", F.coalesce("further", "next").alias("next"), (F.col("further") != F.col("next")).alias("moved")
            )
            jumps = cut_lineage(jumps)
            moves = jumps.drop("moved")
            if jumps.where("moved").isEmpty():
                break
        labels = cut_lineage(labels.join(moves, "component").select("node", F.col("next").alias("component")))
