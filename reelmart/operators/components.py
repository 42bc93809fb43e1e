"""Connected components of a link table, by repeatedly re-hanging nodes on smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import checkpoint_dir


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node except the smallest.

    ``links`` has the columns ``node`` and ``other``, in any direction, repeats allowed. Each
    round first links the larger neighbours of a node to its smallest one, then does the same
    for the smaller neighbours, until every node hangs on its component's smallest node. The
    rounds grow with the logarithm of the longest chain; each ends in a shared checkpoint.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.filter("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct()
    before = None
    while True:
        edges = edges.checkpoint()
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == before or state[0] == 0:
            return edges.select("node", F.col("other").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = _smallest(both).select("node", F.least("node", "least").alias("least"))
        hung = both.join(least, "node").filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        hung = hung.distinct()
        joined = hung.join(_smallest(hung), "node")
        edges = joined.select(
            F.inline(
                F.array(
                    F.struct(F.col("node"), F.col("least").alias("other")),
                    F.struct(F.col("other").alias("node"), F.col("least").alias("other")),
                )
            )
        )
        edges = edges.filter("node != other").distinct()
