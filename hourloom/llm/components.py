"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.common import written


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Add to each (node, other) the smallest of the node and its others."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("smallest"))
    return pairs.join(
        smallest.select(F.col("node").alias("of"), F.least("node", "smallest").alias("smallest")), F.col("node") == F.col("of")
    )


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component.

    ``edges`` has columns node and other. Returns (node, component) for every
    node with an edge to another one; component is NULL for none.

    Two steps alternate until nothing changes: every node ties its larger
    neighbours to the smallest one it knows, then its smaller ones. The number
    of edges never grows, and rounds grow with the logarithm of the longest
    chain. Each round is written, so a lost executor costs one round at most.
    """
    pairs = edges.filter("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    pairs, seen = written(pairs.distinct(), "edges"), None
    while True:
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _with_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        found = _with_smallest(larger.distinct())
        ties = F.explode(
            F.array(
                F.struct(F.col("node").alias("node"), F.col("smallest").alias("other")),
                F.struct(F.col("other").alias("node"), F.col("smallest").alias("other")),
            )
        )
        pairs = written(found.select(ties.alias("tie")).select("tie.*").filter("node != other").distinct(), "edges")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select("node", F.col("other").alias("component"))
        seen = state
