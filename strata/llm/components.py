"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``pairs(a, b)``; component is the smallest id reachable.

    Alternates the small-star and large-star steps: each links a node's
    neighbours to the smallest of them, so the number of rounds grows with the
    logarithm of the number of nodes. Neighbourhoods are only ever reduced by
    ``min`` and joined, never gathered, so a hub node is no bottleneck. Pairs with
    a null or with equal ends link nothing; no pairs give an empty table.
    """
    edges = stored(_downward(pairs), "edges")
    before = None
    while True:
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        near = edges.join(low, "a")
        small = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
        small = _downward(small)
        both = small.unionByName(small.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_downward(large), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionByName(roots).select(F.col("a").alias("id"), F.col("b").alias("component"))


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct pairs with the larger id first, without self-links."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
