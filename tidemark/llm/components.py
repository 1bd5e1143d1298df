"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.layout import stored


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself.

    With ``larger_only`` only neighbours larger than the node move; else the
    node and its smaller neighbours do.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node with an edge.

    ``edges`` has two columns of ids; edges with a NULL end and loops count for
    nothing.  Stars are joined until every node hangs on the least node of its
    component, which takes about as many rounds as the logarithm of the longest
    path.  Each round is stored, so lost executors repeat one round at most.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    current = stored(pairs.filter(pairs[pairs.columns[2]]).select("a", "b").distinct(), "component-edges")
    before = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
        starred = _towards_least(_towards_least(current, True).filter("a > b").distinct(), False)
        current = stored(starred.distinct(), "component-edges")
