"""Resolve chains of parent links to their roots by pointer doubling.

Every node points to its parent; a node without a parent ends a chain.  Each
round replaces a node's pointer by its target's pointer, so the distance a
pointer covers doubles and a chain of length L resolves in about log2(L)
rounds of one join each.  Nodes whose chain revisits a node never reach an
end; when a round resolves nothing new, those remaining are cyclic and get
NULL.  Each round's newly advanced nodes are checkpointed to the shared
checkpoint folder, so the lineage stays short and a lost executor costs one
round, not all; resolved nodes are never rewritten.

A node with many descendants is a hot key among the pointers being advanced,
the preserved side of a left outer join, which adaptive execution can split;
the lookup side holds one row per node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.io import checkpoint_root

# Upper bound on doubling rounds: 2**64 steps exceeds any chain.
MAX_ROUNDS = 64


def resolve_roots(edges: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """(node, root, depth) for every node of ``edges``.

    ``edges`` holds one row per node with its parent (NULL when it has
    none).  Parents that are not nodes themselves end their chains.  Nodes on
    or leading into a cycle get NULL root and depth.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    # Parents that never appear as nodes are chain ends.
    ends = (
        links.filter(F.col("parent").isNotNull())
        .select(F.col("parent").alias("node"))
        .distinct()
        .join(links.select("node"), "node", "left_anti")
        .select("node", F.lit(None).cast("string").alias("parent"))
    )
    graph = links.unionByName(ends)
    # target: where the pointer leads; steps: links covered; done: the target ends its chain.
    initial = graph.select(
        "node",
        F.coalesce("parent", "node").alias("target"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("steps"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint()
    # Resolved nodes are kept as checkpointed parts that are never rewritten;
    # each round rewrites only the nodes still open.
    finished = [initial.filter(F.col("done"))]
    open_nodes = initial.filter(~F.col("done"))
    open_count = open_nodes.count()
    for _ in range(MAX_ROUNDS):
        if open_count == 0:
            break
        pointer = reduce(DataFrame.unionByName, [*finished, open_nodes]).select(
            F.col("node").alias("t_node"),
            F.col("target").alias("t_target"),
            F.col("steps").alias("t_steps"),
            F.col("done").alias("t_done"),
        )
        advanced = (
            open_nodes.join(pointer, F.col("target") == F.col("t_node"), "left")
            .select(
                "node",
                F.col("t_target").alias("target"),
                (F.col("steps") + F.col("t_steps")).alias("steps"),
                F.col("t_done").alias("done"),
            )
            .checkpoint()
        )
        finished.append(advanced.filter(F.col("done")))
        open_nodes = advanced.filter(~F.col("done"))
        still_open = open_nodes.count()
        if still_open == open_count:
            break
        open_count = still_open
    resolved = reduce(DataFrame.unionByName, finished).select(
        "node", F.col("target").alias("root"), F.col("steps").cast("int").alias("depth")
    )
    cyclic = open_nodes.select("node", F.lit(None).cast("string").alias("root"), F.lit(None).cast("int").alias("depth"))
    return resolved.unionByName(cyclic)
