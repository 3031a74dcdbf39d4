"""Connected components by pointer doubling, in O(log n) iterations.

Every iteration is materialised. This truncates the lineage and keeps both sides of each join a
plain shuffle, the plan shape that adaptive query execution (AQE) needs to split the skewed
partition of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.joins import broadcast_if_small
from stayline.sources.scratch import materialise, materialise_and_count


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each node in a graph where each ``node`` has at most one ``target``.

    Returns ``node`` and ``root`` for nodes with an outgoing edge. The root is the last node on
    the path or, if the path enters a cycle, the cycle's smallest node. Connected nodes share it.
    """
    # ``least`` is the smallest node on the path to ``target``. If two consecutive path segments
    # have the same minimum, the path has visited it twice and so has covered a full cycle.
    state = edges.selectExpr("node", "target", "target AS least", "false AS settled")
    state, node_count = materialise_and_count(state)
    unresolved_count = node_count
    while unresolved_count:
        next_hops = state.selectExpr(
            "node AS target", "struct(target, least, settled) AS ahead"
        )
        updated = (
            state.filter("NOT settled")
            .join(broadcast_if_small(next_hops, node_count), "target", "left")
            .selectExpr(
                "node",
                """CASE WHEN ahead IS NULL THEN target
                        WHEN NOT ahead.settled AND ahead.least = least THEN least
                        ELSE ahead.target END AS target""",
                "least(least, ahead.least) AS least",
                "ahead IS NULL OR ahead.settled OR ahead.least = least AS settled",
            )
        )
        state, unresolved_count = materialise_and_count(
            state.filter("settled").unionByName(updated).hint("rebalance"),
            ~F.col("settled"),
        )
    return state.selectExpr("node", "target AS root")


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.selectExpr(f"node AS {column}", "root")
    relabelled = df.join(root_lookup, column, "left").withColumn(
        column, F.coalesce("root", column)
    )
    return relabelled.drop("root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest node) for undirected edges (``a``, ``b``).

    Each iteration links every node to its smallest neighbour and contracts the resulting groups,
    which at least halves the number of nodes that still have an edge. Self-loops are not allowed.
    """
    edges, edge_count = materialise_and_count(edges.select("a", "b").distinct())
    labels = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    labels = labels.withColumn("component", F.col("node"))
    while edge_count:
        neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, target)")
        roots = find_roots(
            neighbours.groupBy("node").agg(F.min("target").alias("target"))
        )
        labels = materialise(_relabel(labels, "component", roots))
        contracted = _relabel(_relabel(edges, "a", roots), "b", roots)
        edges, edge_count = materialise_and_count(
            contracted.filter("a <> b").distinct()
        )
    return labels.select("node", "component")
