"""Connected components over node-to-hub memberships, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import join_lookup


def connected_components(members: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``members`` has columns ``node`` (a long id) and ``hub``: two nodes are
    linked when they share a hub.  A group enters as one edge per member (to
    its smallest member), so the edge count is linear however large it is.

    Each round hooks every node to its smallest neighbour, follows those
    pointers to their roots, and contracts the graph to the roots.  A root
    that nothing hooked to has a smaller neighbour in the next round, so two
    rounds at least halve the nodes that still have edges, whatever the order
    of the ids along a chain; the loop ends when no edge is left.  Every round
    is stored in the session's checkpoint folder.
    """
    from ..plans.workspace import shared_folder

    shared_folder(members.sparkSession)
    members = members.select("node", "hub").where(F.col("node").isNotNull())
    centres = members.where(F.col("hub").isNotNull()).groupBy("hub").agg(
        F.min("node").alias("centre"), F.max("node").alias("last")
    )
    # Members often come from an explode, whose size the planner underrates; the hint keeps it from broadcasting them.
    spokes = join_lookup(members, centres.where("centre < last").hint("merge"), "hub")
    edges = spokes.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    edges = edges.checkpoint()
    labels = members.select("node").distinct().withColumn("label", F.col("node"))
    while not edges.isEmpty():
        roots = _roots(edges)
        labels = _relabel(labels, "label", roots).checkpoint()
        ends = _relabel(_relabel(edges, "a", roots), "b", roots)
        edges = ends.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = edges.distinct().checkpoint()
    return labels.select("node", F.col("label").alias("component"))


def _roots(edges: DataFrame) -> DataFrame:
    """Every node of the edges that is not its own root, with the root its smallest-neighbour pointers lead to."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    pointers = both.groupBy("a").agg(F.min("b").alias("b")).where("b < a")
    pointers = pointers.select(F.col("a").alias("node"), F.col("b").alias("root")).checkpoint()
    while True:
        onward = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        if pointers.join(onward, "root", "left_semi").isEmpty():
            return pointers
        jumped = join_lookup(pointers, onward, "root", "left")
        pointers = jumped.select("node", F.coalesce("next", "root").alias("root")).checkpoint()


def _relabel(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    joined = join_lookup(rows, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
