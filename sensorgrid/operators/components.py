"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.sources.workspace import cut_lineage


def _flatten(parents: DataFrame) -> DataFrame:
    """Follow every parent to its own parent until all point at a root.  Paths halve each time."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_next"))
        parents = cut_lineage(
            parents.join(above, "parent").select("node", F.col("_next").alias("parent"), (F.col("_next") != F.col("parent")).alias("_moved")),
            "parents",
        )
        if parents.where("_moved").isEmpty():
            return parents.drop("_moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its least node.

    Each round ties every node to its least neighbour, flattens these trees and
    contracts them to one node, until no edge is left.  The number of rounds
    grows with the logarithm of the longest path.  Edges may repeat, point either
    way or loop; edges with a null end are left out.
    """
    left, right = edges.columns
    edges = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    edges = cut_lineage(edges, "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = _flatten(cut_lineage(parents.select("node", F.least("node", "parent").alias("parent")), "parents"))
        if labels is None:
            labels = roots.withColumnRenamed("parent", "component")
        else:
            moved = roots.select(F.col("node").alias("component"), "parent")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        ends = [roots.select(F.col("node").alias(end), F.col("parent").alias(f"_{end}")) for end in ("a", "b")]
        edges = edges.join(ends[0], "a").join(ends[1], "b").where("_a != _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct()
        edges = cut_lineage(edges, "edges")
    return cut_lineage(labels, "components")
