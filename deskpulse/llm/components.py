"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (a, b: long), as node and root.

    All nodes of a component get the same root, one of them. Ids should be hashes: with ids in no
    particular order the graph shrinks by a constant share each round, whatever its shape.

    Each round merges every node into its smallest neighbour and keeps the links between merged
    nodes, until none is left. Nodes with very many links are combined before they are shuffled.
    """
    links = stored(edges.where("a <> b").selectExpr("least(a, b) a", "greatest(a, b) b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        merged = stored(nearest.select("node", F.least("node", "b").alias("root")), "merged_nodes")
        if labels is None:
            labels = merged
        else:
            step = merged.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = labels.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            labels = stored(labels, "component_labels")
        a = merged.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        b = merged.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        moved = links.join(a, "a").join(b, "b").where("root_a <> root_b")
        links = stored(moved.selectExpr("least(root_a, root_b) a", "greatest(root_a, root_b) b").distinct(), "links")
    return edges.selectExpr("a node", "b root").limit(0) if labels is None else labels
