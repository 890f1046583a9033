"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from basketlens.llm.scratch import materialize_narrow_stage
from basketlens.operators.sets import union_all
from basketlens.operators.skew import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in ``edges(node, root)``; a root is its component's minimum.

    Input edges may point in either direction and contain duplicates. The edge count never grows, and the
    number of iterations is logarithmic in practice, even for long chains.
    """
    node = col("node")
    root = col("root")
    min_neighbour = col("least")
    for join_key in itertools.cycle(("root", "node")):
        oriented_edges = edges.select(
            greatest(node, root).alias("node"), least(node, root).alias("root")
        )
        edges = materialize_narrow_stage(
            oriented_edges.filter(node != root).distinct(), "edges"
        )
        symmetric_edges = union_all(
            edges, edges.select(root.alias("node"), node.alias("root"))
        )
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min("root").alias("least"), count("*").alias("degree")
        )
        node_stats = materialize_narrow_stage(node_stats, "neighbourhoods")
        if node_stats.filter((min_neighbour < node) & (col("degree") > 1)).isEmpty():
            return edges

        if join_key == "root":
            # Large star: connect a node's larger neighbours to the minimum of the node and its neighbours.
            joined = salted_join(
                edges,
                node_stats.withColumnRenamed("node", "root"),
                ["root"],
                "degree",
                "node",
            )
            edges = joined.select("node", least(root, min_neighbour).alias("root"))
        else:
            # Small star: connect a node and its smaller neighbours to their minimum.
            joined = salted_join(edges, node_stats, ["node"], "degree", "root")
            edges = joined.select(
                when(root == min_neighbour, node).otherwise(root).alias("node"),
                min_neighbour.alias("root"),
            )
