"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and no step
collects a node's full adjacency list in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from nightledger.operators.joins import splittable_join
from nightledger.sources.scratch import materialize


def _min_target_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("target").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum node that its target points to, if there is one."""
    min_targets = _min_target_per_node(edges).withColumnRenamed("node", "target")
    return splittable_join(edges, min_targets, ["target"], "left").select(
        "node",
        coalesce("lowest", "target").alias("target"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its minimum target, and connect its other targets to that."""
    is_min_target = col("target") == col("lowest")
    return (
        splittable_join(edges, _min_target_per_node(edges), ["node"])
        .select(
            when(is_min_target, col("node")).otherwise(col("target")).alias("node"),
            col("lowest").alias("target"),
            (col("moved") | ~is_min_target).alias("moved"),
        )
        .groupBy("node", "target")
        .agg(bool_or("moved").alias("moved"))
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, component`` for each connected node.

    A component is identified by its minimum node, which gets no row of its own.
    """
    directed_edges = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("target"),
        )
        .distinct()
    )
    while True:
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
        if directed_edges.filter("moved").isEmpty():
            return directed_edges.select("node", col("target").alias("component"))
