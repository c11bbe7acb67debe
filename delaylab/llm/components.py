"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.llm.staging import StagingArea
from delaylab.operators.lookup import skew_aware_join, broadcast_if_small


def connected_components(edges: DataFrame, staging: StagingArea) -> DataFrame:
    """Return a lookup table mapping each ``node`` to its ``component``, the smallest node reachable from it.

    ``edges`` contains pairs with ``high`` > ``low``. The smallest node of each component is omitted from the result.

    In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent is redirected
    to the grandparent (pointer jumping), and every other edge is moved to the parents of its endpoints. The edge
    count never grows, and path depth halves per iteration until every component is a star graph.
    """
    while True:
        staged_parents = staging.table(
            edges.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("component")
            )
        )
        parents = broadcast_if_small(staged_parents)
        with_high_parent = edges.join(parents.toDF("high", "parent"), "high")
        with_both_parents = skew_aware_join(
            with_high_parent,
            staged_parents.toDF("low", "above"),
            ["low"],
            "left",
            keys_from=edges,
        )
        is_parent_edge = F.col("low") == F.col("parent")
        if with_both_parents.filter(
            ~is_parent_edge | F.col("above").isNotNull()
        ).isEmpty():
            return parents
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        dst = F.coalesce("above", "low")
        next_edges = with_both_parents.filter(src != dst).select(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        )
        edges = staging.table(next_edges.distinct())
