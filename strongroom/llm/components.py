"""Clustering of linked duplicate groups using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.graphs import connected_components
from strongroom.operators.skew import salted_join
from strongroom.sources.scratch import ScratchSpace


def propagate_component_min(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Replace each column except ``node`` with its minimum over the node's connected component.

    Args:
        nodes: One row per ``node``.
        edges: Undirected edges with columns ``src`` and ``dst``.
    """
    value_cols = nodes.drop("node").columns
    linked_df = scratch.keep(nodes.join(connected_components(edges), "node"))
    min_df = linked_df.groupBy("component").agg(
        *(F.min(name).alias(name) for name in value_cols)
    )
    updated_df = salted_join(
        linked_df.select("node", "component"), min_df, "component", distinct=True
    )
    return nodes.join(linked_df, "node", "left_anti").unionByName(
        updated_df.drop("component")
    )
