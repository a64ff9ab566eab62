"""Connected components by alternating star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths shrink
geometrically, the number of edges never grows, and no task has to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators.joins import join_lookup
from chronomart.storage.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    src, dst = edge_list.columns
    edges = materialize(
        edge_list.where(f"{src} <> {dst}").selectExpr(
            f"greatest({src}, {dst}) AS high",
            f"least({src}, {dst}) AS low",
            "true AS moved",
        )
    )
    while not edges.where("moved").isEmpty():
        edges = materialize(
            _link_to_min_neighbour(_compress_paths(edges), profile=edges)
        )
    return edges.selectExpr("high AS node", "low AS root")


def _get_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with its parent (smallest lower neighbour), if it has one."""
    parents = _get_parents(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, parents, "low", spread_by="high").selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
    )


def _link_to_min_neighbour(edges: DataFrame, profile: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and relink its other lower neighbours to that one."""
    return (
        join_lookup(
            edges, _get_parents(edges), "high", spread_by="low", profile=profile
        )
        .selectExpr(
            "if(low = parent, high, low) AS high",
            "parent AS low",
            "moved OR low <> parent AS moved",
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
