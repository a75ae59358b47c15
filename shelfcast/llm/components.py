"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from shelfcast.llm.storage import Workspace
from shelfcast.operators.lookup import Lookup


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Self-loops are ignored. The edge count never grows, and even long chains converge in a
    logarithmic number of iterations. Adjacency lists are never collected, since a step only needs
    each node's smallest neighbour. Each iteration is materialized in the workspace.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    for step in count():
        edges = workspace.store(
            edges.filter(col("high") != col("low")).distinct(), f"edges-{step}"
        )
        if _is_star_forest(edges):
            return edges.union(edges.select("low", "low").distinct()).toDF(
                "node", "root"
            )
        edges = _small_star(_large_star(edges, workspace), workspace)


def _build_parent_lookup(edges: DataFrame, workspace: Workspace, of: str) -> Lookup:
    parents = edges.groupBy(col("high").alias(of)).agg(F.min("low").alias("parent"))
    return workspace.lookup(parents, of)


def _large_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_parent = _build_parent_lookup(edges, workspace, of="low").join(edges, "left")
    return with_parent.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    with_parent = _build_parent_lookup(edges, workspace, of="high").join(edges)
    return with_parent.select(child, "parent").toDF("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
