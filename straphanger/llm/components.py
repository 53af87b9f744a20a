"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation followed by a join. The aggregation is combined map-side and
skewed join partitions can be split, so no task has to hold a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from straphanger.llm.corpus import join_skewed
from straphanger.llm.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids. Edge direction, duplicate edges, self-loops and edges
    with a null endpoint are ignored. Each iteration is materialized in ``workspace``.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = workspace.store(edges.filter("node > root").distinct())
    while not _has_converged(edges):
        edges = workspace.store(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_skewed(edges, min_neighbours, "root", how="left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = join_skewed(edges, _find_min_neighbours(edges), "node")
    endpoint = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined_df.select(
        endpoint.alias("node"), col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        (F.max("is_larger") * count("*")).alias("degree")
    )
    return (degrees.agg(F.max("degree")).first()[0] or 0) <= 1
