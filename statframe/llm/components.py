"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from statframe.llm.skew import aggregate_by_key
from statframe.sources.workspace import checkpoint_to_parquet


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    ``pairs`` is a two-column edge list. Neighbours are aggregated with ``min`` and never collected
    into lists, and the edges are checkpointed on each iteration to truncate their lineage.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    while True:
        edges = checkpoint_to_parquet(edges.where("node <> root").distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return aggregate_by_key(edges, "node", least=F.min("root")).withColumnRenamed(
        "node", name
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.where("side = 0 AND edges > 1").count() == 0
