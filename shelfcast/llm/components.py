"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.session import materialize_parquet


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``pairs`` is an edge list with columns ``left`` and ``right``. The number of iterations is
    logarithmic in component size. Neighbours are pre-aggregated to their minimum before each
    shuffle, so no single task needs all edges of a high-degree node. Each iteration is
    materialised in the shared directory.
    """
    edges = pairs.filter(F.col("left") != F.col("right")).select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    while True:
        edges = materialize_parquet(edges.distinct())
        endpoints = edges.union(edges.select("root", F.lit(None)))
        node_stats = materialize_parquet(
            endpoints.groupBy("node")
            .agg(F.min("root").alias("least"), F.count("*").alias("degree"))
            .filter(F.col("least").isNotNull())
        )
        # Converged once every component is a star: each node with a smaller neighbour has degree 1.
        if node_stats.filter(F.col("degree") > 1).isEmpty():
            return edges
        edges = _small_star(_large_star(edges, node_stats))


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = node_stats.select(F.col("node").alias("root"), "least")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.select(source_node.alias("node"), F.col("least").alias("root"))
