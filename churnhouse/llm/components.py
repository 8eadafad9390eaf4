"""Distributed connected components, for graphs that need not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.joins import skew_join
from churnhouse.llm.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-root ``vertex`` with its ``component``, the smallest vertex it is connected to.

    ``edge_list`` has two integer columns. Each iteration hooks every vertex to its smallest neighbour, shortcuts it to
    that neighbour's parent, and rewires its other edges to their endpoints' parents (Liu and Tarjan, 2019). Path
    lengths halve until every component is a star. Skew from high-degree vertices is handled by map-side partial
    aggregation and by splitting their keys in the joins.
    """
    while True:
        edges = materialize(_canonicalize_edges(edge_list), "edges")
        endpoints = edges.union(edges.select("low", F.lit(None))).toDF(
            "vertex", "below"
        )
        vertex_stats = endpoints.groupBy("vertex").agg(
            F.min("below").alias("component"), F.count("*").alias("degree")
        )
        vertices = materialize(vertex_stats, "vertices")
        non_roots = vertices.filter(F.col("component").isNotNull())
        parents = non_roots.drop("degree")
        if non_roots.filter(F.col("degree") > 1).isEmpty():
            return parents
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            degrees = vertices.select("vertex", "degree").toDF(endpoint, "count")
            edges = skew_join(
                edges,
                parents.toDF(endpoint, f"{endpoint}_parent"),
                [endpoint],
                other_endpoint,
                "left",
                sizes=degrees,
            )
        edge_list = edges.select(
            F.when(F.col("low") == F.col("high_parent"), F.col("high")).otherwise(
                F.col("high_parent")
            ),
            F.coalesce("low_parent", "low"),
        )


def _canonicalize_edges(edge_list: DataFrame) -> DataFrame:
    pairs = edge_list.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return pairs.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    ).distinct()
