"""Connected components of a graph given as an edge list.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Path lengths shrink geometrically. Both steps are salted to avoid skew,
because the root of a large component ends up on most of its edges.
"""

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

from postloom.operators.distribution import salted_join, with_group_min
from postloom.storage.scratch import materialize


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its minimum node. The minimum nodes are omitted."""
    directed_edges = edges.filter(col(src_column) != col(dst_column)).select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    current_edges = materialize(directed_edges.distinct(), "links")
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges), "links")), "links"
        )
    return current_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", "low")
    )
    edges_with_parent = salted_join(
        edges, parents, ["low"], spread_by="high", how="left"
    )
    return edges_with_parent.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    edges_with_min = with_group_min(edges, ["high"], "low", "least", spread_by="low")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbor has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
