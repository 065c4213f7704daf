"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
about log(n) iterations regardless of graph diameter. Each step is an aggregation and a skew-safe
join, so no single task has to hold all edges of a high-degree node or a giant component.
"""

from contextlib import ExitStack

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

from claimledger.scale.keyed import skew_safe_join
from claimledger.session import pin_as_table, temporary_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each node in the two-column `edge_list` with the smallest node in its component.

    Returns `node` and `component`. Nodes that have only self-loops are excluded.
    """
    node_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*node_columns).alias("high"), least(*node_columns).alias("low")
    )
    edges = edges.filter(col("high") != col("low")).distinct()
    with ExitStack() as stack:
        while True:
            # Delete the previous iteration's table as soon as the new one is written.
            with stack.pop_all():
                edges = stack.enter_context(
                    temporary_table(edge_list.sparkSession, edges)
                )
            if _has_converged(edges):
                return pin_as_table(_label_components(edges))
            edges = _small_star(_large_star(edges))


def _label_components(star_edges: DataFrame) -> DataFrame:
    leaves = star_edges.select(col("high").alias("node"), col("low").alias("component"))
    roots = leaves.select("component").distinct().withColumn("node", col("component"))
    return leaves.unionByName(roots)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_safe_join(edges, min_neighbours, ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_safe_join(edges, _find_min_neighbours(edges), ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
