"""Compute the connected components of a graph from its edge list.

Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a
star rooted at its smallest node. The number of iterations is logarithmic in path length, and the
number of edges never grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.operators.skew import find_hot_keys, lookup_join
from rankgauge.workspace import checkpoint_iteration, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node it can reach.

    ``edges`` has two columns of node ids. Direction, duplicates, self-loops and null endpoints are
    ignored. The result is materialized, and a node missing from it is its own component's root.
    """
    endpoints = edges.columns
    directed = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    stars = materialize(directed.where(F.col("high") != F.col("low")))
    while not _is_star_forest(stars):
        # Large-star preserves the high endpoints, so one hot key scan serves both steps.
        hot_low_keys, hot_high_keys = find_hot_keys(stars, ["low"], ["high"])
        stars = checkpoint_iteration(stars, _large_star(stars, hot_low_keys))
        stars = checkpoint_iteration(stars, _small_star(stars, hot_high_keys))
    return stars.toDF("node", "component")


def _with_min_neighbour(
    edges: DataFrame, node_col: str, hot_keys: Sequence[int]
) -> DataFrame:
    """Add ``lowest``, the minimum of the smaller neighbours of ``node_col``, or null if none."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")
    return lookup_join(edges, min_neighbours, [node_col], "left", hot_keys)


def _large_star(edges: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    return _with_min_neighbour(edges, "low", hot_keys).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbour(edges, "high", hot_keys)
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    return (
        edges.unpivot([], None, "end", "node")
        .groupBy("node")
        .agg(
            F.bool_or(F.col("end") == "high").alias("links_down"),
            F.count("*").alias("n_links"),
        )
        .where(F.col("links_down") & (F.col("n_links") > 1))
        .isEmpty()
    )
