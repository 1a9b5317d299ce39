"""Connected components for distributed edge tables and for small edge lists within a task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from hailgrid.operators.skew import join_skewed
from hailgrid.session import stored


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`: the smallest reachable id. Root nodes are omitted.

    `edges` has two columns of node ids. A node's parent is its smallest neighbour with a lower id.
    Each iteration redirects parent edges to the grandparent (pointer jumping) and moves all other
    edges to their endpoints' parents, until every component is a star. Each iteration halves path
    lengths, the edge count never grows, and no step collects a node's adjacency list.
    """
    edges = stored(edges.select(*_order_endpoints(*edges.columns)).distinct())
    while True:
        edges = edges.filter("high != low").select("high", "low")
        parents = edges.groupBy("high").agg(F.min("low"))
        joined = join_skewed(edges, parents.toDF("high", "above_high"), ["high"])
        joined = join_skewed(joined, parents.toDF("low", "above_low"), ["low"], "left")
        is_parent_edge = col("low") == col("above_high")
        new_src = when(is_parent_edge, col("high")).otherwise(col("above_high"))
        has_moved = (~is_parent_edge | isnotnull("above_low")).alias("has_moved")
        new_edges = joined.select(
            *_order_endpoints(new_src, coalesce("above_low", "low")), has_moved
        )
        edges = stored(
            new_edges.groupBy("high", "low").agg(F.max("has_moved").alias("has_moved"))
        )
        if edges.filter("has_moved").isEmpty():
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )


def union_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return `labels` (each node's smallest connected index) after adding `src`-`dst` edges."""
    labels = labels.copy()
    while (needs_union := labels[src] != labels[dst]).any():
        src = labels[src[needs_union]]
        dst = labels[dst[needs_union]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _order_endpoints(src: Column | str, dst: Column | str) -> tuple[Column, Column]:
    return greatest(src, dst).alias("high"), least(src, dst).alias("low")
