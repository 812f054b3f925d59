"""Connected components over verified edges, first within a task and then across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from hirelens.operators.joins import lookup_join


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the edges (`left`, `right`) into `roots` and return the minimum index in each node's component.

    Emitting roots instead of edges limits a task's output to one row per node, even for dense components.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        endpoint_roots = roots[left], roots[right]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component `root` of each row's `node`. Nodes missing from `roots` are their own root."""
    return lookup_join(df, roots, "node").withColumn("root", coalesce("root", "node"))


def propagate_component_min(
    nodes: DataFrame, roots: DataFrame, column: str
) -> DataFrame:
    """Replace `column` with its minimum over each node's connected component."""
    nodes_with_roots = with_roots(nodes, roots)
    component_mins = nodes_with_roots.groupBy("root").agg(F.min(column).alias(column))
    return lookup_join(nodes_with_roots.drop(column), component_mins, "root").drop(
        "root"
    )
