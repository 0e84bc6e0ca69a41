"""Connected components for an edge DataFrame in Spark, or for a bounded batch inside a task."""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import materialize


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``left``/``right`` index pair using vectorized union-find.

    ``roots`` maps each index to the smallest index in its set.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edges (``a``, ``b``) its component's representative as ``label``.

    Uses randomized contraction (Bögeholz et al., 2020): every node merges into the neighbor with
    the lowest hash, and the edges between merged nodes form the next graph. This takes O(log n)
    iterations even on long chains. Each iteration is materialized. The neighbors of high-degree
    nodes are aggregated before the shuffle, and both sides of each join are plain tables, so Spark
    can split skewed partitions.
    """
    edges, merge_maps = materialize(edges), []
    for iteration in itertools.count():
        priority_a, priority_b = (
            F.xxhash64(F.lit(iteration), endpoint) for endpoint in "ab"
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(priority_a < priority_b, F.col("a"))
            .otherwise(F.col("b"))
            .alias("into"),
            F.least(priority_a, priority_b).alias("priority"),
        )
        merge_map = materialize(
            candidates.groupBy("node").agg(F.min_by("into", "priority").alias("into"))
        )
        merge_maps.append(merge_map)
        for endpoint, other_endpoint in ("ab", "ba"):
            edges = edges.join(merge_map.toDF(endpoint, "into"), endpoint).select(
                F.col("into").alias(endpoint), other_endpoint
            )
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.filter("a != b").distinct())
        if edges.isEmpty():
            break

    labels = merge_maps.pop().toDF("node", "label")
    for merge_map in reversed(merge_maps):
        labels = merge_map.join(labels.toDF("into", "label"), "into", "left").select(
            "node", F.coalesce("label", "into").alias("label")
        )
    return labels
