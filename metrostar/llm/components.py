"""Connected components, across the cluster and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrostar.llm.tables import checkpointed


def merged_labels(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to count - 1 with edges between `left` and `right`, the
    smallest node of each node's component."""
    labels = np.arange(count)
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _towards_least(edges: DataFrame, key: str, other: str) -> DataFrame:
    """Edges with `least`, the smallest `other` among all edges of `key`. An
    aggregate joined back, so that a node with very many edges can be split."""
    return edges.join(edges.groupBy(key).agg(F.min(other).alias("least")), key)


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of `edges` (a, b: long) with the smallest node of its
    component, as (node, component).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    No step adds edges, and the number of rounds grows with the logarithm of
    the component's size."""
    links = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_least(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        ranked = _towards_least(larger, "a", "b")
        links = checkpointed(
            ranked.select("a", F.col("least").alias("b"))
            .unionAll(ranked.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
