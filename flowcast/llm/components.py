"""Connected components of a graph of any size, by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from flowcast.operators.lookup import look_up
from flowcast.session import materialise_compacted


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that ``edges`` (a, b) connect to another node with its ``component``, a member node's ID.

    Each iteration merges every node into the lowest-hashed node in its neighbourhood, using a new hash salt. This
    removes a constant fraction of the nodes on average, so even a long chain takes only O(log n) iterations. Each
    iteration is materialised.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        endpoints = array("a", "b")
        leaders = materialise_compacted(
            edges.withColumn("node", explode(endpoints))
            .withColumn("component", explode(endpoints))
            .groupBy("node")
            .agg(
                min_by(
                    "component", xxhash64(lit(len(contractions)), "component")
                ).alias("component")
            )
        )
        contractions.append(leaders)
        for key, other in ("ab", "ba"):
            edges = look_up(edges, leaders.toDF(key, "leader"), [key]).select(
                col("leader").alias(key), other
            )
        edges = _deduplicate_edges(edges)

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for leaders in reversed(contractions):
        joined = look_up(
            leaders.toDF("node", "leader"),
            components.toDF("leader", "later"),
            ["leader"],
            "left",
        )
        components = materialise_compacted(
            joined.select("node", coalesce("later", "leader").alias("component"))
        )
    return components


def spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges``, of shape (2, n), to a forest with the same connected components. For use within a task."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialise_compacted(canonical_edges.distinct())
