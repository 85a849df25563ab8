"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airlattice.operators.joins import salted_join
from airlattice.runtime import materialize

EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a ``component``: a representative node id.

    Each task contracts a range partition of the edges to stars. Nodes shared between tasks link
    those stars into a smaller graph, which is solved recursively. Star centres are chosen by
    hash, so the graph shrinks by a constant factor at each level, regardless of its diameter.
    """
    edges = materialize(edges.where("a <> b").distinct())
    num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    stars = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .repartitionByRange(num_partitions, "a", "b")
        .mapInArrow(partial(_contract_to_stars, seed), "node bigint, component bigint")
    )
    if num_partitions == 1:
        return stars

    # A node has at most one row per task, so this window is small.
    local_labels = stars.selectExpr(
        "*", "min(component) OVER (PARTITION BY node) AS star"
    )
    merged = connected_components(
        local_labels.selectExpr("component AS a", "star AS b"), seed + 1
    )
    members = materialize(local_labels.select("node", "star").distinct())
    labelled = salted_join(
        members, merged.withColumnRenamed("node", "star"), ["star"], "left"
    )
    return materialize(
        labelled.selectExpr("node", "coalesce(component, star) AS component")
    )


def _contract_to_stars(
    seed: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in chunks]
    if not edge_arrays:
        return
    endpoints = np.hstack(edge_arrays).ravel()
    _, first_indices, dense_ids = np.unique(
        _hash_ids(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = min_component_labels(*dense_ids.reshape(2, -1), len(nodes))
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash ids with the SplitMix64 finalizer, which is bijective and consistent across tasks."""
    mixed = ids.view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def min_component_labels(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node in ``0..node_count - 1`` with the smallest node id in its component."""
    parent = np.arange(node_count)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
        a, b = a[a != b], b[a != b]
    return parent
