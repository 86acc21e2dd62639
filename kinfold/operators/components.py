"""Connected components of parents, linked by children that moved between them."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinfold.operators.frames import aggregate_by_keys, extend
from kinfold.operators.skew import find_hot_keys, salted_lookup_join
from kinfold.session import register_pickle_by_value
from kinfold.sources.tables import materialize

EDGES_PER_TASK = 500_000


def group_linked_parents(
    children: DataFrame, *, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `key`, `group_key` (the group's minimum key) and `group_size` for each parent referenced by an upsert.

    Parent keys must be integers. Each child links its parents to the one with the smallest key, not pairwise.
    """
    links = children.filter("op = 'UPSERT'").select("key", "parent_key")
    child_stats = aggregate_by_keys(
        links,
        ["key"],
        hub="min(parent_key)",
        moved="min(parent_key) <> max(parent_key)",
    )
    reparented_links = salted_lookup_join(
        links.distinct(),
        child_stats.filter("moved"),
        "key",
        hot=find_hot_keys(links, "key"),
    )
    edges = reparented_links.selectExpr(
        "CAST(hub AS BIGINT) AS a", "CAST(parent_key AS BIGINT) AS b"
    )
    labels = connected_components(edges, edges_per_task=edges_per_task)
    groups = aggregate_by_keys(
        labels, ["label"], group_key="min(node)", group_size="count(*)"
    )
    linked_parents = salted_lookup_join(labels, groups, "label").withColumnRenamed(
        "node", "key"
    )
    return (
        links.selectExpr("parent_key AS key")
        .distinct()
        .join(linked_parents, "key", "left")
        .selectExpr(
            "key",
            "coalesce(group_key, key) AS group_key",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def connected_components(
    edges: DataFrame, *, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Assign a `label` to each `node` of the edges (`a`, `b`). Nodes share a label if and only if they are connected.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node is replaced by the node with the
    lowest random rank known to be reachable from it, which shrinks any graph, including long chains, by a constant
    factor. Each task finds the local components of a bounded, evenly sized partition of the edges, which speeds up
    contraction and keeps high-degree nodes from overloading a task.
    """
    register_pickle_by_value()
    edges = materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    partitioned = (
        edges.repartition(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    ranked = extend(
        partitioned, rank_a=f"xxhash64({level}, a)", rank_b=f"xxhash64({level}, b)"
    )
    representatives = ranked.mapInArrow(
        _find_local_representatives, "node BIGINT, leader BIGINT, rank BIGINT"
    )
    labels = materialize(
        aggregate_by_keys(representatives, ["node"], label="min_by(leader, rank)")
    )
    if num_partitions == 1:
        return labels

    for endpoint in ("a", "b"):
        relabelled = salted_lookup_join(
            edges, labels.withColumnRenamed("node", endpoint), endpoint
        )
        edges = materialize(
            relabelled.drop(endpoint).withColumnRenamed("label", endpoint)
        )
    coarse_labels = connected_components(
        edges, edges_per_task=edges_per_task, level=level + 1
    )
    joined = salted_lookup_join(
        labels,
        coarse_labels.selectExpr("node AS label", "label AS coarse"),
        "label",
        "left",
    )
    return materialize(joined.selectExpr("node", "coalesce(coarse, label) AS label"))


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node reachable through that partition's edges."""
    batches = list(batches)
    if not batches:
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    ranks = np.concatenate([rank_a, rank_b])[first_indices]
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
    roots = find_component_roots(endpoints, len(nodes))
    yield pa.record_batch({"node": nodes, "leader": nodes[roots], "rank": ranks[roots]})


def find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest reachable node for each node in `range(num_nodes)`. Each column of `edges` is one edge."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
