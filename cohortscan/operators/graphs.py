"""Connected components and greedy independent sets of large, sparse graphs.

Both algorithms are iterative. Each task resolves what it can from its own partition of the edges,
and only the unresolved remainder goes into the next iteration. Every iteration is materialized to
shared storage, which truncates the query plan and survives executor loss.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.joins import lookup_join
from cohortscan.sources.scratch import ScratchScope, materialize

_EDGES_IN_MEMORY = 500_000
_EDGES_PER_RANGE = 100_000
# Task-local node status. When tasks disagree, the highest value takes precedence.
_KEPT, _OPEN, _REMOVED = 0, 1, 2


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        while n_rows >= size:
            table = pa.Table.from_batches(buffer)
            yield table[:size]
            buffer = table[size:].to_batches()
            n_rows = n_rows - size
    if n_rows:
        yield pa.Table.from_batches(buffer)


def label_components(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component.

    Nodes are numbered from 0, and ``endpoints`` is an edge list of shape (2, n_edges).
    """
    root = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(0), endpoints.min(0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return root


def _local_roots(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every node to the lowest-hash node in its component."""
    for edges in _iter_chunks(batches, size):
        nodes, first_idx, endpoints = np.unique(
            np.concatenate([edges["a"], edges["b"]]),
            return_index=True,
            return_inverse=True,
        )
        hash_order = np.argsort(
            np.concatenate([edges["ticket_a"], edges["ticket_b"]])[first_idx]
        )
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        yield pa.record_batch(
            {"node": nodes, "root": nodes[label_components(len(nodes), endpoints)]}
        )


def _propose_roots(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    """Return every candidate ``root`` per ``node``, with the lowest-hash one as ``agreed``."""

    def hash_sql(node_col: str) -> str:
        return f"xxhash64({seed}, {node_col})"

    endpoints = materialize(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
    # Larger partitions resolve more per iteration, so scale by edge count, not cluster size.
    endpoints = endpoints.coalesce(1 + endpoints.count() // edges_per_task)
    hashed = endpoints.selectExpr(
        "*", f"{hash_sql('a')} AS ticket_a", f"{hash_sql('b')} AS ticket_b"
    )
    local_roots = hashed.mapInArrow(
        partial(_local_roots, edges_per_task), "node bigint, root bigint"
    )
    # A node has one row per chunk that it occurs in, regardless of its degree.
    best_root_sql = (
        f"min_by(root, {hash_sql('root')}) OVER (PARTITION BY node) AS agreed"
    )
    return local_roots.selectExpr("*", best_root_sql).distinct()


def connected_components(
    edges: DataFrame, seed: int = 0, edges_per_task: int = _EDGES_IN_MEMORY
) -> DataFrame:
    """Return the component ``root`` of each ``node`` in the integer edge list ``a``, ``b``.

    The root is an arbitrary member of the component. A node seen by several tasks links their local
    roots, and those links form the contracted graph for the next iteration. Roots are chosen by a
    hash that is reseeded each time, so even a long chain shrinks by a constant factor per
    iteration. An iteration's edges are deleted from shared storage as soon as it finishes.
    """
    with ScratchScope() as scope:
        candidates = scope.keep(_propose_roots(edges, seed, edges_per_task))
    roots = candidates.filter("root = agreed").select("node", "root")
    contracted_edges = candidates.filter("root != agreed").selectExpr(
        "root AS a", "agreed AS b"
    )
    if contracted_edges.isEmpty():
        return roots
    with ScratchScope() as scope:
        merged = connected_components(
            contracted_edges.distinct(), seed + 1, edges_per_task
        )
        relabelled = lookup_join(roots, merged.toDF("root", "merged"), "root", "left")
        return scope.keep(
            relabelled.selectExpr("node", "coalesce(merged, root) AS root")
        )


def _as_tuples(structs: pa.StructArray) -> list[tuple]:
    return list(zip(*(field.to_pylist() for field in structs.flatten())))


def _resolve_sorted_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve the nodes of a sorted partition using their earlier neighbours in that partition.

    Each node starts with a sentinel row whose neighbour is null. If that row is in the previous
    partition, the node stays unresolved here unless a kept neighbour removes it.
    """
    statuses: dict[tuple, int] = {}
    implied_status = {_KEPT: _REMOVED, _OPEN: _OPEN, _REMOVED: _KEPT}
    for batch in batches:
        sentinel_mask = batch["earlier"].is_null().to_pylist()
        row_statuses = []
        for is_sentinel, node, earlier in zip(
            sentinel_mask, *map(_as_tuples, batch.columns)
        ):
            status = (
                _KEPT if is_sentinel else implied_status[statuses.get(earlier, _OPEN)]
            )
            statuses[node] = (
                status if is_sentinel else max(status, statuses.get(node, _OPEN))
            )
            row_statuses.append(status)
        yield pa.record_batch(
            {"node": batch["node"], "verdict": pa.array(row_statuses, pa.int32())}
        )


def _resolve_nodes(edges: DataFrame) -> DataFrame:
    nodes = edges.selectExpr("explode(array(earlier, later)) AS node").distinct()
    adjacency = edges.selectExpr("later AS node", "earlier").unionByName(
        nodes, allowMissingColumns=True
    )
    # Larger partitions resolve more per iteration, so scale by edge count, not cluster size.
    partitioned = adjacency.repartitionByRange(
        1 + edges.count() // _EDGES_PER_RANGE, "node", "earlier"
    )
    ordered = partitioned.sortWithinPartitions("node", "earlier")
    schema = f"node {adjacency.schema['node'].dataType.simpleString()}, verdict int"
    local_statuses = ordered.mapInArrow(_resolve_sorted_nodes, schema)
    return local_statuses.groupBy("node").agg(F.expr("max(verdict) AS verdict"))


def _join_on_endpoint(
    edges: DataFrame, endpoint: str, nodes: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup_join(edges, nodes.selectExpr(f"node AS {endpoint}"), endpoint, how)


def find_nodes_to_prune(edges: DataFrame) -> DataFrame:
    """Return the nodes excluded from the greedy independent set.

    Nodes are visited in order, and each is kept unless it has a kept neighbour. ``earlier`` and
    ``later`` are structs of non-null fields that sort in that order. The result has each removed
    ``node`` and its first kept neighbour as ``removed_by``, and matches the sequential algorithm.
    Nodes are range-partitioned, so each iteration resolves at least the first partition and every
    node without an unresolved earlier neighbour.
    """
    edges = pending_edges = materialize(edges.select("earlier", "later"))
    kept_nodes = None
    while True:
        statuses = materialize(_resolve_nodes(pending_edges))
        newly_kept = statuses.filter(f"verdict = {_KEPT}").select("node")
        kept_nodes = newly_kept if kept_nodes is None else kept_nodes.union(newly_kept)
        pending_nodes = statuses.filter(f"verdict = {_OPEN}").select("node")
        if pending_nodes.isEmpty():
            break
        pruned_nodes = _join_on_endpoint(
            pending_edges, "earlier", newly_kept
        ).selectExpr("later AS node")
        pending_nodes = materialize(
            pending_nodes.join(pruned_nodes.distinct(), "node", "left_anti")
        )
        for endpoint in ("earlier", "later"):
            pending_edges = _join_on_endpoint(pending_edges, endpoint, pending_nodes)
        pending_edges = materialize(pending_edges)
        nodes_with_edges = pending_edges.selectExpr(
            "explode(array(earlier, later)) AS node"
        ).distinct()
        kept_nodes = materialize(
            kept_nodes.union(pending_nodes.join(nodes_with_edges, "node", "left_anti"))
        )

    pruning_edges = _join_on_endpoint(edges, "earlier", kept_nodes)
    return pruning_edges.groupBy(F.expr("later AS node")).agg(
        F.expr("min(earlier) AS removed_by")
    )
