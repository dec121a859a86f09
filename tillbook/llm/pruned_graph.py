"""Build and search a robust-pruned directed graph of vectors (Subramanya et al., NeurIPS 2019).

Arrays of node ids are padded with -1. All searches in a batch advance in lockstep.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import is_run_start

BATCH_SIZE = 256
# Input vectors are scaled to norms of up to about one. Norms below this are not inverted.
_MIN_NORM = 1e-3
_EXTRA_ENTRY_POINTS = 16
# Wide beams expand several nodes per step, so that any search takes roughly this many steps.
_STEPS = 64
_MAX_CHUNK_ELEMENTS = 2**16


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Each node has at most ``degree`` edges, chosen from the nodes visited by a beam search of width
    ``build_beam``. An edge is pruned if a selected neighbour is ``relaxation`` times closer to its
    target than the node is. Values above 1 keep long-range edges, which let a search traverse the
    shard in few steps.
    """

    degree: int = 40
    build_beam: int = 64
    relaxation: float = 1.2


def invert_norms(vectors: np.ndarray) -> np.ndarray:
    """Transform vectors into the points used to build a graph for maximum inner product search.

    Each vector keeps its direction and its norm is replaced by the reciprocal. High-norm vectors,
    which rank first in most searches, end up near the origin, where the edges converge
    (Zhou et al., NeurIPS 2019).
    """
    squared_norms = np.square(vectors).sum(axis=1, keepdims=True)
    return (vectors / np.maximum(squared_norms, _MIN_NORM**2)).astype(np.float32)


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``beam_width`` nodes found by inner product, and all nodes expanded."""
    query_indices = np.arange(len(queries))
    # The extra last column is indexed by the -1 padding, which always counts as seen.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    beam_nodes = np.full((len(queries), beam_width), -1, np.int32)
    costs = np.full(beam_nodes.shape, np.inf, np.float32)
    is_pending = np.zeros(beam_nodes.shape, bool)
    candidates = np.tile(entry_points.astype(np.int32), (len(queries), 1))
    expanded = []
    nodes_per_step = -(-beam_width // _STEPS)
    while True:
        is_new = ~seen[query_indices[:, None], candidates]
        seen[query_indices[:, None], candidates] = True
        candidate_costs = np.full(candidates.shape, np.inf, np.float32)
        candidate_costs[is_new] = -_compute_inner_products(
            queries, is_new.nonzero()[0], points, candidates[is_new]
        )

        costs = np.hstack([costs, candidate_costs])
        top_indices = (
            np.argsort(costs, axis=1)[:, :beam_width]
            + query_indices[:, None] * costs.shape[1]
        )
        costs = costs.take(top_indices)
        beam_nodes = np.hstack([beam_nodes, candidates]).take(top_indices)
        is_pending = np.hstack([is_pending, is_new]).take(top_indices)
        if not is_pending.any():
            return beam_nodes, np.column_stack(expanded)
        to_expand = (
            query_indices[:, None],
            np.argsort(~is_pending, axis=1, kind="stable")[:, :nodes_per_step],
        )
        expanded.append(np.where(is_pending[to_expand], beam_nodes[to_expand], -1))
        is_pending[to_expand] = False
        candidates = np.where(expanded[-1][:, :, None] >= 0, edges[expanded[-1]], -1)
        candidates = np.sort(candidates.reshape(len(queries), -1), axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1


def _compute_inner_products(
    queries: np.ndarray,
    query_indices: np.ndarray,
    points: np.ndarray,
    point_indices: np.ndarray,
) -> np.ndarray:
    """Compute the inner product of each (query, point) pair, in chunks to limit memory use."""
    products = np.empty(len(query_indices), np.float32)
    chunk_size = _MAX_CHUNK_ELEMENTS // points.shape[1] + 1
    for start in range(0, len(query_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", queries[query_indices[chunk]], points[point_indices[chunk]]
        )
    return products


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select each node's neighbours by greedily taking the nearest candidate not yet pruned."""
    row_indices = np.arange(len(nodes))
    offsets = points[candidates] - points[nodes, None]
    products = offsets @ offsets.transpose(0, 2, 1)
    squared_norms = products.diagonal(axis1=1, axis2=2).copy()
    sq_dist_to_node = np.where(
        (candidates < 0) | (candidates == nodes[:, None]), np.inf, squared_norms
    )
    neighbours = np.full((len(nodes), degree), -1, np.int32)
    for slot in range(degree):
        nearest = sq_dist_to_node.argmin(axis=1)
        selected = candidates[row_indices, nearest]
        neighbours[:, slot] = np.where(
            np.isfinite(sq_dist_to_node[row_indices, nearest]), selected, -1
        )
        sq_dist_to_selected = (
            squared_norms
            + squared_norms[row_indices, nearest, None]
            - 2 * products[row_indices, nearest]
        )
        sq_dist_to_node[
            (relaxation**2 * sq_dist_to_selected < sq_dist_to_node)
            | (candidates == selected[:, None])
        ] = np.inf
    return neighbours


def build_graph(
    points: np.ndarray, config: GraphConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the adjacency lists and a set of entry points from which every node is reachable.

    Makes two passes, searching the current graph for each point: the first with strict pruning, the
    second relaxed. Rows have spare slots for reverse edges, so not every insert triggers pruning.
    """
    edges = np.full((len(points), config.degree * 3 // 2 + 1), -1, np.int32)
    # An extra dimension turns nearest neighbour search into maximum inner product search.
    squared_norms = np.square(points).sum(axis=1)
    augmented_points = np.column_stack([points, squared_norms])
    augmented_queries = np.column_stack([2 * points, np.full_like(squared_norms, -1)])
    medoid = np.argmax(augmented_points @ augmented_queries.mean(axis=0), keepdims=True)
    insertion_order = np.random.default_rng(0).permutation(len(points))
    # Add random entry points, since the medoid may lie in a cluster with no outgoing edges.
    entry_points = np.union1d(medoid, insertion_order[:_EXTRA_ENTRY_POINTS])
    for pass_index, relaxation in enumerate((1.0, config.relaxation)):
        num_processed = 0
        while num_processed < len(points):
            # Points in the same batch cannot find each other, so the batch size grows with the graph.
            nodes = insertion_order[
                num_processed : num_processed
                + (
                    BATCH_SIZE
                    if pass_index
                    else min(num_processed // 4 + 1, BATCH_SIZE)
                )
            ]
            _, visited = beam_search(
                augmented_points,
                edges,
                entry_points,
                augmented_queries[nodes],
                config.build_beam,
            )
            candidates = np.hstack([visited, edges[nodes]])
            _update_edges(points, edges, nodes, candidates, config.degree, relaxation)
            _add_reverse_edges(points, edges, nodes, config.degree, relaxation)
            num_processed += len(nodes)
    overfull_nodes = np.flatnonzero(edges[:, config.degree] >= 0)
    _update_edges(
        points,
        edges,
        overfull_nodes,
        edges[overfull_nodes],
        config.degree,
        config.relaxation,
    )
    edges = edges[:, : config.degree]
    return edges, _ensure_reachability(edges, entry_points)


def _update_edges(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    edges[nodes] = -1
    for start in range(0, len(nodes), BATCH_SIZE):
        batch_nodes = nodes[start : start + BATCH_SIZE]
        batch_candidates = candidates[start : start + BATCH_SIZE]
        edges[batch_nodes, :degree] = robust_prune(
            points, batch_nodes, batch_candidates, degree, relaxation
        )


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    sources = edges[nodes].ravel()
    targets = np.repeat(nodes, edges.shape[1])
    new_indices = np.flatnonzero(
        (sources >= 0) & (edges[sources] != targets[:, None]).all(axis=1)
    )
    new_indices = new_indices[np.argsort(sources[new_indices], kind="stable")]
    sources = sources[new_indices]
    targets = targets[new_indices]
    while len(sources):
        positions = np.arange(len(sources))
        rank_in_source = positions - np.maximum.accumulate(
            np.where(is_run_start(sources), positions, 0)
        )
        slots = (edges[sources] >= 0).sum(axis=1) + rank_in_source
        has_capacity = slots < edges.shape[1]
        edges[sources[has_capacity], slots[has_capacity]] = targets[has_capacity]
        sources = sources[~has_capacity]
        targets = targets[~has_capacity]
        full_nodes = np.unique(sources)
        _update_edges(points, edges, full_nodes, edges[full_nodes], degree, relaxation)


def _ensure_reachability(
    edges: np.ndarray, initial_entry_points: np.ndarray
) -> np.ndarray:
    """Return the entry points, extended to cover any nodes that pruning left unreachable."""
    visited = np.append(np.zeros(len(edges), bool), True)
    entry_points, frontier = [], initial_entry_points
    while not visited.all():
        entry_points.extend(frontier)
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[~visited[neighbours]]
        frontier = visited.argmin(keepdims=True)
    return np.array(entry_points)
