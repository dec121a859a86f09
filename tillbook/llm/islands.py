"""Per-shard search graphs: one for each dense cluster of near-duplicates, and one for the rest.

Dense clusters degrade a single shared graph: their members link only to each other and saturate the
beam of any search that reaches them. A separate graph avoids this, gives the cluster's small
differences the full float32 range, and lets most queries prune the cluster by its score bounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillbook.llm.pruned_graph import BATCH_SIZE, beam_search

# A dense cluster has at least this many vectors within half the RMS pairwise distance of a probe.
DENSE_CLUSTER_SIZE = 48
# Every nth vector is probed as a cluster centre. A cluster that every probe misses is small.
_PROBE_STEP = 8
_CALIBRATION_QUERIES = 64
_ROUNDING_TOLERANCE = 1e-9


class BoundingBall(NamedTuple):
    """Vectors stored as ``centre + radius * points``, which preserves their ranking for a query."""

    centre: np.ndarray
    radius: float
    points: np.ndarray

    @classmethod
    def around(cls, vectors: np.ndarray) -> BoundingBall:
        scale = np.abs(vectors).max()
        centre = (vectors / scale).mean(axis=0)
        offsets = vectors / scale - centre
        radius = np.linalg.norm(offsets, axis=1).max()
        return cls(
            centre * scale, radius * scale, (offsets / (radius or 1)).astype(np.float32)
        )

    def score_bounds(self, unit_queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on any vector's score for each unit-length query."""
        centre_scores = unit_queries @ self.centre
        margin = self.radius + _ROUNDING_TOLERANCE * (
            self.radius + np.abs(self.centre).max()
        )
        return centre_scores - margin, centre_scores + margin


class ClusterGraph(NamedTuple):
    """The search graph of one cluster in a shard. Edges and entry points index into ``members``."""

    members: np.ndarray
    edges: np.ndarray
    entries: np.ndarray
    ball: BoundingBall

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        queries_f32 = queries.astype(np.float32)
        return beam_search(
            self.ball.points, self.edges, self.entries, queries_f32, beam
        )[0]

    def beam_for(
        self, queries: np.ndarray, k: int, beam: int, min_recall: float
    ) -> int:
        """Double ``beam`` until recall@k on a sample of the queries reaches ``min_recall``."""
        if not min_recall or beam >= len(self.members):
            return beam
        sample_queries = queries[:: -(-len(queries) // _CALIBRATION_QUERIES)]
        scores = sample_queries @ self.ball.points.T
        is_top_k = scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        while beam < len(self.members):
            hits = np.take_along_axis(
                is_top_k, self.search(sample_queries, beam), axis=1
            ).sum(axis=1)
            if np.minimum(hits, k).mean() >= min_recall * k:
                break
            beam *= 2
        return beam


def split_into_clusters(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each cluster's row indices. Splits recursively, as a cluster may hold a denser one."""
    pending = [np.random.default_rng(0).permutation(len(vectors))]
    while pending:
        members = pending.pop()
        subclusters = [
            members[mask]
            for mask in _split_dense_clusters(
                BoundingBall.around(vectors[members]).points
            )
        ]
        if len(subclusters) == 1 or len(members) <= 2 * DENSE_CLUSTER_SIZE:
            yield members
        else:
            pending += subclusters


def _split_dense_clusters(points: np.ndarray) -> Iterator[np.ndarray]:
    sq_norms = np.square(points).sum(axis=1)
    # For centred points, the mean squared pairwise distance is twice the mean squared norm.
    max_sq_distance = sq_norms.mean() / 2
    unassigned = np.ones(len(points), bool)
    for probe in range(0, len(points), _PROBE_STEP):
        if unassigned[probe]:
            is_near = unassigned & (
                sq_norms + sq_norms[probe] - 2 * (points @ points[probe])
                <= max_sq_distance
            )
            if is_near.sum() >= DENSE_CLUSTER_SIZE:
                unassigned &= ~is_near
                yield is_near
    if unassigned.any():
        yield unassigned


def search_clusters(
    vectors: np.ndarray,
    clusters: Sequence[ClusterGraph],
    queries: np.ndarray,
    k: int,
    beam: int,
    min_recall: float,
) -> np.ndarray:
    """Return each query's top ``beam`` row indices found across all clusters, padded with -1.

    A query skips a cluster only if ``k`` other vectors are guaranteed to outscore all its members.
    """
    unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
    unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
    top_rows = np.full((len(queries), beam), -1)
    top_scores = np.full((len(queries), beam), -np.inf)
    lower_bounds = np.full(len(queries), -np.inf)
    for cluster in clusters:
        if len(cluster.members) >= k:
            lower_bounds = np.fmax(
                lower_bounds, cluster.ball.score_bounds(unit_queries)[0]
            )
    for cluster in sorted(clusters, key=lambda cluster: -cluster.ball.radius):
        is_pruned = cluster.ball.score_bounds(unit_queries)[1] < np.fmax(
            lower_bounds, top_scores[:, k - 1]
        )
        if is_pruned.all():
            continue
        active_indices = np.flatnonzero(~is_pruned)
        cluster_beam = cluster.beam_for(
            unit_queries[active_indices], k, beam, min_recall
        )
        for start in range(0, len(active_indices), BATCH_SIZE):
            batch = active_indices[start : start + BATCH_SIZE]
            local_nodes = cluster.search(
                unit_queries[batch], min(cluster_beam, len(cluster.members))
            )[:, :beam]
            candidates = cluster.members[local_nodes]
            candidate_scores = [
                vectors[nodes] @ query
                for nodes, query in zip(candidates, unit_queries[batch])
            ]
            merged_scores = np.hstack([top_scores[batch], candidate_scores])
            order = np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam]
            top_rows[batch] = np.take_along_axis(
                np.hstack([top_rows[batch], candidates]), order, axis=1
            )
            top_scores[batch] = np.take_along_axis(merged_scores, order, axis=1)
    return top_rows
