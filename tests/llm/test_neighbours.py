"""Tests for graph-based approximate nearest neighbour search, checked against exact search."""

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, rows
from tillbook.llm import queries
from tillbook.llm.islands import split_into_clusters
from tillbook.llm.neighbours import build_index, compute_recall, search
from tillbook.llm.pruned_graph import (
    GraphConfig,
    build_graph,
    invert_norms,
    robust_prune,
)


def create_embeddings_df(spark, records):
    return with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<double>", records)
    )


def compute_exact_recall(result_df, vectors, k=20):
    """Return mean recall@k and assert that scores are exact and sorted. IDs index ``vectors``."""
    recalls = []
    for query_id, neighbours in (
        result_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = vectors @ vectors[query_id]
        assert list(neighbours["rank"]) == list(range(1, k + 1))
        assert np.allclose(
            neighbours["score"], scores[neighbours["vec_id"]], rtol=1e-12, atol=1e-14
        )
        assert neighbours["score"].is_monotonic_decreasing
        scores[query_id] = -np.inf
        recalls.append(np.isin(np.argsort(-scores)[:k], neighbours["vec_id"]).mean())
    return np.mean(recalls)


def test_robust_prune_drops_occluded_edge_unless_relaxed():
    angles = np.array([0, 0.1, 1.0, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    args = points, np.array([0]), np.array([[2, 1, 0, 3, 1, -1]]), 4
    assert robust_prune(*args, relaxation=1.0).tolist() == [[1, 3, -1, -1]]
    assert robust_prune(*args, relaxation=1.2).tolist() == [[1, 3, 2, -1]]


def test_all_nodes_are_reachable_in_sparse_graph():
    points = invert_norms(np.random.default_rng(0).normal(size=(400, 16)))
    edges, entry_points = build_graph(points, GraphConfig(degree=3, build_beam=8))
    visited = set(entry_points)
    while frontier := set(edges[list(visited)].ravel()) - visited - {-1}:
        visited |= frontier
    assert edges.shape == (400, 3) and len(visited) == 400


@pytest.mark.parametrize("kind", ["even", "clustered", "unequal lengths"])
def test_recall_across_multiple_shards_and_blocks(spark, kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48))
    if kind == "clustered":
        vectors += 6 * rng.normal(size=(30, 48))[rng.integers(30, size=6000)]
    if kind == "unequal lengths":
        vectors *= rng.lognormal(0, 1, size=(6000, 1))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index_df = build_index(embeddings_df, shard_rows=2000)
    assert index_df.select("shard").distinct().count() == 3
    assert index_df.selectExpr("explode(vec_ids)").distinct().count() == 6000
    result_df = search(index_df, embeddings_df.where("vec_id % 50 = 0"), block_rows=50)
    assert compute_exact_recall(result_df, vectors) >= 0.95


def test_measures_low_degree_index_recall_against_exhaustive_search(spark):
    vectors = np.random.default_rng(3).normal(size=(800, 32))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index_df = build_index(embeddings_df, shape=GraphConfig(degree=4))
    queries_df = embeddings_df.where("vec_id < 30")
    approx_df = search(index_df, queries_df, beam=21)
    exact_df = search(index_df, queries_df, beam=None)
    assert compute_exact_recall(exact_df, vectors) == 1
    assert (
        0.9
        > compute_recall(approx_df, exact_df)
        == pytest.approx(compute_exact_recall(approx_df, vectors))
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, at_any_size):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    records = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [2.0, 7.0]),
    ]
    records += [
        (5, [-1e200, 0.0]),
        (6, [9.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = create_embeddings_df(spark, records)
    result_df = search(
        build_index(embeddings_df), embeddings_df.where("vec_id = 1 OR vec_id >= 6")
    )
    assert rows(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 2.0),
        (1, 4, 5, -1e200),
    ]


def test_handles_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 16))
    vectors[::3] = 2 * vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = search(
        build_index(embeddings_df, shard_rows=300), embeddings_df.where("vec_id = 0")
    )
    assert rows(result_df, "rank", "vec_id") == [
        (rank, 3 * rank) for rank in range(1, 21)
    ]


@pytest.mark.parametrize("noise", [0.3, 0.01, 1e-8])
def test_recall_stays_high_with_many_near_duplicates(spark, noise):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2400, 48))
    vectors[::3] = vectors[0] + noise * rng.normal(size=(800, 48))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    assert (
        compute_exact_recall(
            search(build_index(embeddings_df), embeddings_df.where("vec_id % 20 = 0")),
            vectors,
        )
        >= 0.98
    )


def test_separates_nested_clusters():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 48))
    vectors[300:] = vectors[300] + 1e-2 * rng.normal(size=(600, 48))
    vectors[600:] = vectors[600] + 1e-9 * rng.normal(size=(300, 48))
    clusters = sorted(sorted(members) for members in split_into_clusters(vectors))
    assert clusters == [list(range(start, start + 300)) for start in (0, 300, 600)]


def test_widens_beam_to_reach_min_recall_on_low_degree_index(spark):
    vectors = np.random.default_rng(3).normal(size=(800, 32))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index_df = build_index(embeddings_df, shape=GraphConfig(degree=4))
    result_df = search(
        index_df, embeddings_df.where("vec_id < 200"), beam=21, min_recall=0.96
    )
    assert compute_exact_recall(result_df, vectors) >= 0.94


def test_empty_index_returns_no_neighbours(spark):
    assert (
        search(
            build_index(create_embeddings_df(spark, [])),
            create_embeddings_df(spark, [(1, [1.0])]),
        ).count()
        == 0
    )


def test_query_meets_recall_target_on_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    embeddings = rows(
        queries.read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding"
    )
    result_df = queries.nearest_neighbours(spark, sf_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        compute_exact_recall(result_df, np.array([vector for _, vector in embeddings]))
        >= 0.95
    )
