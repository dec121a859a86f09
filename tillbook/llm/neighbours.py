"""Approximate nearest neighbour search by inner product, using pruned graphs within each shard.

:func:`build_index` and :func:`search` expect an integer ``vec_id`` and an array ``embedding``. A
row is dropped if its id is null, or if its vector is null, empty, all zeros or has a null or
non-finite component. Vectors are compared only with others of the same dimension. Rows that share
an id are deduplicated, keeping the highest score.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.arrays import is_run_start, concat_ranges
from tillbook.llm.islands import (
    BoundingBall,
    ClusterGraph,
    search_clusters,
    split_into_clusters,
)
from tillbook.llm.pruned_graph import GraphConfig, build_graph, invert_norms
from tillbook.llm.staging import checkpoint_and_free_shuffles
from tillbook.toolkit.joins import lookup_join

_NODES_SCHEMA = pa.schema(
    {
        "dimension": pa.int32(),
        "shard": pa.int32(),
        "island": pa.int32(),
        "node": pa.int32(),
        "vec_ids": pa.list_(pa.int64()),
        "vector": pa.list_(pa.float64()),
        "edges": pa.list_(pa.int32()),
        "is_entry": pa.bool_(),
    }
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, shape: GraphConfig = GraphConfig()
) -> DataFrame:
    """Index all valid rows and return a table of graph nodes that can be persisted as is.

    Rows are hash-partitioned into shards of up to roughly ``shard_rows``. The hash includes the id,
    so shards are balanced regardless of the vector distribution. Identical vectors in a shard share
    one node, and each dense cluster of near-duplicates gets its own graph
    (:mod:`tillbook.llm.islands`).

    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    sharded_df = _assign_partitions(_filter_valid_vectors(vectors), shard_rows, "shard")

    def index_shard(key: tuple, shard: pa.Table) -> pa.Table:
        unique_vectors, row_to_node = np.unique(
            _to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        ids = shard["vec_id"].to_numpy()
        ids = _to_list_array(
            ids[np.lexsort((ids, row_to_node))], np.bincount(row_to_node)
        )
        graphs = []
        for cluster_id, members in enumerate(split_into_clusters(unique_vectors)):
            cluster_vectors, node_ids = unique_vectors[members], np.arange(len(members))
            edges, entry_points = build_graph(
                invert_norms(BoundingBall.around(cluster_vectors).points), shape
            )
            columns = [
                *(
                    pa.repeat(value, len(cluster_vectors))
                    for value in (*key, cluster_id)
                ),
                node_ids,
                ids.take(members),
                _to_list_array(
                    cluster_vectors.ravel(),
                    np.full(len(cluster_vectors), cluster_vectors.shape[1]),
                ),
                _to_list_array(
                    edges.ravel(), np.full(len(cluster_vectors), shape.degree)
                ),
                np.isin(node_ids, entry_points),
            ]
            graphs.append(pa.table(columns, _NODES_SCHEMA))
        return pa.concat_tables(graphs)

    # Partition by shard id, as hash partitioning would give some tasks several shards and others none.
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = sharded_df.repartitionById(num_partitions, "shard").groupBy(
        "dimension", "shard"
    )
    return checkpoint_and_free_shuffles(
        shards.applyInArrow(index_shard, from_arrow_schema(_NODES_SCHEMA))
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    neighbours: int = 20,
    beam: int | None = 128,
    exclude_self: bool = True,
    block_rows: int = 8192,
    min_recall: float = 0.0,
) -> DataFrame:
    """Return each query's neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries are replicated to every shard in blocks of about ``block_rows``. Candidates from a beam
    search of width ``beam`` are rescored exactly, in double precision on the original vectors. Ties
    go to the smaller ``vec_id``. With ``exclude_self``, a query never matches the row with its own
    id. Without a ``beam`` the search is exhaustive, which gives the ground truth for
    :func:`compute_recall`.

    With ``min_recall``, the beam width is calibrated for each graph by doubling it until a sample of
    the block's queries reaches that recall within the graph.

    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    query_blocks = checkpoint_and_free_shuffles(
        _assign_partitions(_filter_valid_vectors(queries), block_rows, "block")
    )
    beam = beam and max(beam, neighbours + 1)

    def search_shard(block: pa.Table, nodes: pa.Table) -> pa.Table:
        if not (len(block) and len(nodes)):
            return _NEIGHBOURS_SCHEMA.empty_table()
        nodes = nodes.sort_by([("island", "ascending"), ("node", "ascending")])
        return _search_shard(
            block.sort_by("vec_id"), nodes, neighbours + 1, beam, min_recall
        )

    group_keys = ["dimension", "shard", "block"]
    candidates = (
        _replicate_to_partitions(query_blocks, index, "shard")
        .groupBy(*group_keys)
        .cogroup(
            _replicate_to_partitions(index, query_blocks, "block").groupBy(*group_keys)
        )
        .applyInArrow(search_shard, from_arrow_schema(_NEIGHBOURS_SCHEMA))
    )
    if exclude_self:
        candidates = candidates.where(col("query_id") != col("vec_id"))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= neighbours)
    )


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float | None:
    """Return the fraction of exact neighbours present in ``approx_df``, or None if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits = approx_df.select(*join_keys, lit(1).alias("hit"))
    return (
        exact_df.join(hits, join_keys, "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return isnotnull(value) & (F.abs(value) < float("inf"))

    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, is_finite) & exists(vector, lambda value: value != 0)
    return vectors.where(isnotnull("vec_id") & is_valid).select(
        col("vec_id").cast("bigint"),
        vector.alias("vector"),
        size(vector).alias("dimension"),
    )


def _assign_partitions(
    df: DataFrame, partition_size: int, partition_col: str
) -> DataFrame:
    """Deduplicate rows and add ``partition_col``, a hash partition id within each dimension."""
    partition_counts = df.groupBy("dimension").agg(
        ceil(count("*") / partition_size).alias("parts")
    )
    partition_id = pmod(xxhash64("vec_id", "vector"), col("parts")).cast("int")
    joined_df = lookup_join(df.distinct(), partition_counts, "dimension", keys_from=df)
    return joined_df.select(*df.columns, partition_id.alias(partition_col))


def _replicate_to_partitions(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row to every partition that ``other_df`` has for the same dimension."""
    max_ids_df = other_df.groupBy("dimension").agg(F.max(partition_col).alias("last"))
    partition_ids = explode(sequence(lit(0), "last")).alias(partition_col)
    return lookup_join(
        df, checkpoint_and_free_shuffles(max_ids_df), "dimension", "inner"
    ).select(*df.columns, partition_ids)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _load_cluster_graphs(nodes: pa.Table, vectors: np.ndarray) -> list[ClusterGraph]:
    edges = _to_matrix(nodes["edges"])
    is_entry = nodes["is_entry"].to_numpy()
    cluster_starts = np.flatnonzero(is_run_start(nodes["island"].to_numpy()))
    return [
        ClusterGraph(
            members,
            edges[members],
            np.flatnonzero(is_entry[members]),
            BoundingBall.around(vectors[members]),
        )
        for members in np.split(np.arange(len(nodes)), cluster_starts[1:])
    ]


def _search_shard(
    block: pa.Table, nodes: pa.Table, k: int, beam: int | None, min_recall: float
) -> pa.Table:
    vectors = _to_matrix(nodes["vector"])
    queries = _to_matrix(block["vector"])
    candidates_per_query = repeat(np.arange(len(vectors)))
    if beam:
        candidates_per_query = search_clusters(
            vectors, _load_cluster_graphs(nodes, vectors), queries, k, beam, min_recall
        )
    ids_per_node = nodes["vec_ids"].combine_chunks()
    ids = ids_per_node.flatten().to_numpy()
    counts = ids_per_node.value_lengths().to_numpy()
    # Ids are sorted within a node and ties go to the smaller id, so only the first k can qualify.
    offsets = np.cumsum(counts) - counts
    counts = np.minimum(counts, k)
    results = []
    for query_id, query, candidates in zip(
        block["vec_id"].to_numpy(), queries, candidates_per_query
    ):
        candidates = candidates[candidates >= 0]
        # Sum sequentially so that identical vectors get identical scores in every shard.
        scores = np.repeat(
            np.cumsum(vectors[candidates] * query, axis=1)[:, -1], counts[candidates]
        )
        candidate_ids = ids[concat_ranges(offsets[candidates], counts[candidates])]
        top_k = np.lexsort((candidate_ids, -scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], _NEIGHBOURS_SCHEMA
    )
