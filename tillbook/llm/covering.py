"""Link 64-bit fingerprints within a Hamming radius, with no false negatives.

The masks come from covering locality-sensitive hashing (Pagh, SODA 2016). Each bit position is
assigned a non-zero vector of ``radius + 1`` bits, and there is one mask for each such vector ``v``:
it keeps the positions whose vector has an odd inner product with ``v``. Any ``radius`` vectors are
orthogonal to some ``v``, so for any pair within the radius some mask clears all differing bits.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
)

from tillbook.llm.arrays import is_run_start
from tillbook.llm.staging import checkpoint_and_free_shuffles
from tillbook.toolkit.joins import lookup_join

MAX_RADIUS = 8
_BUCKET_COLUMNS = ["mask", "key"]


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Return a covering family of ``2 ** (radius + 1) - 1`` signed 64-bit masks.

    For any ``radius`` bit positions, at least one mask excludes them all.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    vectors = list(range(1, 2 ** (radius + 1)))
    rng = random.Random(seed)
    # Use all vectors equally often so that every mask keeps about half of the bits.
    position_vectors = vectors * (64 // len(vectors)) + rng.sample(
        vectors, 64 % len(vectors)
    )
    rng.shuffle(position_vectors)
    masks = (
        sum(
            (position_vector & vector).bit_count() % 2 << position
            for position, position_vector in enumerate(position_vectors)
        )
        for vector in vectors
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket_size: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    Buckets of up to ``max_bucket_size`` distinct ``fingerprint`` values are compared within a task,
    which emits a spanning forest instead of every pair. Values in an oversized bucket agree on its
    mask, so another covering family splits it on the remaining bits without losing any pair.
    """
    if max_bucket_size < 2 ** (radius + 1):
        raise ValueError(
            f"buckets cannot be split to fewer than {2 ** (radius + 1)} values"
        )
    # Repartition explicitly, or Spark would size tasks by these narrow rows before the explode.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .repartition(num_partitions, "fingerprint")
    )
    pending_df = distinct_df.withColumn("mask", lit(0))
    edge_dfs = []
    for level in count():
        bucketed_df = _assign_buckets(pending_df, covering_masks(radius, seed=level))
        if level:
            # Deduplicate, since different buckets can split into the same sub-bucket.
            bucketed_df = bucketed_df.distinct()
        sizes_df = bucketed_df.groupBy(*_BUCKET_COLUMNS).agg(
            F.count("*").alias("crowd")
        )
        oversized_df = checkpoint_and_free_shuffles(
            sizes_df.filter(col("crowd") > max_bucket_size)
        )
        if oversized_df.isEmpty():
            return reduce(
                DataFrame.union, edge_dfs, _find_bucket_edges(bucketed_df, radius)
            )
        bucketed_df = lookup_join(bucketed_df, oversized_df, _BUCKET_COLUMNS)
        edge_dfs.append(_find_bucket_edges(bucketed_df.filter(isnull("crowd")), radius))
        pending_df = checkpoint_and_free_shuffles(
            bucketed_df.filter(isnotnull("crowd")).select("fingerprint", "mask")
        )


def _assign_buckets(fingerprints_df: DataFrame, masks: list[int]) -> DataFrame:
    combined_masks = array(
        *(col("mask").bitwiseOR(lit(mask).cast("bigint")) for mask in masks)
    )
    exploded_df = fingerprints_df.select(
        "fingerprint", explode(array_distinct(combined_masks)).alias("mask")
    )
    return exploded_df.withColumn("key", _bucket_key())


def _bucket_key() -> Column:
    return col("fingerprint").bitwiseAND(col("mask"))


def _find_bucket_edges(bucketed_df: DataFrame, radius: int) -> DataFrame:
    partitioned_df = bucketed_df.select("fingerprint", "mask").repartition(
        _bucket_key(), "mask"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        _bucket_key(), "mask", "fingerprint"
    )
    return sorted_df.mapInArrow(
        partial(_build_spanning_forests, radius=radius), "a bigint, b bigint"
    )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's fingerprints and bucket sizes, carrying its last bucket into the next."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        fingerprints, masks = buffer = np.hstack(
            [buffer, [column.to_numpy() for column in batch.columns]]
        )
        starts = np.flatnonzero(
            is_run_start(masks) | is_run_start(fingerprints & masks)
        )
        yield fingerprints[: starts[-1]], np.diff(starts)
        buffer = buffer[:, starts[-1] :]
    yield buffer[0], np.array([len(buffer[0])])


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges, comparing pairs at offsets 1, 2, ... in all buckets at once."""
    for fingerprints, sizes in _iter_complete_buckets(batches):
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        unique_values, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(unique_values))
        left = np.arange(len(fingerprints))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            matched = left[distances <= radius]
            roots = _union_components(
                roots, node_ids[matched], node_ids[matched + offset]
            )
        has_parent = roots != np.arange(len(unique_values))
        yield pa.record_batch(
            {"a": unique_values[has_parent], "b": unique_values[roots[has_parent]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each ``(left, right)`` pair with vectorized union-find and return every node's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
