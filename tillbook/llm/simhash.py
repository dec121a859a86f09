"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and covering hash tables."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, to_json
from xxhash import xxh64_intdigest

from tillbook.llm.arrays import unpack_bits, iter_values, pack_bits
from tillbook.llm.columns import row_identity, text_bytes
from tillbook.llm.covering import find_spanning_edges
from tillbook.llm.staging import checkpoint_and_free_shuffles
from tillbook.toolkit.components import connected_components
from tillbook.toolkit.joins import lookup_join

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += unpack_bits(batch).sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int(pack_bits(2 * bit_counts > n_shingles).view(np.int64)[0])


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, counting duplicates. A text shorter than
    ``shingle_words`` forms a single shingle. A null text or one without words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_values(texts)], pa.int64()
        )

    return simhash(text_bytes())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the connected component. All
    texts without words form one group, and duplicate rows are preserved. Rows with a null id are
    linked as usual, but ``component_id`` is null only if every id in the group is null.

    Texts are never truncated. Other columns are ignored regardless of name, and empty input
    returns no rows.
    """
    fingerprints_df, groups_df = _group_by_fingerprint(
        docs, shingle_words, max_distance
    )
    return lookup_join(fingerprints_df, groups_df, "fingerprint").select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, nulls last. Exact duplicates collapse to one row.
    """
    # Join on JSON strings: struct keys would differ in nullability, forcing an extra shuffle of
    # the texts.
    _, groups_df = _group_by_fingerprint(docs, shingle_words, max_distance)
    canonical_df = groups_df.select(to_json("keeper").alias("keeper")).distinct()
    keyed_df = docs.select(
        to_json(row_identity()).alias("keeper"), struct("*").alias("row")
    )
    return (
        keyed_df.dropDuplicates(["keeper"])
        .join(canonical_df, "keeper", "left_semi")
        .select("row.*")
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and each fingerprint's canonical row identity (``keeper``)."""
    fingerprint_col = fingerprint(shingle_words).alias("fingerprint")
    fingerprints_df = checkpoint_and_free_shuffles(
        docs.select(row_identity().alias("identity"), fingerprint_col)
    )
    # Deduplicate by fingerprint so that later stages process one row per distinct value.
    distinct_df = checkpoint_and_free_shuffles(
        fingerprints_df.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components_df = connected_components(find_spanning_edges(distinct_df, max_distance))
    labelled_df = checkpoint_and_free_shuffles(
        distinct_df.join(
            components_df.toDF("fingerprint", "label"), "fingerprint", "left"
        ).withColumn("label", coalesce("label", "fingerprint"))
    )
    canonical_df = labelled_df.groupBy("label").agg(F.min("first").alias("keeper"))
    groups_df = lookup_join(labelled_df, canonical_df, "label").select(
        "fingerprint", "keeper"
    )
    return fingerprints_df.select("identity.doc_id", "fingerprint"), groups_df
