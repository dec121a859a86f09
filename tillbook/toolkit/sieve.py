"""Separate potential duplicates from rows with unique keys, so the unique rows need no shuffle.

Only key hashes are shuffled. Duplicate hashes are added to a Bloom filter, which has no false
negatives. False positives cost extra time but cannot change the result.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.toolkit.scratch import materialize
from tillbook.toolkit.sizing import fits_broadcast

# The Bloom filter has at most 2 ** BLOCK_BITS rows of five longs (10 MB), regardless of table size.
BLOCK_BITS = 18
_HASH_WORD_COLUMNS = ("_word_0", "_word_1", "_word_2", "_word_3")


class DuplicateSplit(NamedTuple):
    """All rows, split into those with unique keys (``alone``) and duplicate candidates (``suspects``)."""

    alone: DataFrame
    suspects: DataFrame


def sift(df: DataFrame, *keys: Column | str) -> DuplicateSplit:
    """Split ``df`` into unique rows and duplicate candidates by ``keys``, treating nulls as equal.

    The candidates are materialized so that several steps can compare them without another scan. A
    small table is faster to shuffle than to filter, so all of its rows are returned as candidates.
    """
    if fits_broadcast(df):
        return DuplicateSplit(df.limit(0), df)
    hashed_df = df.withColumn("_digest", xxhash64(*keys))
    # The high bits of a hash select a block, and the low bits select one bit in each of its words.
    block_id = shiftrightunsigned("_digest", 64 - BLOCK_BITS)
    bit_positions = {
        word: shiftright("_digest", 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(_HASH_WORD_COLUMNS)
    }
    one = lit(1).cast("bigint")
    word_masks = [
        bit_or(call_function("shiftleft", one, pos)).alias(word)
        for word, pos in bit_positions.items()
    ]
    duplicate_hashes = hashed_df.groupBy("_digest").count().filter(col("count") > 1)
    bloom_filter = materialize(
        duplicate_hashes.groupBy(block_id.alias("_block")).agg(*word_masks)
    )
    joined_df = hashed_df.join(
        broadcast(bloom_filter), block_id == col("_block"), "left"
    )
    is_candidate = reduce(
        and_, (bit_get(word, pos).eqNullSafe(1) for word, pos in bit_positions.items())
    )
    return DuplicateSplit(
        joined_df.filter(~is_candidate).select(*df.columns),
        materialize(joined_df.filter(is_candidate).select(*df.columns)),
    )
