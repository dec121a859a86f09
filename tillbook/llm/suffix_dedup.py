"""Remove all occurrences of long duplicate byte substrings using suffix arrays."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tillbook.llm.anchors import Windows
from tillbook.llm.arrays import concat_ranges
from tillbook.llm.passages import ANCHOR_BYTES, remove_repeats
from tillbook.llm.suffix_sorting import sort_suffixes


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. Matches are found on the original input. They
    may overlap or lie within one document, but never cross document boundaries. The corpus is
    sharded so that equal substrings are co-located (:mod:`tillbook.llm.passages`), and a suffix
    array is built per shard by bucket-pointer refinement. ``anchor_bytes`` bounds task memory and
    does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (0-based byte offsets, end exclusive), the ``kept`` bytes, and those bytes decoded as
    ``text``, with U+FFFD where a removal split a character. A null text is treated as empty.
    Duplicate rows count as separate occurrences, and rows with a null id are processed as usual.

    Texts are never truncated. Other columns are ignored regardless of name, and empty input
    returns no rows.
    """
    windows = Windows(min_bytes, max(min_bytes // 4, 1), of_words=False)
    find_duplicates = partial(repeated_strings, width=min_bytes)
    return (
        remove_repeats(docs, windows, find_duplicates, anchor_bytes)
        .withColumnRenamed("n_symbols", "n_bytes")
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )


def repeated_strings(
    pieces: list[bytes], copies: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return segment lengths and a mask of the bytes starting a duplicate ``width``-byte window."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    _, buckets = sort_suffixes(np.frombuffer(b"".join(pieces), np.uint8), width)
    # Exclude windows that cross a segment boundary, as they are not substrings of the corpus.
    window_counts = lengths - width + 1
    occurrences = np.zeros(len(buckets))
    occurrences[concat_ranges(np.cumsum(lengths) - lengths, window_counts)] = np.repeat(
        copies, window_counts
    )
    return lengths, (occurrences > 0) & (np.bincount(buckets, occurrences)[buckets] > 1)
