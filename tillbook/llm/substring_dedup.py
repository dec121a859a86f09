"""Deduplicate passages with relative Lempel-Ziv parsing, keeping the first occurrence.

The corpus is partitioned into reference blocks so that each document segment is co-located with
all text it could share a long factor with (:mod:`tillbook.llm.passages`). No cross-block lookups
are needed. Each block is indexed with a suffix array, and each segment is greedily factorized
against the preceding text in its block (Kuruppu, Puglisi and Zobel, 2010; Kärkkäinen, Kempa and
Puglisi, 2013).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm.anchors import Windows
from tillbook.llm.arrays import concat_ranges
from tillbook.llm.passages import ANCHOR_BYTES, remove_repeats
from tillbook.llm.suffix_sorting import sort_suffixes


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document,
    so the first occurrence is kept. Words are split on ASCII whitespace and matched exactly
    against the original input. ``anchor_bytes`` bounds task memory and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed
    ``spans`` (0-based word offsets, end exclusive) and the remaining ``text`` with its original
    formatting. A null text is treated as empty. Null ids sort first, and ties on id are broken by
    text hash. Duplicate rows count as one document: they do not match each other, and each is
    returned.

    Texts are never truncated. Other columns are ignored regardless of name, and empty input
    returns no rows.
    """
    windows = Windows(min_words, max(min_words * 2 // 5, 1), of_words=True)
    find_duplicates = partial(windows_seen_before, width=min_words)
    return remove_repeats(docs, windows, find_duplicates, anchor_bytes).select(
        "doc_id",
        col("n_symbols").alias("n_words"),
        "n_removed",
        "spans",
        col("kept").cast("string").alias("text"),
    )


class ReferenceBlock:
    """Concatenated word segments, indexed for longest-previous-match lookups."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray) -> None:
        # Terminate each segment with a unique sentinel so that matches cannot cross segments.
        sentinels = words.max() + 1 + np.arange(len(lengths))
        self.symbols = np.insert(words, np.cumsum(lengths), sentinels)
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        # The longest previous match is at the previous or next smaller value in the suffix array.
        suffix_array, ranks = sort_suffixes(self.symbols, int(lengths.max()) + 1)
        self._sources = (
            _find_previous_smaller(suffix_array)[ranks],
            _find_previous_smaller(suffix_array[::-1])[::-1][ranks],
        )

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest previous match for each position."""
        targets = np.tile(positions, 2)
        sources = np.concatenate(
            [neighbours[positions] for neighbours in self._sources]
        )
        match_lengths = np.zeros(len(targets), np.int64)
        active, offset = np.flatnonzero(sources >= 0), 0
        while len(active):
            active = active[
                self.symbols[targets[active] + offset]
                == self.symbols[sources[active] + offset]
            ]
            match_lengths[active] = offset = offset + 1
        return match_lengths.reshape(2, -1).max(axis=0)

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted factor starts and ends of the greedy parse, excluding literals."""
        starts, ends = [], []
        cursors, limits = self.starts, self.ends
        while len(cursors):
            match_lengths = self.longest_match(cursors)
            starts.append(cursors[match_lengths > 0])
            ends.append((cursors + match_lengths)[match_lengths > 0])
            cursors = cursors + np.maximum(match_lengths, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.sort(np.concatenate(starts)), np.sort(np.concatenate(ends))


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the nearest smaller value to the left of each non-negative value, or -1 if none.

    Uses binary lifting over a sparse table, which takes log2(n) passes for any input order.
    """
    # sparse_table[level][i] is the minimum of the 2**level values ending at index i.
    sparse_table = [np.append(-1, values).astype(np.int32)]
    while 2 ** len(sparse_table) <= len(values):
        previous = sparse_table[-1]
        stride = 2 ** (len(sparse_table) - 1)
        sparse_table.append(
            np.append(
                previous[:stride], np.minimum(previous[stride:], previous[:-stride])
            )
        )
    nearest = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        nearest -= (sparse_table[level][nearest] >= values) * 2**level
    return sparse_table[0][nearest]


def windows_seen_before(
    pieces: list[bytes], _copies: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return segment lengths and a mask of the ``width``-word window starts that occur earlier."""
    words = pc.split_pattern(pa.array(pieces, pa.large_binary()), b" ")
    lengths = words.value_lengths().to_numpy().astype(np.int64)
    block = ReferenceBlock(
        words.flatten().dictionary_encode().indices.to_numpy(), lengths
    )
    starts, ends = block.factors()
    is_duplicate = np.zeros(len(block.symbols), bool)
    is_duplicate[concat_ranges(starts, np.maximum(ends - starts - width + 1, 0))] = True

    # A greedy parse splits a duplicate across at most two factors, since the second would extend to
    # cover the remainder. Only windows spanning two adjacent factors still need a lookup.
    adjacent = np.flatnonzero(ends[:-1] == starts[1:])
    first_start = np.maximum(starts[adjacent] + 1, ends[adjacent] - width + 1)
    last_start = np.minimum(ends[adjacent] - 1, ends[adjacent + 1] - width)
    spanning_starts = concat_ranges(
        first_start, np.maximum(last_start - first_start + 1, 0)
    )
    is_duplicate[spanning_starts] = block.longest_match(spanning_starts) >= width
    return lengths, np.delete(is_duplicate, block.ends)
