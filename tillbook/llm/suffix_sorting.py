"""Per-shard suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from tillbook.llm.arrays import is_run_start


def sort_suffixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of non-negative ``symbols`` by their first ``depth`` symbols.

    Returns the suffix array and each position's bucket pointer: the index of the first suffix in
    that array with the same ``depth``-symbol prefix. A suffix sorts before any it is a prefix of.

    Suffixes are first bucketed by their leading q-gram. Each bucket with a common prefix of
    ``prefix_len`` symbols is then sorted by the pointers ``prefix_len`` positions ahead. These
    reflect all previous refinement, so each pass doubles the sorted prefix length. Singleton
    buckets are skipped in later passes.
    """
    size = len(symbols)
    keys, prefix_len = _pack_qgrams(symbols, depth)
    suffix_array = np.arange(size)
    pointers = np.full(size + 1, -1)
    unresolved = np.arange(size)
    while len(unresolved):
        order = np.argsort(keys)
        suffix_array[unresolved] = sorted_suffixes = suffix_array[unresolved][order]
        is_bucket_start = is_run_start(keys[order])
        pointers[sorted_suffixes] = np.maximum.accumulate(
            np.where(is_bucket_start, unresolved, 0)
        )
        if prefix_len >= depth:
            break
        is_tied = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        unresolved = unresolved[is_tied]
        sorted_suffixes = sorted_suffixes[is_tied]
        offset = min(prefix_len, depth - prefix_len)
        keys = (
            pointers[sorted_suffixes] * (size + 1)
            + pointers[np.minimum(sorted_suffixes + offset, size)]
        )
        prefix_len += offset
    return suffix_array, pointers[:size]


def _pack_qgrams(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, int]:
    """Pack the longest q-gram that fits an int64 at each position; return the codes and ``q``."""
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    q = min(63 // bits_per_symbol, depth)
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(q, np.int64)])
    codes = np.zeros(len(symbols), np.int64)
    for offset in range(q):
        codes <<= bits_per_symbol
        codes |= padded[offset : offset + len(symbols)]
    return codes, q
