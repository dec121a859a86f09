"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# 2**64 divided by the golden ratio, the usual odd multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_values(values: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects to avoid copying the whole batch."""
    return (value.as_py() for value in values)


def word_hashes(words: list[bytes] | list[str]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left >> np.uint64(29)
    mixed ^= left
    mixed *= _HASH_MULTIPLIER
    mixed += right
    return mixed


def ngram_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``width`` tokens; empty if the input is shorter."""
    return sliding_reduce(
        (tokens.astype(np.uint64) + np.uint64(1)) * _HASH_MULTIPLIER,
        width,
        _combine_hashes,
    )


def unpack_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits."""
    return np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8)).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of 64 bits into hashes; the inverse of :func:`unpack_bits`."""
    return np.packbits(bits.ravel()).view(np.uint64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
