"""A SimHash index over one block of benchmark items, queried with sliding windows of a text."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import (
    unpack_bits,
    pack_bits,
    ngram_hashes,
    is_run_start,
    concat_ranges,
    word_hashes,
)

_WORD = re.compile(r"[^\W_]+")
_HAMMING_BLOCKS = 4
_WINDOW_BATCH_SIZE = 128


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for a match: Hamming distance within ``radius`` and at least ``min_similarity``.

    At a similarity of 0.8, fingerprints differ in about 10 bits with a standard deviation of 3. The
    default radius is three standard deviations above that mean.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19


class Match(NamedTuple):
    item_id: int | None
    first_word: int
    similarity: float
    distance: int


def _tokenize(text: bytes) -> list[str]:
    return _WORD.findall(
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    )


def _window_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.append(0, np.cumsum(values))
    return prefix_sums[width:] - prefix_sums[:-width]


class Shingles(NamedTuple):
    """Shingle hashes in text order, weighted by character count to down-weight common phrases."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, text: bytes, shingle_words: int) -> Shingles:
        words = _tokenize(text)
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        hashes = ngram_hashes(word_hashes(words), shingle_words)
        return cls(hashes, _window_sums(word_lengths, shingle_words))

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Compute the weighted SimHash of ``size`` shingles from each start, using prefix sums."""
        positions = np.unique(concat_ranges(starts, np.full(len(starts), size)))
        bit_weights = (
            2 * unpack_bits(self.hashes[positions]).astype(np.int64) - 1
        ) * self.weights[positions, None]
        prefix_sums = np.vstack(
            [np.zeros(64, np.int64), np.cumsum(bit_weights, axis=0)]
        )
        offsets = np.searchsorted(positions, starts)
        return pack_bits(prefix_sums[offsets + size] > prefix_sums[offsets])

    def bag(self, start: int, size: int) -> Counter:
        bag: Counter = Counter()
        for shingle, weight in zip(
            *(field[start : start + size].tolist() for field in self)
        ):
            bag[shingle] += weight
        return bag


class _Multimap:
    """A mapping from each integer key to any number of distinct values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.lexsort((values, keys))
        order = order[is_run_start(keys[order]) | is_run_start(values[order])]
        self._keys = keys[order]
        self._values = values[order]

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self._keys.take(np.searchsorted(self._keys, keys), mode="clip") == keys

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``keys`` and the stored value for every match."""
        key_indices = np.flatnonzero(self.has(keys))
        starts, stops = (
            np.searchsorted(self._keys, keys[key_indices], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(key_indices, stops - starts),
            self._values[concat_ranges(starts, stops - starts)],
        )


class ItemIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012) over items grouped by size.

    Each fingerprint is split into four blocks. If two fingerprints differ in at most ``radius``
    bits, some block differs in at most ``radius // 4`` bits, so probing all such variants of each
    block finds every item within the radius.
    """

    def __init__(
        self, items: Sequence[tuple[int | None, Shingles]], config: MatchConfig
    ) -> None:
        self._items, self._matching = items, config
        sizes = np.array([len(item.hashes) for _, item in items])
        start = np.zeros(1, np.int64)
        self._fingerprints = np.concatenate(
            [item.fingerprints(start, len(item.hashes)) for _, item in items]
        )
        self._by_block = _Multimap(
            _block_keys(self._fingerprints, sizes[:, None]).ravel(),
            np.repeat(np.arange(len(items)), _HAMMING_BLOCKS),
        )
        shingle_hashes = np.concatenate([item.hashes for _, item in items])
        self._sizes_by_shingle = _Multimap(shingle_hashes, np.repeat(sizes, sizes))
        popcounts = np.bitwise_count(np.arange(2**16))
        self._variants = np.flatnonzero(popcounts <= config.radius // _HAMMING_BLOCKS)

    def matches(self, text: bytes) -> list[Match]:
        """Return the most similar window for each matching item. Ties go to the earliest window."""
        shingles = Shingles.of(text, self._matching.shingle_words)
        best_by_item: dict[int, Match] = {}
        for size, width, starts in self._promising_windows(shingles):
            for window_idx, item_idx, distance in self._near(
                shingles.fingerprints(starts, width), size
            ):
                if item_idx in best_by_item and best_by_item[item_idx].similarity == 1:
                    continue
                (item_id, item), start = self._items[item_idx], int(starts[window_idx])
                window_bag = shingles.bag(start, width)
                item_bag = item.bag(0, size)
                similarity = (window_bag & item_bag).total() / (
                    window_bag | item_bag
                ).total()
                if (
                    item_idx not in best_by_item
                    or similarity > best_by_item[item_idx].similarity
                ):
                    best_by_item[item_idx] = Match(item_id, start, similarity, distance)
        return [
            m
            for m in best_by_item.values()
            if m.similarity >= self._matching.min_similarity
        ]

    def _promising_windows(
        self, shingles: Shingles
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield batches of candidate windows as (item size, window width, start positions).

        A window's similarity cannot exceed the fraction of its weight in indexed shingles. Windows
        whose upper bound is below the threshold would be rejected anyway, so they are skipped.
        """
        positions, sizes = self._sizes_by_shingle.find(shingles.hashes)
        for size in np.unique(sizes).tolist():
            width = min(size, len(shingles.hashes))
            matched_weights = np.zeros_like(shingles.weights)
            matched_weights[positions[sizes == size]] = shingles.weights[
                positions[sizes == size]
            ]
            upper_bounds = _window_sums(matched_weights, width) / _window_sums(
                shingles.weights, width
            )
            starts = np.flatnonzero(upper_bounds >= self._matching.min_similarity)
            for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                yield size, width, starts[offset : offset + _WINDOW_BATCH_SIZE]

    def _near(
        self, fingerprints: np.ndarray, size: int
    ) -> Iterator[tuple[int, int, int]]:
        """Return sorted (window index, item index, distance) for in-radius items of ``size``."""
        probes = _block_keys(fingerprints, size)[:, :, None] ^ self._variants
        probe_idx, item_idx = self._by_block.find(probes.ravel())
        window_idx = probe_idx // probes[0].size
        distances = np.bitwise_count(
            fingerprints[window_idx] ^ self._fingerprints[item_idx]
        )
        candidates = np.column_stack([window_idx, item_idx, distances])[
            distances <= self._matching.radius
        ]
        return map(tuple, np.unique(candidates, axis=0).tolist())


def _block_keys(fingerprints: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Build a lookup key for each 16-bit block from the item size, block index and block bits."""
    blocks = fingerprints.view(np.uint16).reshape(-1, _HAMMING_BLOCKS)
    return (size * _HAMMING_BLOCKS + np.arange(_HAMMING_BLOCKS)) << 16 | blocks
