"""Minimizer-based text chunking that puts identical windows in chunks with the same key.

A *window* is a fixed number of consecutive tokens (bytes or words). Its *anchor* is the smallest
hash of the n-grams inside it (a minimizer: Roberts et al., 2004), so identical windows have the
same anchor regardless of position. Adjacent windows usually share an anchor. The text spanned by
such a run of windows is a *chunk*, and every window belongs to exactly one chunk.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import ngram_hashes, is_run_start, sliding_reduce, word_hashes

# The anchor never changes in periodic text, so split runs after this many windows.
WINDOWS_PER_CHUNK = 1024
_WINDOW_BATCH_SIZE = 2**18


class TextChunks(NamedTuple):
    """Chunks of a text. Only a ``periodic`` chunk can contain duplicate windows."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    periodic: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``width`` words or bytes, anchored on n-grams of length ``gram``."""

    width: int
    gram: int
    of_words: bool

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.width:
            raise ValueError(
                "a window holds at least one gram, and a gram at least one symbol"
            )

    def finer(self) -> Windows:
        """Return same-width windows with about a quarter as many n-grams each (at least one)."""
        return Windows(
            self.width, self.width - (self.width - self.gram) // 4, self.of_words
        )

    def symbols(self, text: bytes) -> Sequence:
        return text.split() if self.of_words else text

    def spelled(self, tokens: Sequence) -> bytes:
        return b" ".join(tokens) if self.of_words else tokens

    def only(self, text: bytes, keep_mask: np.ndarray) -> bytes:
        """Filter tokens by ``keep_mask``. Trailing whitespace is kept or dropped with its word."""
        if self.of_words:
            return b"".join(
                compress(re.findall(rb"(?:\A\s*)?\S+\s*", text), keep_mask.tolist())
            )
        return np.frombuffer(text, np.uint8)[keep_mask].tobytes()

    def pieces(self, tokens: Sequence) -> Iterator[TextChunks]:
        """Yield all chunks of the text, one batch of windows at a time."""
        for offset in range(0, len(tokens) - self.width + 1, _WINDOW_BATCH_SIZE):
            batch = tokens[offset : offset + _WINDOW_BATCH_SIZE + self.width - 1]
            anchors, positions = self._anchors(batch)
            starts = np.flatnonzero(is_run_start(anchors))
            stops = np.append(starts[1:], len(anchors))
            if (stops - starts).max() > WINDOWS_PER_CHUNK:
                index_in_run = np.arange(len(anchors)) - np.repeat(
                    starts, stops - starts
                )
                starts = np.flatnonzero(index_in_run % WINDOWS_PER_CHUNK == 0)
                stops = np.append(starts[1:], len(anchors))
            ends = stops + (offset + self.width - 1)
            yield TextChunks(
                anchors[starts],
                starts + offset,
                ends,
                positions[starts] != positions[stops - 1],
            )

    def _anchors(self, tokens: Sequence) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and the position of its first n-gram with that hash."""
        codes = (
            word_hashes(tokens) if self.of_words else np.frombuffer(tokens, np.uint8)
        )
        hashes = ngram_hashes(codes, self.gram).view(np.int64)
        position_mask = (1 << (_WINDOW_BATCH_SIZE + self.width).bit_length()) - 1
        packed = hashes & ~position_mask | np.arange(len(hashes))
        positions = (
            sliding_reduce(packed, self.width - self.gram + 1, np.minimum)
            & position_mask
        )
        return hashes[positions], positions
