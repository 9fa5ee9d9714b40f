"""Greedy string tiling with running Karp-Rabin hashes (Wise, 1993).

Tiles are matching token runs that do not overlap in either sequence. They are selected longest
first, regardless of position, so a passage is covered even if its sentences were reordered.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from deskfunnel.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets

_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class Tile(NamedTuple):
    """A match of `length` tokens, with its start offsets in the pattern and the text."""

    in_pattern: int
    in_text: int
    length: int


class RollingHash:
    """Karp-Rabin hashes of all windows of a sequence of 64-bit tokens, for any window length."""

    def __init__(self, tokens: np.ndarray):
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.full(len(tokens), GOLDEN_RATIO_64).cumprod(), out=self._sums[1:]
        )
        self._unshift = np.full(len(tokens), _HASH_BASE_INVERSE).cumprod()

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of `tokens[i : i + length]` for every full-length window."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._unshift[: len(sums)]


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Return all tiles of at least `min_match` tokens, longest first and earliest first on ties."""
    sequences = _MarkedTokens(pattern), _MarkedTokens(text)
    tiles = []
    max_length = min(len(pattern), len(text))
    while length := _longest_match_length(
        *sequences, range(max_length, min_match - 1, -1)
    ):
        tiles += _mark_matches(*sequences, length)
        max_length = length - 1
    return tiles


class _MarkedTokens:
    """A token sequence with a mask of the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hash = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the windows with no marked tokens."""
        marked_prefix_sums = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, self._hash.windows(length)[starts]

    def still_free(self, start: int, length: int) -> bool:
        # Newly marked tiles are at least as long as the window, so any overlap covers an endpoint.
        return not (self.marked[start] or self.marked[start + length - 1])


def _longest_match_length(
    pattern: _MarkedTokens, text: _MarkedTokens, lengths: range
) -> int:
    """Return the first of the descending `lengths` with a common unmarked window, or 0 if none.

    Uses binary search instead of extending every match, which is expensive on repetitive text.
    """

    def has_common_window(length: int) -> bool:
        pattern_hashes = set(pattern.free_windows(length)[1].tolist())
        return not pattern_hashes.isdisjoint(text.free_windows(length)[1].tolist())

    index = bisect_left(lengths, True, key=has_common_window)
    return lengths[index] if index < len(lengths) else 0


def _mark_matches(
    pattern: _MarkedTokens, text: _MarkedTokens, length: int
) -> list[Tile]:
    text_starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        *(array.tolist() for array in text.free_windows(length))
    ):
        text_starts_by_hash[window_hash].append(start)
    tiles = []
    for start, window_hash in zip(
        *(array.tolist() for array in pattern.free_windows(length))
    ):
        while text_starts_by_hash[window_hash] and pattern.still_free(start, length):
            text_start = text_starts_by_hash[window_hash].popleft()
            pattern_slice = slice(start, start + length)
            text_slice = slice(text_start, text_start + length)
            tokens_match = np.array_equal(
                pattern.tokens[pattern_slice], text.tokens[text_slice]
            )
            if tokens_match and text.still_free(text_start, length):
                pattern.marked[pattern_slice] = text.marked[text_slice] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
