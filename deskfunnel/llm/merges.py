"""Vectorised byte-pair encoding (BPE) merges over contiguous rank arrays."""

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np

from deskfunnel.llm.arrays import MISSING, HashTable, lengths_to_offsets

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap.
SHORT_WORD_LENGTH = 128

_NO_RANK = np.iinfo(np.uint32).max


class BpeMerges:
    """Merge rules `(left id, right id): merged id`, applied by lowest rank, then left to right."""

    def __init__(self, rules: Mapping[tuple[int, int], int]):
        self._pairs = np.array(list(rules), np.int32).reshape(-1, 2)
        self._merged = np.array(list(rules.values()), np.int32)
        self._table = HashTable(_pair_keys(*self._pairs.T))

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word in a flat array of symbol ids; return the tokens and new word offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= SHORT_WORD_LENGTH
        # Each word's tokens are written at its original start offset.
        tokens = np.full(len(symbols), MISSING, np.int32)
        self._merge_short(symbols, starts[is_short], lengths[is_short], tokens)
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            merged = self._merge_long(symbols[start : start + length].tolist())
            tokens[start : start + len(merged)] = merged
        is_token = tokens != MISSING
        return tokens[is_token], lengths_to_offsets(is_token)[offsets]

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Merge short words in batches of equal length, writing the results to `tokens`.

        Each word is a row in parallel arrays of parts and pair ranks. An iteration merges each
        row's lowest-ranked pair and updates the two adjacent ranks. The rows are then one part
        shorter and are batched with the words of that length.
        """
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        word_starts = starts[:0]
        parts = symbols[:0]
        ranks = initial_ranks[:0]
        for width in range(lengths.max(initial=0), 0, -1):
            cols = np.arange(width)
            new_starts = starts[lengths == width]
            word_starts = np.append(word_starts, new_starts)
            parts = np.append(parts, symbols[new_starts[:, None] + cols]).reshape(
                -1, width
            )
            ranks = np.append(ranks, initial_ranks[new_starts[:, None] + cols]).reshape(
                -1, width
            )
            ranks[:, -1] = _NO_RANK

            merge_cols = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_starts)), merge_cols]
            done = min_ranks == _NO_RANK
            tokens[word_starts[done, None] + cols] = parts[done]

            keep_mask = ~done[:, None] & (cols != merge_cols[:, None] + 1)
            word_starts = word_starts[~done]
            parts = parts[keep_mask]
            ranks = ranks[keep_mask]
            pos = np.arange(len(word_starts)) * (width - 1) + merge_cols[~done]
            parts[pos] = self._merged[min_ranks[~done]]
            # Ranks of pairs spanning two rows go in the last column, which is reset each iteration.
            ranks[pos - 1] = self._ranks(parts[pos - 1], parts[pos])
            ranks[pos] = self._ranks(parts[pos], parts.take(pos + 1, mode="wrap"))

    def _merge_long(self, parts: list[int]) -> list[int]:
        """Merge one long word using a doubly linked list of parts and a min-heap of ranks."""
        parts = [MISSING, *parts, MISSING]
        prev_pos = list(range(-1, len(parts) - 1))
        next_pos = list(range(1, len(parts) + 1))

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get((parts[pos], parts[next_pos[pos]]))

        heap = [
            (rank, i)
            for i in range(len(parts) - 1)
            if (rank := get_rank(i)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            parts[pos], parts[right_pos] = int(self._merged[rank]), MISSING
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for neighbour in prev_pos[pos], pos:
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [part for part in parts if part != MISSING]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._table.find(_pair_keys(left, right)).view(np.uint32)

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank
            for rank, (left, right) in enumerate(self._pairs.tolist())
        }


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
