"""Vectorized tokenization of text batches into lowercase words, with no Python object per word."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskfunnel.llm.arrays import code_points, to_byte_buffer, lengths_to_offsets

# Unicode major categories: letters (L), combining marks (M) and numbers (N).
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"


@dataclass(frozen=True)
class Words:
    """Flattened words of a text batch; text i maps to `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray
    # Byte buffer of the lowercased texts, followed by the byte offsets of each text and word.
    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def by_text(self) -> pa.ListArray:
        """Return one list of words per text."""
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def owner(self, word_index: int) -> int:
        """Return the index of the text that contains the given word."""
        return self.offsets.searchsorted(word_index, side="right") - 1

    def written(self, first: int, last: int) -> str:
        """Return the text spanning word indices `first` to `last`, inclusive."""
        return self.data[self.starts[first] : self.ends[last]].tobytes().decode()

    def around(self, first: int, last: int, max_words: int) -> tuple[str, str]:
        """Return up to `max_words` words of context on each side of a span, with punctuation."""
        text_index = self.owner(first)
        left = first - max_words - 1
        right = last + max_words + 1
        start = (
            self.ends[left]
            if left >= self.offsets[text_index]
            else self.text_bounds[text_index]
        )
        end = (
            self.starts[right]
            if right < self.offsets[text_index + 1]
            else self.text_bounds[text_index + 1]
        )
        before = self.data[start : self.starts[first]]
        after = self.data[self.ends[last] : end]
        return before.tobytes().decode(), after.tobytes().decode()

    def joined_by(self, separators: str) -> list[tuple[int, int]]:
        """Return (first, last) indices of each word span joined only by ASCII `separators`."""
        is_separator = np.isin(np.arange(256), list(separators.encode()))
        gap_starts = self.ends[:-1]
        gap_ends = self.starts[1:]
        is_candidate = (
            is_separator[self.data[gap_starts]] & is_separator[self.data[gap_ends - 1]]
        )
        spans = []
        for gap in np.flatnonzero(is_candidate):
            if is_separator[self.data[gap_starts[gap] : gap_ends[gap]]].all():
                first = spans.pop()[0] if spans and spans[-1][1] == gap else gap
                spans.append((first, gap + 1))
        return spans


def split_words(texts: pa.Array, categories: str = LETTERS_AND_DIGITS) -> Words:
    """Tokenize non-null texts into maximal runs of characters in the given Unicode categories."""
    data, bounds = to_byte_buffer(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", "\n")
    )
    mask = _word_mask(data, categories)
    word_bounds = np.flatnonzero(np.diff(mask, prepend=False))
    starts, ends = word_bounds[::2], word_bounds[1::2]
    buffers = pa.py_buffer(
        lengths_to_offsets(ends - starts).astype(np.int32)
    ), pa.py_buffer(data[mask])
    values = pa.StringArray.from_buffers(len(starts), *buffers)
    return Words(values, np.searchsorted(starts, bounds), data, bounds, starts, ends)


def word_lists(texts: pa.Array) -> pa.ListArray:
    """Return the lowercase words of each text."""
    return split_words(texts).by_text()


def _word_mask(data: np.ndarray, categories: str) -> np.ndarray:
    def in_categories(codes) -> np.ndarray:
        return np.array(
            [unicodedata.category(chr(code))[0] in categories for code in codes], bool
        )

    mask = in_categories(range(256))[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    unique_codes, inverse = np.unique(code_points(data[non_ascii]), return_inverse=True)
    byte_to_char = np.cumsum(data[non_ascii] >= 0xC0) - 1
    mask[non_ascii] = in_categories(unique_codes)[inverse][byte_to_char]
    return mask
