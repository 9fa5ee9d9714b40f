"""Flat NumPy views of Arrow string arrays, and a hash table with vectorized lookups."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

MISSING = -1
# Fibonacci hashing multiplier (2^64 / golden ratio), which spreads keys over the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets; text i spans `offsets[i]:offsets[i + 1]`."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a Python `bytes` object."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text that is stable across processes."""
    return np.fromiter(map(xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts))


def code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class HashTable:
    """Maps distinct 64-bit keys to their indices, using open addressing with linear probing."""

    def __init__(self, keys: np.ndarray):
        bits = (2 * len(keys) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        # Append a sentinel key for empty slots (index -1) to point at.
        self._keys = np.append(keys, np.uint64(0))
        self._slots = np.full(1 << bits, MISSING, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while pending.size:
            is_empty = self._slots[slots] == MISSING
            self._slots[slots[is_empty]] = pending[is_empty]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the table's key array, or `MISSING` if absent."""
        slots = self._home(keys)
        indices = self._slots[slots]
        pending = np.flatnonzero((indices != MISSING) & (self._keys[indices] != keys))
        while pending.size:
            slots[pending] = (slots[pending] + 1) % len(self._slots)
            indices[pending] = probed = self._slots[slots[pending]]
            pending = pending[
                (probed != MISSING) & (self._keys[probed] != keys[pending])
            ]
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> self._shift).view(np.int64)
