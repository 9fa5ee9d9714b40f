"""Exact token counting with a two-tier map-side lookup.

A given pre-token always encodes to the same number of tokens. The first tier is a broadcast table
of frequent pre-tokens. Misses fall through to a cache in each Python worker, and only cache misses
are encoded. Pre-tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deskfunnel.llm.arrays import (
    MISSING,
    HashTable,
    as_bytes,
    hash_texts,
    lengths_to_offsets,
)
from deskfunnel.llm.bpe import SLICE_BYTES, BpeTokenizer
from deskfunnel.llm.columns import text_or_empty
from deskfunnel.llm.tasks import map_slices, share, iter_slices

TABLE_ENTRIES = 1 << 17
CACHE_ENTRIES = 1 << 18
SAMPLE_DOCS = 5_000
# Longer pre-tokens rarely repeat. Excluding them from both tiers bounds memory usage.
MAX_ENTRY_BYTES = 64

_SAMPLING_TASKS = 4


class TokenCountTable:
    """Array-backed map of pre-token to token count. Hits are verified against the stored text."""

    def __init__(self, pretokens: pa.Array, lengths: np.ndarray):
        hashes, unique_indices = np.unique(hash_texts(pretokens), return_index=True)
        self._positions = HashTable(hashes)
        self._pretokens = pretokens.take(unique_indices)
        self._lengths = lengths[unique_indices].astype(
            np.min_scalar_type(lengths.max(initial=0))
        )

    def find(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or `MISSING` if it is not in the table."""
        positions = self._positions.find(hash_texts(pretokens))
        hits = np.flatnonzero(positions != MISSING)
        is_exact_match = pc.equal(
            self._pretokens.take(positions[hits]), pretokens.take(hits)
        )
        hits = hits[is_exact_match.to_numpy(zero_copy_only=False)]
        lengths = np.full(len(pretokens), MISSING)
        lengths[hits] = self._lengths[positions[hits]]
        return lengths


class TokenCounter:
    """Two-tier token counter. Each worker populates its own cache and clears it when full."""

    def __init__(
        self,
        tokenizer: BpeTokenizer,
        top_pretokens: pa.Array,
        cache_entries: int = CACHE_ENTRIES,
    ):
        self._tokenizer = tokenizer
        self._table = TokenCountTable(
            top_pretokens, self._encoded_lengths(top_pretokens)
        )
        self._cache: dict[bytes, int] = {}
        self._cache_entries = cache_entries

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        pretokens, offsets = self._tokenizer.pretokenizer.split(texts)
        lengths = self._table.find(pretokens.dictionary)
        misses = np.flatnonzero(lengths == MISSING)
        lengths[misses] = self._cached_lengths(pretokens.dictionary.take(misses))
        return pa.array(
            np.diff(lengths_to_offsets(lengths[pretokens.indices.to_numpy()])[offsets])
        )

    def _cached_lengths(self, pretokens: pa.Array) -> np.ndarray:
        keys = as_bytes(pretokens)
        lengths = np.fromiter(
            map(self._cache.get, keys, repeat(MISSING)), np.int64, len(keys)
        )
        misses = np.flatnonzero(lengths == MISSING)
        lengths[misses] = self._encoded_lengths(pretokens.take(misses))
        misses = misses[
            pc.binary_length(pretokens).to_numpy()[misses] <= MAX_ENTRY_BYTES
        ]
        misses = misses[: self._cache_entries]
        if len(self._cache) + len(misses) > self._cache_entries:
            self._cache.clear()
        self._cache.update(zip(keys[misses], lengths[misses].tolist()))
        return lengths

    def _encoded_lengths(self, pretokens: pa.Array) -> np.ndarray:
        return self._tokenizer.encode_pretokens(pretokens).value_lengths().to_numpy()


def frequent_pretokens(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    entries: int = TABLE_ENTRIES,
    sample_docs: int = SAMPLE_DOCS,
    text: str = "text",
) -> pa.Array:
    """Return up to `entries` of the most frequent pre-tokens in about `sample_docs` random rows.

    The result only affects which tier serves a lookup, never the token counts. A fixed number of
    tasks each emit their own top pre-tokens, which bounds the data collected to the driver.
    """
    broadcast_pretokenizer = share(docs.sparkSession, tokenizer.pretokenizer)
    schema = pa.schema([("pretoken", pa.string()), ("n", pa.int64())])

    def count_top_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_counts = Counter()
        for batch in batches:
            for row_slice in iter_slices(batch[0], SLICE_BYTES):
                pretokens, _ = broadcast_pretokenizer.value.split(batch[0][row_slice])
                frequencies = np.bincount(pretokens.indices).tolist()
                counts = zip(as_bytes(pretokens.dictionary), frequencies)
                partition_counts.update(
                    {key: n for key, n in counts if len(key) <= MAX_ENTRY_BYTES}
                )
                if len(partition_counts) > 4 * entries:
                    partition_counts = Counter(
                        dict(partition_counts.most_common(2 * entries))
                    )
        top_counts = dict(partition_counts.most_common(entries))
        yield pa.record_batch(
            [list(top_counts), list(top_counts.values())], schema=schema
        )

    sample_df = docs.sample(min(1.0, sample_docs / max(docs.count(), 1)), seed=0)
    texts_df = sample_df.select(text_or_empty(text)).repartition(_SAMPLING_TASKS)
    partial_counts = texts_df.mapInArrow(
        count_top_pretokens, "pretoken string, n long"
    ).toArrow()
    totals = partial_counts.group_by("pretoken").aggregate([("n", "sum")])
    return totals.sort_by([("n_sum", "descending")])["pretoken"][
        :entries
    ].combine_chunks()


def count_tokens(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    top_pretokens: pa.Array | None = None,
    text: str = "text",
) -> DataFrame:
    """Add `n_tokens`, the number of ids `bpe.encode` returns for the full text (0 if null or empty).

    `top_pretokens` populates the broadcast table and defaults to `frequent_pretokens` of `docs`.
    Pass the value from an earlier run to scan the corpus only once. Duplicate rows and other
    columns are preserved, but an existing `n_tokens` column is replaced.
    """
    if top_pretokens is None:
        top_pretokens = frequent_pretokens(docs, tokenizer, text=text)
    count_fn = TokenCounter(tokenizer, top_pretokens).count
    counts = map_slices(
        docs.sparkSession, count_fn, text_or_empty(text), pa.int64(), SLICE_BYTES
    )
    return docs.withColumn("n_tokens", counts)
