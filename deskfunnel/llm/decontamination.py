"""Detect benchmark contamination in a corpus, including reordered or lightly edited items.

Every n-gram of `min_match` words is a seed. Document seeds are joined with benchmark seeds
map-side, using a broadcast hash table. When the matching seeds could cover enough of an item,
greedy string tiling computes the item's actual coverage in the document.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from deskfunnel.llm.arrays import (
    MISSING,
    HashTable,
    hash_texts,
    lengths_to_offsets,
    concat_ranges,
)
from deskfunnel.llm.columns import (
    pack_rows,
    text_or_empty,
    unpack_rows,
    unique_column_name,
)
from deskfunnel.llm.tasks import map_slices
from deskfunnel.llm.tiling import RollingHash, Tile, greedy_tiles
from deskfunnel.llm.words import split_words
from deskfunnel.sources.scratch import materialize

# Maximum bytes of benchmark text to collect and broadcast at once; may be exceeded by one item.
BLOCK_BYTES = 16 << 20

_TILE_TYPE = pa.struct(
    [("item_word", pa.int64()), ("doc_word", pa.int64()), ("n_words", pa.int64())]
)


@dataclass(frozen=True)
class ContaminationRule:
    """An item has leaked if tiles of at least `min_match` words cover at least `min_coverage` of it."""

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Add `leaks`, the `benchmark` items (`item_id`, `text`) found, and a `contaminated` flag.

    Each leak has an `item_id`, its `coverage`, and `tiles` with zero-based word offsets; leaks are
    sorted by these fields. Words are lowercased alphanumeric runs. Null and empty texts have no
    leaks, items shorter than `min_match` words never match, and items are deduplicated. Duplicate
    documents and other columns are preserved, but existing output columns are overwritten.

    The corpus is not shuffled if the benchmark's text fits in `block_bytes`. A larger benchmark is
    searched block by block, with the same result.
    """
    items = benchmark.select("item_id", text_or_empty("text").alias("text")).distinct()
    blocks = _split_into_blocks(items, block_bytes)
    if len(blocks) == 1:
        docs = docs.withColumn(
            "leaks", sort_array(_leaks_column(items, text_col, rule))
        )
    else:
        docs = _find_leaks_by_block(docs, blocks, text_col, rule)
    return docs.withColumn("contaminated", size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by `detect_contamination`, preserving all input columns."""
    flagged = detect_contamination(pack_rows(docs, text=col(text_col)), benchmark, rule)
    return unpack_rows(flagged.filter(~col("contaminated")))


class _Seeds:
    """Word hashes for a batch of texts, plus the hash, position and text index of each seed n-gram."""

    def __init__(self, texts: pa.Array, ngram_size: int):
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        self.tokens = hash_texts(encoded.dictionary)[encoded.indices.to_numpy()]
        self.offsets = words.offsets
        seed_counts = np.maximum(np.diff(words.offsets) - ngram_size + 1, 0)
        self.places = concat_ranges(words.offsets[:-1], seed_counts).astype(np.int32)
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), seed_counts)
        self.hashes = RollingHash(self.tokens).windows(ngram_size)[self.places]
        self.bounds = lengths_to_offsets(seed_counts)


class _BenchmarkIndex:
    """An inverted index from each distinct seed to its occurrences in one block of benchmark items."""

    def __init__(self, items: pa.Table, rule: ContaminationRule):
        self._rule = rule
        self._ids = items["item_id"].combine_chunks()
        self._items = _Seeds(items["text"].combine_chunks(), rule.min_match)
        unique_hashes, counts = np.unique(self._items.hashes, return_counts=True)
        self._table = HashTable(unique_hashes)
        self._occurrences = np.argsort(self._items.hashes).astype(np.int32)
        self._occurrence_bounds = lengths_to_offsets(counts).astype(np.int32)
        fields = (
            ("item_id", self._ids.type),
            ("coverage", pa.float64()),
            ("tiles", pa.list_(_TILE_TYPE)),
        )
        self.result_type = pa.list_(pa.struct(fields))

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaked benchmark items found in each text."""
        doc_seeds = _Seeds(texts, self._rule.min_match)
        seed_ids = self._table.find(doc_seeds.hashes)
        matches = np.flatnonzero(seed_ids != MISSING)
        leaks_by_doc = [[] for _ in range(len(texts))]
        for doc_idx, (start, end) in enumerate(
            pairwise(matches.searchsorted(doc_seeds.bounds))
        ):
            for item_idx in (
                self._candidates(seed_ids[matches[start:end]]) if start < end else ()
            ):
                tiles, num_words = self._tiles(
                    item_idx, doc_seeds, doc_idx, matches[start:end]
                )
                coverage = sum(tile.length for tile in tiles) / num_words
                if coverage >= self._rule.min_coverage:
                    leaks_by_doc[doc_idx].append(
                        (self._ids[item_idx].as_py(), coverage, tiles)
                    )
        return pa.array(leaks_by_doc, self.result_type)

    def _candidates(self, seed_ids: np.ndarray) -> np.ndarray:
        """Return items whose seed coverage, an upper bound on tile coverage, meets `min_coverage`."""
        seed_ids = np.unique(seed_ids)
        bounds = self._occurrence_bounds
        hits = np.sort(
            self._occurrences[
                concat_ranges(bounds[seed_ids], bounds[seed_ids + 1] - bounds[seed_ids])
            ]
        )
        gaps = np.diff(self._items.places[hits], append=len(self._items.tokens))
        items, first_hits = np.unique(self._items.owners[hits], return_index=True)
        covered_words = np.add.reduceat(
            np.minimum(gaps, self._rule.min_match), first_hits
        )
        lengths = self._items.offsets[items + 1] - self._items.offsets[items]
        return items[covered_words / lengths >= self._rule.min_coverage]

    def _tiles(
        self, item_idx: int, doc_seeds: _Seeds, doc_idx: int, matches: np.ndarray
    ) -> tuple[list, int]:
        """Return the item's tiles in the document and the item's word count."""
        items = self._items
        min_match = self._rule.min_match
        pattern = items.tokens[items.offsets[item_idx] : items.offsets[item_idx + 1]]
        item_hashes = items.hashes[items.bounds[item_idx] : items.bounds[item_idx + 1]]
        starts = doc_seeds.places[
            matches[np.isin(doc_seeds.hashes[matches], item_hashes)]
        ]

        # Tile only the spans covered by this item's seeds, separated by a sentinel token.
        positions = np.unique(concat_ranges(starts, np.full(len(starts), min_match)))
        breaks = np.flatnonzero(np.diff(positions) > 1) + 1
        excerpt = np.insert(doc_seeds.tokens[positions], breaks, 0)
        word_offsets = np.insert(
            positions - doc_seeds.offsets[doc_idx], breaks, MISSING
        ).tolist()
        tiles = greedy_tiles(pattern, excerpt, min_match)
        return [
            Tile(start, word_offsets[pos], length) for start, pos, length in tiles
        ], len(pattern)


def _leaks_column(items: DataFrame, text_col: str, rule: ContaminationRule) -> Column:
    index = _BenchmarkIndex(items.toArrow(), rule)
    return map_slices(
        items.sparkSession, index.leaks, text_or_empty(text_col), index.result_type
    )


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition items, doubling the block count until each block, minus its longest item, fits."""
    num_blocks, item_bytes = 1, octet_length("text") + 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        if block_sizes.filter(col("bytes") > block_bytes).isEmpty():
            return [items.filter(block_id == i) for i in range(num_blocks)]
        num_blocks *= 2


def _find_leaks_by_block(
    docs: DataFrame, blocks: list[DataFrame], text_col: str, rule: ContaminationRule
) -> DataFrame:
    """Scan the corpus once per block, materializing only the leaks, then join them back to `docs`."""
    join_key = unique_column_name(docs, "digest")
    leaks_col = unique_column_name(docs, "found")
    digest = sha2(text_or_empty(text_col), 256).alias(join_key)
    block_leaks = [
        materialize(
            docs.select(
                digest, explode(_leaks_column(items, text_col, rule)).alias(leaks_col)
            ),
            "block",
        )
        for items in blocks
    ]
    leaks = (
        reduce(DataFrame.union, block_leaks)
        .groupBy(join_key)
        .agg(collect_set(leaks_col).alias(leaks_col))
    )
    joined = docs.select("*", digest).join(
        materialize(leaks, "leaks"), join_key, "left"
    )
    return joined.withColumn("leaks", coalesce(sort_array(leaks_col), array())).drop(
        join_key, leaks_col
    )
