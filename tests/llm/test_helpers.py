"""Test batch slicing, word splitting and the hash table against plain Python."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from deskfunnel.llm.arrays import MISSING, HashTable
from deskfunnel.llm.tasks import iter_slices
from deskfunnel.llm.words import word_lists

KEY_LISTS = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), unique=True)


def test_slices_cover_all_rows_and_isolate_oversized_row():
    texts = pa.array(["aa", None, "", "bb", "a long one", "c", "d", "e", "f"])
    batches = [
        texts[row_slice].to_pylist() for row_slice in iter_slices(texts, size=4, rows=3)
    ]
    assert batches == [["aa", None, ""], ["bb"], ["a long one"], ["c", "d", "e"], ["f"]]


@settings(deadline=None, derandomize=True)
@given(KEY_LISTS, KEY_LISTS)
def test_hash_table_returns_key_index_or_missing(keys, probe_keys):
    table = HashTable(np.array(keys, np.uint64))
    expected = [
        keys.index(key) if key in keys else MISSING for key in keys + probe_keys
    ]
    assert table.find(np.array(keys + probe_keys, np.uint64)).tolist() == expected


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text("aZ9 _'\n\0É«—я\u0301日🙂", max_size=12), min_size=1))
def test_word_lists_extracts_alphanumeric_runs(texts):
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts]
    assert word_lists(pa.array(["skipped", *texts])[1:]).to_pylist() == expected
