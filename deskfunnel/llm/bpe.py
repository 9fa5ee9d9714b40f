"""Byte-pair encoding (BPE) and decoding of full texts, using a `tokenizer.json` vocabulary.

Both run map-side, without a shuffle. Within a slice of texts, each distinct pre-token is encoded
once and its tokens are reused for every occurrence.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskfunnel.llm.arrays import to_byte_buffer, lengths_to_offsets
from deskfunnel.llm.columns import text_or_empty, with_struct_fields
from deskfunnel.llm.merges import BpeMerges
from deskfunnel.llm.pretokens import Pretokenizer
from deskfunnel.llm.tasks import map_slices

# Larger slices benefit more from pre-token deduplication.
SLICE_BYTES = 2 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct([("token_ids", _TOKEN_IDS_TYPE), ("decoded", pa.string())])
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BpeTokenizer:
    """A byte-level BPE tokenizer, loaded from a file on the driver.

    Unsupported configurations raise `ValueError` rather than produce incorrect token ids.
    """

    def __init__(self, path: str | Path):
        # Loading through `tokenizers` upgrades legacy files to the current format.
        hf_tokenizer = tokenizers.Tokenizer.from_file(str(path))
        spec = json.loads(hf_tokenizer.to_str())
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported_options = "dropout", "continuing_subword_prefix", "ignore_merges"
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("only plain BPE models are supported")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder: {decoder}")

        self.pretokenizer = Pretokenizer(spec, hf_tokenizer.normalizer)
        vocab = model["vocab"]
        alphabet = _byte_alphabet()
        word_suffix = model["end_of_word_suffix"]
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + (word_suffix or "")] for char in alphabet], np.int32
        )
        self._merges = BpeMerges(
            {(vocab[a], vocab[b]): vocab[a + b] for a, b in model["merges"]}
        )

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._specials = pa.array(list(special_tokens), pa.string())
        self._special_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], _TOKEN_IDS_TYPE
        )
        self._separator = b"" if decoder else b" "
        self._spellings = _spellings(
            vocab | special_tokens, alphabet if decoder else []
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokens, offsets = self.pretokenizer.split(texts)
        encoded = self.encode_pretokens(pretokens.dictionary).take(pretokens.indices)
        return pa.ListArray.from_arrays(encoded.offsets.take(offsets), encoded.values)

    def encode_pretokens(self, pretokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token as a list of token ids."""
        data, offsets = to_byte_buffer(pretokens)
        symbols = self._inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        tokens, offsets = self._merges.apply(symbols, offsets)
        merged = pa.ListArray.from_arrays(offsets, tokens)
        special_indices = pc.add(pc.index_in(pretokens, self._specials), len(merged))
        indices = pc.coalesce(special_indices, pa.array(np.arange(len(merged))))
        return pa.concat_arrays([merged, self._special_ids]).take(indices)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self._spellings))
        token_bytes = self._spellings.take(pa.array(ids, mask=is_unknown))
        valid_offsets = lengths_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        token_lists = pa.ListArray.from_arrays(offsets, token_bytes.drop_null())
        joined = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and decode each text, returning both the token ids and the decoded text."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], type=_ROUND_TRIP_TYPE
        )


def encode(
    docs: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids` for the full text, without adding special tokens, padding or truncating.

    A special token's string in the text is encoded as that token, and null or empty text yields no
    ids. Among equal pairs the leftmost merges first. Duplicate rows and other columns are
    preserved, but an existing `token_ids` column is overwritten.
    """
    ids = map_slices(
        docs.sparkSession,
        tokenizer.encode,
        text_or_empty(text_col),
        _TOKEN_IDS_TYPE,
        SLICE_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode(
    df: DataFrame, tokenizer: BpeTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a `decoded` column.

    If the tokenizer file has no decoder, the raw token strings are joined with spaces. Null and
    unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 becomes U+FFFD.
    Duplicate rows and other columns are preserved, but an existing `decoded` column is overwritten.
    """
    decoded = map_slices(df.sparkSession, tokenizer.decode, col(ids_col), pa.string())
    return df.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Compute `decode(encode(docs))` using one Python worker per task instead of two."""
    result = map_slices(
        docs.sparkSession,
        tokenizer.round_trip,
        text_or_empty(text_col),
        _ROUND_TRIP_TYPE,
        SLICE_BYTES,
    )
    return with_struct_fields(docs, result, _ROUND_TRIP_TYPE.names)


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte value."""
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return [
        chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _spellings(vocab: dict[str, int], alphabet: list[str]) -> pa.Array:
    """Build the id-to-bytes lookup; tokens with characters outside the alphabet use plain UTF-8."""
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    token_bytes = [None] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        in_alphabet = char_to_byte.keys() >= set(token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if in_alphabet else token.encode()
        )
    return pa.array(token_bytes, pa.binary())
