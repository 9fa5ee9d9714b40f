"""Text normalisation and pre-tokenization, as configured by a `tokenizer.json` file."""

import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
import tokenizers

from deskfunnel.llm.arrays import lengths_to_offsets

# Default split pattern of a byte-level pre-tokenizer, used when the file does not specify one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class Pretokenizer:
    """Splits texts into pre-tokens, within which BPE merges apply. Special tokens are not split.

    Python and the `tokenizers` library use different Unicode versions. The rare texts containing
    version-dependent characters fall back to that library's slower normalisation and splitting.
    """

    def __init__(
        self, spec: dict, normalizer: tokenizers.normalizers.Normalizer | None
    ):
        pattern = _parse_split_pattern(spec["pre_tokenizer"] or {})
        self._pattern = regex.compile(pattern)
        self._steps = list(_parse_normalisers(spec["normalizer"]))
        self._library_normalizer = normalizer
        self._library_split = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )
        special_tokens = [token["content"] for token in spec["added_tokens"]]
        unsupported_options = "single_word", "lstrip", "rstrip", "normalized"
        if any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_options
        ):
            raise ValueError("added tokens must match the raw text exactly")
        if any(self._pattern.fullmatch(token) for token in special_tokens):
            raise ValueError("added tokens must differ from ordinary pre-tokens")
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a flat array of all pre-tokens and the offsets of each text within it."""
        pieces = [
            pa.array(self._split_text(text), pa.string()) for text in texts.to_pylist()
        ]
        return pa.concat_arrays(pieces).dictionary_encode(), lengths_to_offsets(
            list(map(len, pieces))
        )

    def _split_text(self, text: str) -> list[str]:
        pieces = []
        for index, segment in enumerate(self._special.split(text)):
            pieces += [segment] if index % 2 else self._split_ordinary(segment)
        return pieces

    def _split_ordinary(self, text: str) -> list[str]:
        if text.isascii() or all(map(_is_unicode_stable, set(text))):
            for step in self._steps:
                text = step(text)
            return self._pattern.findall(text, concurrent=False)
        if self._library_normalizer is not None:
            text = self._library_normalizer.normalize_str(text)
        return [piece for piece, _ in self._library_split.pre_tokenize_str(text)]


@cache
def _is_unicode_stable(character: str) -> bool:
    """Return whether all Unicode versions classify and normalise the character identically."""
    category = unicodedata.category(character)
    is_plain_symbol = category[0] in "PS" and not unicodedata.decomposition(character)
    return (
        is_plain_symbol or category == unicodedata.ucd_3_2_0.category(character) != "Cn"
    )


def _parse_split_pattern(spec: dict) -> str:
    match spec.get("pretokenizers", [spec]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {spec}")


def _parse_normalisers(spec: dict | None) -> Iterator[Callable[[str], str]]:
    match spec:
        case None:
            return
        case {"type": "Sequence", "normalizers": steps}:
            for step in steps:
                yield from _parse_normalisers(step)
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            yield partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            yield _lower_by_character
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            replacement = content.replace("\\", r"\\")
            yield partial(regex.compile(pattern).sub, replacement, concurrent=False)
        case _:
            raise ValueError(f"unsupported normalizer: {spec}")


def _lower_by_character(text: str) -> str:
    """Lowercase each character independently, bypassing the context-sensitive final sigma rule."""
    return text.replace("Σ", "σ").lower()
