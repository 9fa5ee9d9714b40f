"""Format-preserving pseudonymisation of PII.

A pseudonym depends only on the value and a secret key, so the mapping is one-to-one and consistent
across documents, tasks and runs without a lookup table or shuffle. Card numbers still pass the Luhn
check, dates remain valid, and text length is preserved.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from deskfunnel.llm.columns import text_or_empty
from deskfunnel.llm.feistel import FeistelCipher
from deskfunnel.llm.identifiers import PII_TYPES, PiiType
from deskfunnel.llm.tasks import map_slices

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_REWRITE_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    pii_types: Sequence[PiiType] = PII_TYPES,
    text: str = "text",
    spans: str | None = "pii",
) -> DataFrame:
    """Replace PII in the text column, recording each `kind`, `start` and `end` in `spans`.

    Offsets are zero-based, end-exclusive code point positions in both the original and new text.
    Invalid matches and null or empty texts are unchanged. Duplicate rows and other columns are
    preserved. An existing `spans` column is overwritten; pass None to skip adding it.
    """
    return _rewrite_pii(docs, _PiiRewriter(FeistelCipher(key), pii_types), text, spans)


def reidentify(
    docs: DataFrame,
    key: bytes,
    pii_types: Sequence[PiiType] = PII_TYPES,
    text: str = "text",
) -> DataFrame:
    """Reverse `pseudonymise`. Anyone with the key can do this, so store it outside the corpus."""
    return _rewrite_pii(
        docs, _PiiRewriter(FeistelCipher(key, inverse=True), pii_types), text, None
    )


class _Replacement(NamedTuple):
    start: int
    end: int
    identifier: PiiType
    pseudonym: str


@dataclass(frozen=True)
class _PiiRewriter:
    cipher: FeistelCipher
    identifiers: Sequence[PiiType]

    def __call__(self, texts: pa.Array) -> pa.Array:
        candidates_by_row: dict[int, list[PiiType]] = {}
        for pii_type in self.identifiers:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pii_type.hint)
            ):
                candidates_by_row.setdefault(row.as_py(), []).append(pii_type)
        # Return null for unchanged texts to avoid sending them back to the JVM.
        results = [(None, [])] * len(texts)
        for row, pii_types in candidates_by_row.items():
            results[row] = self._rewrite_text(texts[row].as_py(), pii_types)
        return pa.array(results, _REWRITE_TYPE)

    def _rewrite_text(
        self, text: str, pii_types: list[PiiType]
    ) -> tuple[str | None, list]:
        segments, spans, prev_end = [], [], 0
        for start, end, pii_type, pseudonym in self._changes(text, pii_types):
            segments += [text[prev_end:start], pseudonym]
            spans.append((pii_type.kind, start, end))
            prev_end = end
        return "".join([*segments, text[prev_end:]]) if spans else None, spans

    def _changes(self, text: str, pii_types: list[PiiType]) -> Iterator[_Replacement]:
        """Yield non-overlapping replacements for valid matches, from left to right.

        If a match overlaps an earlier replacement, the search for its type resumes after that
        replacement. Otherwise, a date's year plus the start of a card number could match as a card
        and cause the real one to be missed.
        """
        candidates = [self._first_change(text, pii_type, 0) for pii_type in pii_types]
        while candidates := list(filter(None, candidates)):
            earliest = min(candidates, key=lambda candidate: candidate.start)
            yield earliest
            for index, candidate in enumerate(candidates):
                if candidate.start < earliest.end:
                    candidates[index] = self._first_change(
                        text, candidate.identifier, earliest.end
                    )

    def _first_change(
        self, text: str, pii_type: PiiType, position: int
    ) -> _Replacement | None:
        while match := pii_type.pattern.search(text, position):
            if pseudonym := pii_type.permute(match[0], self.cipher):
                return _Replacement(*match.span(), pii_type, pseudonym)
            # A valid value may begin inside an invalid match, such as a card number after a year.
            position = match.start() + 1
        return None


def _rewrite_pii(
    docs: DataFrame, rewriter: _PiiRewriter, text: str, spans: str | None
) -> DataFrame:
    result = map_slices(docs.sparkSession, rewriter, text_or_empty(text), _REWRITE_TYPE)
    columns = {text: coalesce(result["text"], text)}
    return docs.withColumns(columns | ({spans: result["spans"]} if spans else {}))
