"""Secret scanning with a single automaton compiled from all rules.

One right-to-left pass over the bytes finds the start offset of every match, at a cost independent
of the number of rules. Only the matched bytes are rescanned, using the matching rule's automata,
to find the secret's start and end offsets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskfunnel.llm.arrays import to_byte_buffer
from deskfunnel.llm.automaton import SEPARATOR, compile_anchored, compile_start_finder
from deskfunnel.llm.columns import text_or_empty
from deskfunnel.llm.tasks import map_slices

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


@dataclass(frozen=True)
class SecretRule:
    """A rule for secrets that match the `value` pattern immediately after the `lead` pattern.

    A rule's matches are leftmost and non-overlapping, preferring the longest lead and then the
    longest value. Matches whose value is shorter than `min_length` characters are skipped. The
    reported span covers the value, or the full match if `with_lead` is set.
    """

    kind: str
    value: str
    min_length: int = 1
    lead: str = ""
    with_lead: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github_token", r"(gh[oprsu]|github_pat)_\w+", min_length=40),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("google_key", r"AIza[\w-]+", min_length=39),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretRule("bearer", r"[\w+/.=~-]+", min_length=20, lead=r"Bearer +"),
    SecretRule(
        "private_key",
        r"[A-Za-z0-9+/=]+(\r?\n[A-Za-z0-9+/=]+)*",
        min_length=32,
        lead=r"PRIVATE KEY-----\r?\n",
    ),
)


class SecretScanner:
    """Scans texts for secrets using rules compiled into transition tables."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = tuple(rules)
        self._finder = compile_start_finder(
            [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        )
        self._leads = [compile_anchored(rule.lead) for rule in rules]
        self._values = [compile_anchored(rule.value) for rule in rules]
        if any(automaton.accepts[0, 0] for automaton in self._values):
            raise ValueError("a rule's value must not match the empty text")

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return the secret spans in each text, sorted by start offset and then by rule order."""
        data, offsets = to_byte_buffer(texts)
        data, offsets = np.insert(data, offsets[1:], SEPARATOR), offsets + np.arange(
            len(offsets)
        )
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 4)
        starts, rule_ids, value_starts, ends = matches.T

        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        starts, value_starts, ends, offsets = (
            pos - continuation_offsets.searchsorted(pos)
            for pos in (starts, value_starts, ends, offsets)
        )
        meets_min_length = (
            ends - value_starts
            >= np.array([rule.min_length for rule in self._rules])[rule_ids]
        )
        starts, rule_ids, ends = (
            starts[meets_min_length],
            rule_ids[meets_min_length],
            ends[meets_min_length],
        )

        text_starts = offsets[offsets.searchsorted(starts, side="right") - 1]
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_ids
        )
        spans = pa.StructArray.from_arrays(
            [kinds, starts - text_starts, ends - text_starts], type=_SPAN_TYPE
        )
        return pa.ListArray.from_arrays(starts.searchsorted(offsets), spans)

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (span start, rule index, value start, end) for each match, using byte offsets."""
        states = self._finder.states(data[::-1])[::-1]
        match_starts = np.flatnonzero(self._finder.accepts.any(axis=1)[states])
        for rule_id, matches_rule in enumerate(
            self._finder.accepts[states[match_starts]].T
        ):
            starts, next_index = match_starts[matches_rule], 0
            while next_index < len(starts):
                start = int(starts[next_index])
                value_start, end = self._value_span(rule_id, memoryview(data), start)
                yield (
                    start if self._rules[rule_id].with_lead else value_start
                ), rule_id, value_start, end
                next_index = starts.searchsorted(end)

    def _value_span(
        self, rule_id: int, data: memoryview, match_start: int
    ) -> tuple[int, int]:
        return next(
            (start, ends[-1])
            for start in reversed(self._leads[rule_id].match_ends(data, match_start))
            if (ends := self._values[rule_id].match_ends(data, start))
        )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text"
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each secret value in the text.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then by rule order, and spans from different rules may overlap. Null or empty text has no spans.
    Duplicate rows and other columns are preserved, but an existing `secrets` column is replaced.
    No shuffle is required, and the broadcast automaton has at most `MAX_STATES` states.

    If a rule sets `with_lead`, its spans start at the lead instead of the value.
    """
    scan = SecretScanner(rules).scan
    spans = map_slices(
        docs.sparkSession, scan, text_or_empty(text), pa.list_(_SPAN_TYPE)
    )
    return docs.withColumn("secrets", spans)
