"""Fuzzy matching of words against a lexicon.

The terms form a trie, which is intersected with their Levenshtein automata: a state is the set of
trie nodes reachable from the input so far, each with its minimum edit distance. Transposing two
adjacent letters counts as one edit, so a state also tracks pending transpositions. States and
transitions are built lazily and cached, so a warm lookup costs one step per letter regardless of
the number of terms (based on Schulz and Mihov, "Fast string correction with Levenshtein
automata", 2002).
"""

from collections.abc import Iterable, Sequence

import numpy as np

from deskfunnel.llm.arrays import MISSING

# The automaton's cache is reset above this many transitions to bound worker memory.
MAX_TRANSITIONS = 300_000
# Characters commonly used to mask a letter. Each is a single-letter wildcard with no edit cost.
MASK_CHARS = "*@$!#"

_ROOT = 0
_NO_MATCH = (MISSING, MISSING)


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term: 0 for short terms, to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Lexicon:
    """An index of terms for fuzzy lookup."""

    def __init__(self, terms: Sequence[str]):
        self.terms = tuple(terms)
        self._children: list[dict[str, int]] = [{}]
        # Maximum edit distance allowed by any term in each node's subtree.
        self._budget = [0]
        self._term_at: dict[int, int] = {}
        for term_id, term in enumerate(self.terms):
            self._term_at.setdefault(self._insert(term), term_id)
        self._forget()

    def __reduce__(self):
        return Lexicon, (self.terms,)

    def nearest(self, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of the closest matching term for each word.

        Both are `MISSING` if no term is within its edit limit. Ties go to the first term.
        """
        matches = []
        for word in words:
            if self._transitions > MAX_TRANSITIONS:
                self._forget()
            state = self._start
            for char in word:
                state = state[char]
                if state is None:
                    break
            matches += _NO_MATCH if state is None else state.match
        distances, term_ids = np.array(matches, np.int32).reshape(-1, 2).T
        return term_ids, distances

    def follow(self, state: "_State", char: str) -> "_State | None":
        """Return the state after consuming `char`, or None if no term can still match."""
        self._transitions += 1
        next_nodes: dict[int, int] = {}
        swaps = []
        for node, edits in state.reached:
            self._offer(next_nodes, node, edits + 1)
            for expected, child in self._children[node].items():
                self._offer(
                    next_nodes,
                    child,
                    edits + (char != expected and char not in MASK_CHARS),
                )
                grandchild = self._children[child].get(char)
                if grandchild is not None and edits < self._budget[grandchild]:
                    swaps.append((expected, grandchild, edits + 1))
        for skipped, node, edits in state.swaps:
            if char == skipped:
                self._offer(next_nodes, node, edits)
        return self._state(next_nodes, swaps) if next_nodes else None

    def _offer(self, reached: dict[int, int], node: int, edits: int) -> None:
        """Update a node's minimum edit distance, and propagate it to descendants as deletions."""
        if edits < reached.get(node, self._budget[node] + 1):
            reached[node] = edits
            for child in self._children[node].values():
                self._offer(reached, child, edits + 1)

    def _state(
        self, reached: dict[int, int], swaps: list[tuple[str, int, int]]
    ) -> "_State":
        nodes = tuple(sorted(reached.items()))
        key = nodes, tuple(swaps)
        if key not in self._states:
            hits = [
                (edits, self._term_at[node])
                for node, edits in nodes
                if node in self._term_at
            ]
            matches = [
                hit for hit in hits if hit[0] <= max_edit_distance(self.terms[hit[1]])
            ]
            self._states[key] = _State(self, *key, min(matches, default=_NO_MATCH))
        return self._states[key]

    def _forget(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._transitions = 0
        reached: dict[int, int] = {}
        self._offer(reached, _ROOT, 0)
        self._start = self._state(reached, [])

    def _insert(self, term: str) -> int:
        path = [_ROOT]
        for char in term:
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._budget.append(0)
        for node in path:
            self._budget[node] = max(self._budget[node], max_edit_distance(term))
        return path[-1]


class _State(dict):
    """An automaton state that maps characters to next states, computed lazily and cached."""

    __slots__ = ("_lexicon", "reached", "swaps", "match")

    def __init__(
        self, lexicon: Lexicon, reached: tuple, swaps: tuple, match: tuple[int, int]
    ):
        self._lexicon = lexicon
        self.reached = reached
        self.swaps = swaps
        self.match = match

    def __missing__(self, char: str) -> "_State | None":
        self[char] = next_state = self._lexicon.follow(self, char)
        return next_state
