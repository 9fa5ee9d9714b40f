"""Compile regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns use Python's `re` syntax and parser. Literals, character classes, groups, alternation,
greedy quantifiers and `(?i:...)` are supported; anchors, lookarounds and backreferences are rejected.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# Never occurs in UTF-8 and matches no pattern, so it can delimit texts within a single scan.
SEPARATOR = 0xFF
MAX_STATES = 20_000

_START_STATE = 0
_LANE_BYTES = 512
_SINGLE_BYTE_OPCODES = (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY)


@dataclass(frozen=True)
class Automaton:
    """A DFA defined by `moves[state, byte]` and `accepts[state, pattern]`, with start state 0."""

    moves: np.ndarray
    accepts: np.ndarray
    # The dead state, from which no match is reachable; -1 if there is none.
    dead: int

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that run in lockstep, each speculatively beginning in the
        start state. Mispredicted lanes are then rescanned until they converge with the true states.
        """
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        lane_states = np.empty(lanes.shape, self.moves.dtype)
        current = np.full(lanes.shape[1], _START_STATE, self.moves.dtype)
        for step, step_bytes in enumerate(lanes):
            current = lane_states[step] = self.moves.take((current << 8) | step_bytes)

        states = lane_states.T.ravel()[: len(data)]
        transitions = memoryview(self.moves)
        data_view = memoryview(data)
        state_view = memoryview(states)
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for position in range(lane_start, min(lane_start + _LANE_BYTES, len(data))):
                state = transitions[state_view[position - 1], data_view[position]]
                if state == state_view[position]:
                    break
                state_view[position] = state
        return states

    def match_ends(self, data: memoryview, start: int) -> list[int]:
        """Return the end offsets of all matches of the first pattern at `start`, shortest first."""
        transitions = memoryview(self.moves)
        accepts = memoryview(self.accepts)
        state = _START_STATE
        ends = [start] if accepts[state, 0] else []
        for end, byte in enumerate(data[start:], start + 1):
            state = transitions[state, byte]
            if state == self.dead:
                break
            if accepts[state, 0]:
                ends.append(end)
        return ends


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the full matches of the pattern."""
    return _minimise(
        *_GlushkovNfa([pattern], backwards=False).determinise(restart=False)
    )


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text backwards and accepts wherever a match of any pattern starts."""
    return _minimise(*_GlushkovNfa(patterns, backwards=True).determinise(restart=True))


class _GlushkovNfa:
    """A combined Glushkov NFA for the patterns, with one state per byte-matching position."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self._backwards = backwards
        self._entered_by = [np.zeros(256, bool)]
        self._follows: list[set[int]] = [set()]
        self._finals = []
        for pattern in patterns:
            tree = _parser.parse(pattern.encode())
            self._finals.append(self._sequence(tree, {_START_STATE}, tree.state.flags))

    def determinise(self, restart: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run subset construction; return per-class transitions, accept flags and each byte's class."""
        classes, byte_to_class = np.unique(
            np.array(self._entered_by).T, axis=0, return_inverse=True
        )
        states_by_class = [
            frozenset(np.flatnonzero(state_mask).tolist()) for state_mask in classes
        ]
        restart_states = frozenset([_START_STATE] if restart else [])
        subsets = [frozenset([_START_STATE])]
        state_ids = {subsets[0]: _START_STATE}
        transitions = []
        for subset in subsets:
            reachable = set().union(*(self._follows[state] for state in subset))
            targets = [
                restart_states | (states & reachable) for states in states_by_class
            ]
            for target in targets:
                if target not in state_ids:
                    state_ids[target] = len(subsets)
                    subsets.append(target)
            if len(subsets) > MAX_STATES:
                raise ValueError(f"the patterns need more than {MAX_STATES} states")
            transitions.append([state_ids[target] for target in targets])
        accepts = [
            [bool(subset & final) for final in self._finals] for subset in subsets
        ]
        return np.array(transitions), np.array(accepts, bool), byte_to_class

    def _sequence(self, nodes: Iterable, end_states: set[int], flags: int) -> set[int]:
        """Append parsed regex nodes after `end_states` and return the new end states."""
        for opcode, value in reversed(nodes) if self._backwards else nodes:
            if opcode in _SINGLE_BYTE_OPCODES:
                end_states = self._byte((opcode, value), end_states, flags)
            elif opcode is _parser.SUBPATTERN:
                _, add_flags, del_flags, body = value
                end_states = self._sequence(
                    body, end_states, (flags | add_flags) & ~del_flags
                )
            elif opcode is _parser.BRANCH:
                end_states = set().union(
                    *(self._sequence(branch, end_states, flags) for branch in value[1])
                )
            elif opcode is _parser.MAX_REPEAT:
                end_states = self._repeat(*value, end_states, flags)
            else:
                raise ValueError(f"a finite automaton cannot express {opcode}")
        return end_states

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        body: Iterable,
        end_states: set[int],
        flags: int,
    ) -> set:
        if max_count is not _parser.MAXREPEAT:
            for _ in range(min_count):
                end_states = self._sequence(body, end_states, flags)
            all_end_states = set(end_states)
            for _ in range(max_count - min_count):
                end_states = self._sequence(body, end_states, flags)
                all_end_states |= end_states
            return all_end_states
        for _ in range(min_count - 1):
            end_states = self._sequence(body, end_states, flags)
        # Build the loop after an unreachable dummy state, whose follow set collects its first states.
        entry = self._new_state(np.zeros(256, bool))
        exits = self._sequence(body, {entry}, flags)
        for state in end_states | exits:
            self._follows[state] |= self._follows[entry]
        return exits | end_states if min_count == 0 or entry in exits else exits

    def _byte(self, node: tuple, end_states: set[int], flags: int) -> set[int]:
        matcher: re.Pattern = _compiler.compile(
            _parser.SubPattern(_parser.State(), [node]), flags
        )
        byte_mask = [
            byte != SEPARATOR and bool(matcher.match(bytes([byte])))
            for byte in range(256)
        ]
        state = self._new_state(np.array(byte_mask))
        for end_state in end_states:
            self._follows[end_state].add(state)
        return {state}

    def _new_state(self, byte_mask: np.ndarray) -> int:
        self._entered_by.append(byte_mask)
        self._follows.append(set())
        return len(self._follows) - 1


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray, byte_to_class: np.ndarray
) -> Automaton:
    """Minimise a DFA with Moore's algorithm: refine blocks until each holds only equivalent states."""
    blocks = _factorize_rows(accepts)
    while (
        refined := _factorize_rows(np.column_stack([blocks, blocks[transitions]]))
    ).max() > blocks.max():
        blocks = refined
    _, first_states = np.unique(blocks, return_index=True)
    transitions = np.ascontiguousarray(
        blocks[transitions[first_states]][:, byte_to_class]
    )
    accepts = accepts[first_states]
    is_dead = (transitions == np.arange(len(transitions))[:, None]).all(
        axis=1
    ) & ~accepts.any(axis=1)
    return Automaton(
        transitions, accepts, int(is_dead.argmax()) if is_dead.any() else -1
    )


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign equal rows the same id, in order of first appearance so the start state remains 0."""
    row_ids: dict[bytes, int] = {}
    return np.array(
        [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in matrix], np.int32
    )
