"""Compile multiple regular expressions into a single minimal DFA over bytes.

The patterns are combined into a Thompson NFA, converted to a DFA by subset construction, and minimised
with Moore's partition refinement. Patterns are parsed with Python's own regex parser. Supported syntax:
ASCII literals, character classes, ``.``, groups, alternation, greedy quantifiers and the ``(?i)`` flag.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax
from typing import Any

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe separator between texts.
BOUNDARY = 0xFF
START = 0

_ANY_BYTE = frozenset(range(BOUNDARY))
_CATEGORIES = {
    "CATEGORY_DIGIT": rb"\d",
    "CATEGORY_NOT_DIGIT": rb"\D",
    "CATEGORY_SPACE": rb"\s",
    "CATEGORY_NOT_SPACE": rb"\S",
    "CATEGORY_WORD": rb"\w",
    "CATEGORY_NOT_WORD": rb"\W",
}
_MAX_STATES = 100_000
_LANE_BYTES = 256


@dataclass(frozen=True)
class DFA:
    """``moves[state, classes[byte]]`` is the next state; ``accepts[state, n]`` is true if pattern ``n`` matches."""

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into vectorized lanes, each run speculatively from the start state. Each lane
        is then replayed from its actual initial state until it converges with the speculative run.
        """
        symbols = self.classes.take(np.pad(data, (0, -len(data) % _LANE_BYTES)))
        symbols_by_step = np.ascontiguousarray(symbols.reshape(-1, _LANE_BYTES).T)
        states_by_step = np.empty(symbols_by_step.shape, self.moves.dtype)
        lane_states = np.full(symbols_by_step.shape[1], START, self.moves.dtype)
        for step, step_symbols in enumerate(symbols_by_step):
            lane_states = states_by_step[step] = self.moves.take(
                lane_states * self.moves.shape[1] + step_symbols
            )

        states = states_by_step.T.flatten()
        state_at = memoryview(states)
        symbol_at = memoryview(symbols)
        transitions = memoryview(self.moves)
        for position in range(_LANE_BYTES, len(data), _LANE_BYTES):
            state = state_at[position - 1]
            while (
                position < len(data)
                and (state := transitions[state, symbol_at[position]])
                != state_at[position]
            ):
                state_at[position] = state
                position += 1
        return states[: len(data)]

    def longest_match(
        self, data: bytes, start: int, pattern_id: int
    ) -> tuple[int, int]:
        """Return the end offset and state of the pattern's longest match at ``start``. Requires an anchored DFA."""
        classes = memoryview(self.classes)
        transitions = memoryview(self.moves)
        accepts = memoryview(self.accepts)
        dead_state = transitions[START, classes[BOUNDARY]]
        state, longest = START, (start, START)
        for position in range(start, len(data)):
            state = transitions[state, classes[data[position]]]
            if state == dead_state:
                break
            if accepts[state, pattern_id]:
                longest = (position + 1, state)
        return longest


def compile_anchored(patterns: Sequence[str]) -> DFA:
    """Compile a DFA that scans from the start of a match and accepts at each possible end position."""
    return _minimise(_ThompsonNFA(patterns, backward=False).determinise())


def compile_backward_search(patterns: Sequence[str]) -> DFA:
    """Compile a DFA that scans a text in reverse and accepts wherever a match starts."""
    nfa = _ThompsonNFA(patterns, backward=True)
    nfa.steps[START].append((_ANY_BYTE | {BOUNDARY}, START))
    return _minimise(nfa.determinise())


class _ThompsonNFA:
    """An NFA with byte-consuming transitions in ``steps`` and epsilon transitions in ``jumps``."""

    def __init__(self, patterns: Sequence[str], backward: bool) -> None:
        self.backward = backward
        self.steps: list[list[tuple[frozenset[int], int]]] = [[]]
        self.jumps: list[list[int]] = [[]]
        self.finals = []
        for pattern in patterns:
            parsed = syntax.parse(pattern.encode("ascii"))
            if parsed.getwidth()[0] == 0:
                raise ValueError(f"{pattern!r} can match the empty text")
            self.finals.append(
                self._sequence(parsed, self._state(START), parsed.state.flags)
            )

    def _state(self, *predecessors: int) -> int:
        for source in predecessors:
            self.jumps[source].append(len(self.steps))
        self.steps.append([])
        self.jumps.append([])
        return len(self.steps) - 1

    def _sequence(
        self, items: Iterable[tuple[Any, Any]], state: int, flags: int
    ) -> int:
        for opcode, argument in list(items)[:: -1 if self.backward else 1]:
            state = self._item(opcode.name, argument, state, flags)
        return state

    def _item(self, opcode: str, argument: Any, state: int, flags: int) -> int:
        if opcode == "BRANCH":
            return self._state(
                *[
                    self._sequence(branch, self._state(state), flags)
                    for branch in argument[1]
                ]
            )
        if opcode == "SUBPATTERN":
            _, added_flags, removed_flags, items = argument
            return self._sequence(items, state, (flags | added_flags) & ~removed_flags)
        if opcode == "MAX_REPEAT":
            return self._repeat(*argument, state, flags)
        target = self._state()
        self.steps[state].append((_byte_set(opcode, argument, flags), target))
        return target

    def _repeat(
        self, min_count: int, max_count: int, items: Any, state: int, flags: int
    ) -> int:
        for _ in range(min_count):
            state = self._sequence(items, state, flags)
        if max_count == syntax.MAXREPEAT:
            loop_state = self._state(state)
            self.jumps[self._sequence(items, loop_state, flags)].append(loop_state)
            return self._state(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self._sequence(items, exit_states[-1], flags))
        return self._state(*exit_states)

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        visited = set(states)
        stack = list(visited)
        while stack:
            unvisited = set(self.jumps[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)

    def determinise(self) -> DFA:
        """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
        byte_sets = list({byte_set for edges in self.steps for byte_set, _ in edges})
        membership = np.array(
            [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
        )
        _, representatives, classes = np.unique(
            membership, axis=0, return_index=True, return_inverse=True
        )
        targets_by_class = [
            [
                self._closure(target for byte_set, target in edges if byte in byte_set)
                for edges in self.steps
            ]
            for byte in representatives.tolist()
        ]
        subsets = [self._closure([START])]
        state_ids, transitions = {subsets[0]: START}, []
        for subset in subsets:
            for targets in targets_by_class:
                next_subset = frozenset().union(*[targets[state] for state in subset])
                if next_subset not in state_ids:
                    state_ids[next_subset] = len(subsets)
                    subsets.append(next_subset)
                transitions.append(state_ids[next_subset])
            if len(subsets) > _MAX_STATES:
                raise ValueError(
                    f"the patterns need over {_MAX_STATES} states; use fewer counted repeats"
                )
        accepts = np.array(
            [[final in subset for final in self.finals] for subset in subsets]
        )
        return DFA(
            classes.astype(np.uint8),
            np.array(transitions, np.int32).reshape(len(subsets), -1),
            accepts,
        )


def _byte_set(opcode: str, argument: Any, flags: int) -> frozenset[int]:
    """Return the set of bytes matched by one item of a parsed pattern."""
    if opcode == "ANY":
        return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - {ord("\n")}
    if opcode == "NOT_LITERAL":
        return _ANY_BYTE - _byte_set("LITERAL", argument, flags)
    if opcode == "IN":
        byte_sets = [
            _byte_set(item_op.name, value, flags)
            for item_op, value in argument
            if item_op.name != "NEGATE"
        ]
        return (
            _ANY_BYTE.difference(*byte_sets)
            if argument[0][0].name == "NEGATE"
            else frozenset().union(*byte_sets)
        )
    if opcode == "CATEGORY":
        matched_bytes = b"".join(
            re.findall(_CATEGORIES[argument.name], bytes(_ANY_BYTE))
        )
    elif opcode == "RANGE":
        matched_bytes = bytes(range(argument[0], argument[1] + 1))
    elif opcode == "LITERAL":
        matched_bytes = bytes([argument])
    else:
        raise ValueError(f"patterns cannot use {opcode.lower()}")
    return _ANY_BYTE & frozenset(
        matched_bytes + matched_bytes.swapcase()
        if flags & re.IGNORECASE
        else matched_bytes
    )


def _factorize_rows(table: np.ndarray) -> np.ndarray:
    """Assign ids to distinct rows in order of first appearance, so that the start state keeps id 0."""
    row_ids: dict[bytes, int] = {}
    return np.array(
        [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in table], np.int32
    )


def _minimise(dfa: DFA) -> DFA:
    """Merge equivalent states, which accept the same patterns for every input suffix."""
    block_ids = _factorize_rows(dfa.accepts)
    while (
        refined_ids := _factorize_rows(
            np.column_stack((block_ids, block_ids[dfa.moves]))
        )
    ).max() > block_ids.max():
        block_ids = refined_ids
    representatives = np.unique(block_ids, return_index=True)[1]
    return DFA(
        dfa.classes, block_ids[dfa.moves[representatives]], dfa.accepts[representatives]
    )
