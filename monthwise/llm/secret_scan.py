"""Credential scanning using a single deterministic finite automaton (DFA) for all rules.

A single backward pass over the bytes marks where each rule's matches start. Only the matches are
then rescanned forwards to find their ends. The cost of the backward pass is independent of the
number of rules, and there is no backtracking.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from monthwise.llm.arrays import sizes_to_offsets, sequence_ids_at
from monthwise.llm.automaton import BOUNDARY, compile_anchored, compile_backward_search
from monthwise.llm.corpus import Columns, annotate, sanitize_text


class Rule(NamedTuple):
    """A detection rule for one kind of secret, using leftmost-longest, non-overlapping matches of ``pattern``.

    If ``confirm`` is set, a match that does not also fully match it is consumed but not reported.
    """

    kind: str
    pattern: str
    confirm: str | None = None


def _build_value_rule(kind: str, prefix: str, char_class: str, min_length: int) -> Rule:
    return Rule(
        kind, f"{prefix}{char_class}+", f"{prefix}{char_class}{{{min_length},}}"
    )


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    _build_value_rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]",
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus other publicly documented key and token formats.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key", "-----BEGIN ((RSA|DSA|EC|OPENSSH|ENCRYPTED) )?PRIVATE KEY-----"
    ),
    _build_value_rule("github_token", "gh[pousr]_", "[A-Za-z0-9]", 36),
    _build_value_rule("slack_token", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    _build_value_rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.", r"[\w-]", 16),
    Rule("url_password", r"://[\w.%+-]+:[\w.%+-]+@"),
)


class Scanner:
    """A secret scanner that compiles its rules into DFA transition tables."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        if not rules:
            raise ValueError("a scan needs at least one rule")
        patterns = [rule.pattern for rule in rules]
        self.kinds = [rule.kind for rule in rules]
        self.starts = compile_backward_search(patterns)
        self.ends = compile_anchored(
            [*patterns, *[rule.confirm or rule.pattern for rule in rules]]
        )

    def matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, rule_id, end)`` for each confirmed match, using byte offsets."""
        states = self.starts.run(np.frombuffer(data, np.uint8)[::-1])[::-1]
        candidates = np.flatnonzero(self.starts.accepts.any(axis=1).take(states))
        for rule_id in range(len(self.kinds)):
            starts = candidates[self.starts.accepts[states[candidates], rule_id]]
            end = 0
            while (next_idx := np.searchsorted(starts, end)) < len(starts):
                start = int(starts[next_idx])
                end, state = self.ends.longest_match(data, start, rule_id)
                if self.ends.accepts[state, len(self.kinds) + rule_id]:
                    yield start, rule_id, end

    def scan(self, texts: pa.Array) -> Columns:
        """Return the ``(kind, start, end)`` matches in each UTF-8 text, using code point offsets."""
        chunks = texts.to_pylist()
        data = bytes([BOUNDARY]).join(chunks)
        secrets: list[list[tuple[str, int, int]]] = [[] for _ in chunks]
        if matches := sorted(self.matches(data)):
            starts, rule_ids, ends = np.array(matches).T
            offsets = sizes_to_offsets([len(chunk) + 1 for chunk in chunks])
            rows = sequence_ids_at(offsets, starts)
            continuations = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
            bases, starts, ends = (
                pos - np.searchsorted(continuations, pos)
                for pos in (offsets[rows], starts, ends)
            )
            for row, rule_id, start, end in np.column_stack(
                (rows, rule_ids, starts - bases, ends - bases)
            ).tolist():
                secrets[row].append((self.kinds[rule_id], start, end))
        return [secrets]


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each match's kind, start and exclusive end, in code points.

    Matches are sorted by start offset, then by rule order. Matches of different rules may overlap. Null or
    empty text has no matches. Each row is scanned independently, regardless of its other columns, so no
    shuffle is needed.
    """
    schema = "secrets array<struct<kind string, start int, end int>>"
    return annotate(
        docs, Scanner(rules).scan, schema, sanitize_text(text_col).cast("binary")
    )
