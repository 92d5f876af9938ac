"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from monthwise.llm.automaton import START, compile_anchored, compile_backward_search
from monthwise.llm.queries import read_table, secret_scan
from monthwise.llm.secret_scan import BASE_RULES, DEFAULT_RULES, Rule, Scanner
from tests.comparing import assert_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    "token",
    "API_Key",
    "paſſwd",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "ABCDEFGH",
    "01234567",
    "abcdef",
    "é😀",
    "\n",
]


@pytest.fixture(scope="module")
def scanner() -> Scanner:
    return Scanner(BASE_RULES)


def scan(scanner: Scanner, *texts: str) -> list[list[tuple]]:
    return scanner.scan(pa.array([text.encode() for text in texts], pa.binary()))[0]


def find_secrets_with_regex(text: str) -> list[tuple]:
    matches = [
        ("assign", match)
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches], key=lambda span: span[1]
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=8,
    )
)
@example(texts=["token=token = abcdefgh", "token=abc", "def", "a" * 23, "a" * 24, ""])
@example(texts=["é secret: '" + "0f" * 3000 + "' AKIA" + "Z" * 700])
def test_automaton_matches_reference_regex(scanner, texts):
    assert scan(scanner, *texts) == [find_secrets_with_regex(text) for text in texts]


def test_default_rules_detect_additional_secret_formats():
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "made-up-" * 2,
        "web_token": "eyJmade.eyJup." + "x" * 16,
        "url_password": "://user:madeup@",
    }
    actual = scan(
        Scanner(DEFAULT_RULES),
        *[f"é {secret} ." for secret in secrets.values()],
        "ghp_short",
    )
    assert actual == [
        *[[(kind, 2, 2 + len(secret))] for kind, secret in secrets.items()],
        [],
    ]


def test_custom_rules_support_character_classes_alternation_and_bounded_quantifiers():
    rules = [Rule("pin", r"(?i:pin)\s?\d{2,4}"), Rule("tag", r"<[^<>]*>|#.")]
    assert scan(Scanner(rules), "PIN 123456 <é> #x pin1") == [
        [("pin", 0, 8), ("tag", 11, 14), ("tag", 15, 17)]
    ]


def test_equivalent_patterns_have_same_minimal_dfa_size():
    assert (
        len(compile_anchored(["(a|b)*abb"]).moves)
        == len(compile_anchored(["(a*b*)*a(bb|bb)"]).moves)
        == 5
    )


def test_vectorized_run_matches_sequential_state_transitions():
    automaton = compile_backward_search(["x(aa)*y"])
    data = np.frombuffer((b"y" + b"a" * 701 + b"x") * 3, np.uint8)
    state = START
    assert automaton.run(data).tolist() == [
        state := automaton.moves[state, automaton.classes[byte]] for byte in data
    ]


@pytest.mark.parametrize("pattern", ["a*", r"\bkey", r"(a)\1", "a(?=b)", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Scanner([Rule("any", pattern)])


def test_sample_corpus_matches_reference_regex(spark, medium_tables):
    expected = []
    for row in read_table(spark, medium_tables).collect():
        spans = find_secrets_with_regex(row.text or "")
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row.doc_id,
                *[sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES],
                digest,
            )
        )
    assert any(row[1] for row in expected)
    assert_rows(secret_scan(spark, medium_tables).drop("spans"), expected)
