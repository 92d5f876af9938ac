from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.llm.queries import read_table, suffix_array_dedup
from monthwise.llm.suffix_array import NO_BYTE, find_maximal_repeats, sort_suffixes
from monthwise.llm.suffix_dedup import remove_repeated_bytes, find_repeat_groups
from tests.comparing import assert_rows
from tests.llm.texts import DOCS_SCHEMA, edited, generate_text


def deduplicate_brute_force(rows, window_size):
    """Remove previously seen byte windows, yielding ``(doc_id, n_bytes, n_removed_bytes, n_removed_spans, kept_bytes)``."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removed_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), sum(
            is_removed for is_removed, _ in groupby(removed_mask)
        ), kept_bytes


def assert_matches_brute_force(frame, rows, window_size, **options):
    deduplicated = remove_repeated_bytes(
        frame(rows, DOCS_SCHEMA), window_size, **options
    )
    actual = deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes)",
        "size(removed_spans)",
        "kept_bytes",
    )
    assert_rows(actual, deduplicate_brute_force(rows, window_size))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 200]), max_size=40).map(bytes), st.integers(1, 4)
)
def test_maximal_repeats_match_brute_force(text, min_length):
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    suffix_array, lcp = sort_suffixes(data, starts, len(text) - starts)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    preceding_bytes = np.array(
        [text[start - 1] if start else NO_BYTE for start in suffix_array]
    )
    actual = [
        (length, sorted(suffix_array[low:high]))
        for length, low, high in find_maximal_repeats(lcp, preceding_bytes, min_length)
    ]

    offsets_by_substring = defaultdict(list)
    for start in range(len(text)):
        for end in range(start + min_length, len(text) + 1):
            offsets_by_substring[text[start:end]].append(start)
    expected = [
        (len(substring), offsets)
        for substring, offsets in offsets_by_substring.items()
        if len({text[:start][-1:] for start in offsets}) > 1
        and len({text[start + len(substring) :][:1] for start in offsets}) > 1
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("shard_fragments", [1000, 2])
def test_dense_short_repeats_match_brute_force(frame, shard_fragments):
    rng = random.Random(5)
    rows = [
        (
            n * 7 % 60 - 9,
            "".join(rng.choices("ab\0é", [9, 9, 1, 1], k=rng.randint(0, 90))),
        )
        for n in range(60)
    ]
    assert_matches_brute_force(frame, rows, 12, shard_fragments=shard_fragments)


def test_duplicates_edits_periodic_text_and_frequent_line_match_brute_force(frame):
    text = generate_text(1, 300)
    frequent_line = generate_text(2, 40)
    texts = [
        text,
        text,
        edited(text, 7, 150),
        text[:99],
        text[500:600],
        "a" * 100,
        "b" * 101,
        "xy" * 40_000,
        "",
        None,
    ]
    texts += [
        f"{generate_text(10 + n, 20)}{frequent_line[: 60 + 3 * n]}{generate_text(90 + n, 20)}"
        for n in range(30)
    ]
    texts += [
        generate_text(3, 100)[:60],
        generate_text(3, 100)[60:120],
        generate_text(3, 100),
    ]
    assert_matches_brute_force(frame, list(enumerate(texts)), 100, shard_fragments=5)


def test_groups_list_all_occurrences_and_separate_nested_repeats(frame):
    short_repeat = "0123456789AB"
    rows = [
        (1, f"a{short_repeat}Xb"),
        (2, f"cc{short_repeat}Xd"),
        (3, f"eee{short_repeat}f"),
        (4, "nothing in common here"),
    ]
    groups = find_repeat_groups(frame(rows, DOCS_SCHEMA), 12).collect()
    occurrences = defaultdict(set)
    for row in groups:
        first_suffix = dict(rows)[row.first_doc_id][row.first_start :]
        current_suffix = dict(rows)[row.doc_id][row.start :]
        assert first_suffix[: row.length] == current_suffix[: row.length]
        occurrences[current_suffix[: row.length]].add((row.doc_id, row.start))
    assert occurrences.pop(short_repeat) == {(1, 1), (2, 2), (3, 3)}
    assert [
        (repeat[-1], {doc_id for doc_id, _ in locations})
        for repeat, locations in occurrences.items()
    ] == [("X", {1, 2})]


def test_repeat_spanning_multiple_fragments_forms_one_group(frame):
    passage = generate_text(1, 400)
    rows = [
        (1, f"A{passage}B"),
        (2, f"CC{passage}D"),
        (2, f"CC{passage}D"),
        (3, passage),
    ]
    assert_rows(
        find_repeat_groups(frame(rows, DOCS_SCHEMA)),
        [(1, 1, len(passage), *location) for location in ((1, 1), (2, 2), (3, 0))],
    )


def test_sample_corpus_matches_brute_force(spark, small_tables):
    rows = read_table(spark, small_tables).select("doc_id", "text").collect()
    expected = [
        (*fields, hashlib.sha256(kept_bytes).hexdigest())
        for *fields, kept_bytes in deduplicate_brute_force(rows, 100)
    ]
    assert_rows(suffix_array_dedup(spark, small_tables), expected)
