"""Edge cases for every operator and stage: nulls, duplicates, very long texts, column name conflicts and empty input."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from monthwise.llm.byte_bpe import Tokenizer, encode_texts, read_ranks
from monthwise.llm.decontamination import find_benchmark_leaks
from monthwise.llm.language_id import identify_languages, train_language_filters
from monthwise.llm.line_dedup import remove_repeated_lines
from monthwise.llm.paragraph_dedup import remove_repeated_paragraphs
from monthwise.llm.quality import score_quality, train_quality_model
from monthwise.llm.queries import VOCABULARY
from monthwise.llm.secret_scan import BASE_RULES, find_secrets
from monthwise.llm.simhash import find_near_duplicate_groups
from monthwise.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.texts import generate_text

TEXT, OTHER = (
    "\n".join(generate_text(seed + line, 30) for line in range(4)) for seed in (0, 10)
)
LONG_TEXT = generate_text(20, 150_000)
TEXTS = [
    (1, TEXT),
    (1, TEXT),
    (1, OTHER),
    (None, TEXT),
    (2, None),
    (3, ""),
    (4, LONG_TEXT),
    (5, TEXT),
    (None, None),
]

CONFLICTING_COLUMNS = "version start count digest row _WORK0 _work1 a.b kept_text leaks fingerprint".split()
SCHEMA = ", ".join(
    [
        "doc_id long, text string, lang string, n_chars long",
        *[f"`{name}` string" for name in CONFLICTING_COLUMNS],
    ]
)
ROWS = [
    (doc_id, text, text and "en", text and len(text) or None, *CONFLICTING_COLUMNS)
    for doc_id, text in TEXTS
]

OPERATORS = {
    "quality_score": lambda docs: score_quality(
        docs, train_quality_model(docs, docs.selectExpr("doc_id", "1 AS quality"))
    ),
    "secrets": lambda docs: find_secrets(docs, BASE_RULES),
    "leaks": lambda docs: find_benchmark_leaks(
        docs,
        docs.filter("doc_id < 4").selectExpr(
            "doc_id item_id", "text question", "lang answer"
        ),
    ),
    "token_ids": lambda docs: encode_texts(docs, Tokenizer(read_ranks(VOCABULARY))),
    "lang_pred": lambda docs: identify_languages(docs, train_language_filters(docs)),
}
REMOVAL_OPERATORS = [
    (remove_repeated_lines, "kept_text"),
    (remove_repeated_paragraphs, "kept_text"),
    (remove_repeated_bytes, "kept_bytes"),
]


def collect_and_check_passthrough(frame, operator, output_col: str) -> list:
    """Collect the operator's output, asserting that it preserves all rows and other columns and handles empty input."""
    output_df = operator(frame(ROWS, SCHEMA))
    empty_df = operator(frame([], SCHEMA))
    assert empty_df.dtypes == output_df.dtypes and empty_df.collect() == []
    rows = output_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(TEXTS)
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name != output_col
    )
    return rows


@pytest.mark.parametrize("result", OPERATORS)
def test_output_depends_only_on_text_and_treats_null_as_empty(frame, result):
    result_by_text = {}
    for row in collect_and_check_passthrough(frame, OPERATORS[result], result):
        assert (
            row[result] is not None
            and result_by_text.setdefault(row.text or "", row[result]) == row[result]
        )


@pytest.mark.parametrize(("operator", "result"), REMOVAL_OPERATORS)
def test_removes_only_duplicate_with_higher_doc_id(frame, operator, result):
    for row in collect_and_check_passthrough(frame, operator, result):
        expected = "" if row.doc_id == 5 else row.text
        assert row[result] == (
            (expected or "").encode() if result == "kept_bytes" else expected
        )


def test_assigns_near_duplicate_group_to_every_row(frame):
    groups = (
        find_near_duplicate_groups(frame(ROWS, SCHEMA))
        .select("doc_id", "component_id")
        .collect()
    )
    assert Counter(map(tuple, groups)) == Counter(
        [*[(1, 1)] * 3, (None, 1), (2, 2), (3, 2), (4, 4), (5, 1), (None, 2)]
    )
    assert find_near_duplicate_groups(frame([], SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [1, 1, 1, None, 4, 5]),
        ("line_dedup", [1, 1, 1, None, 2, 3, 4, None]),
        ("simhash_near_dedup", [1, 1, 2, 4]),
        ("benchmark_decontamination", [doc_id for doc_id, _ in TEXTS]),
        ("byte_bpe", [doc_id for doc_id, _ in TEXTS]),
    ],
)
def test_stage_leaves_retained_rows_unchanged(spark, frame, small_tables, name, ids):
    docs = frame(ROWS, SCHEMA)
    stage = dict(corpus_pipeline.STAGES)[name]
    output_df = stage(spark, docs, small_tables)
    empty_df = stage(spark, frame([], SCHEMA), small_tables)
    assert output_df.drop("token_ids", "n_tokens", "round_trip").dtypes == docs.dtypes
    assert empty_df.dtypes == output_df.dtypes and empty_df.collect() == []
    rows = output_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert all(row[: len(docs.columns)] in ROWS for row in rows)
