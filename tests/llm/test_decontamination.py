from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from monthwise.llm.bm25 import InvertedIndex, build_weighted_postings
from monthwise.llm.decontamination import find_benchmark_leaks, split_final_sentence
from monthwise.llm.queries import benchmark_decontamination, read_table
from tests.comparing import assert_rows
from tests.llm.texts import DOCS_SCHEMA, edited, generate_text

ITEMS_SCHEMA = "item_id long, question string, answer string"


def compute_relative_scores(items: list[list[int]], query: set[int]) -> list[float]:
    doc_freq = Counter(term for item in items for term in set(item))
    mean_length = np.mean([*map(len, items)])
    scores = []
    for item in items:
        weights = {
            term: math.log(
                1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(item) / mean_length))
            )
            for term, term_freq in Counter(item).items()
        }
        scores.append(
            sum(weights.get(term, 0) for term in query) / sum(weights.values())
        )
    return scores


@pytest.mark.parametrize(
    ("threshold", "block_postings"), [(0.2, 1), (0.45, 4), (0.8, 16)]
)
def test_block_max_wand_matches_exhaustive_scoring(frame, threshold, block_postings):
    rng = np.random.default_rng(4)
    items = [(rng.zipf(1.3, rng.integers(2, 30)) % 150).tolist() for _ in range(300)]
    postings = build_weighted_postings(
        frame(enumerate(items), "item long, terms array<long>")
    ).toArrow()
    item_ids, terms, weights = (column.to_numpy() for column in postings.columns)
    index = InvertedIndex(item_ids, terms.view(np.uint64), weights, 64, block_postings)
    for _ in range(20):
        query = (rng.zipf(1.2, 40) % 200).astype(np.uint64)
        _, query_terms = index.look_up(query)
        actual = {
            item: score
            for _, item, score in index.search(
                np.zeros_like(query_terms), query_terms, threshold
            )
        }
        scores = compute_relative_scores(items, set(query.tolist()))
        assert actual and actual == pytest.approx(
            {n: score for n, score in enumerate(scores) if score >= threshold}
        )


def test_flags_long_excerpt_regardless_of_item_length(frame):
    question = generate_text(1, 600).split()
    answer = generate_text(2, 200).split()
    excerpts = [
        question[100:150],
        answer[20:120],
        question[100:149],
        question[:30] + question[300:330],
    ]
    docs = frame(
        enumerate(
            " ".join([generate_text(3, 70), "0", *excerpt, "0", generate_text(4, 70)])
            for excerpt in excerpts
        ),
        DOCS_SCHEMA,
    )
    items = frame([(1, " ".join(question), " ".join(answer))], ITEMS_SCHEMA)
    rows = find_benchmark_leaks(docs, items).orderBy("doc_id").collect()
    overlaps = [
        [(leak.question_overlap, leak.answer_overlap) for leak in row.leaks]
        for row in rows
    ]
    assert overlaps == [[(50 / 600, 0)], [(0, 0.5)], [], []]


@pytest.mark.parametrize("index_bytes", [8 << 20, 2000])
def test_detects_leaks_at_any_document_offset(frame, index_bytes):
    question = generate_text(1, 40)
    answer = generate_text(2, 8)
    long_question = generate_text(3, 600)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, long_question, None),
        (3, None, None),
        (4, "who won", "nobody"),
    ]
    cases = [
        (
            f"{generate_text(10 + n, n * 9)} {question}? {answer} {generate_text(50 + n, 99)}",
            [1],
        )
        for n in range(16)
    ]
    cases += [
        (f"{generate_text(70, 50_000)} {edited(question, 20).upper()}", [1]),
        (f"{long_question} Who won? Nobody.", [2, 4]),
        (answer, []),
        (" ".join(sorted(f"{question} {answer}".split())), []),
        (" ".join(question.split()[:12]), []),
    ]
    docs = frame(enumerate(text for text, _ in cases), DOCS_SCHEMA)
    rows = (
        find_benchmark_leaks(docs, frame(items, ITEMS_SCHEMA), index_bytes=index_bytes)
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        item_ids for _, item_ids in cases
    ]
    assert [rows[n].leaks[0][2:] for n in (0, 16)] == [(1, 1), (39 / 40, 0)]


def test_flags_short_question_without_its_long_answer(frame):
    question = generate_text(1, 20).split()
    answer = generate_text(2, 90)
    excerpts = [
        question,
        question[5:15],
        question[:5] + ["0"] + question[15:],
        question[:9],
    ]
    docs = frame(
        enumerate(
            " ".join([generate_text(3, 58), *excerpt, generate_text(4, 70)])
            for excerpt in excerpts
        ),
        DOCS_SCHEMA,
    )
    rows = (
        find_benchmark_leaks(
            docs, frame([(1, " ".join(question), answer)], ITEMS_SCHEMA)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak[2:] for leak in row.leaks] for row in rows] == [
        [(1, 0)],
        [(0.5, 0)],
        [(0.5, 0)],
        [],
    ]
    assert rows[0].leaks[0].score == pytest.approx(19 / 64)


def test_detects_leaks_with_low_term_weights(frame):
    boilerplate = generate_text(0, 12)
    items = [
        (n, f"{boilerplate} {generate_text(n, 12)}", generate_text(50 + n, 4))
        for n in range(1, 31)
    ]
    items.append((31, "no " * 12 + generate_text(31, 12), generate_text(32, 30)))
    docs = frame(
        enumerate(
            f"{generate_text(98, 70)} {excerpt} {generate_text(99, 70)}"
            for excerpt in (boilerplate, "no " * 12)
        ),
        DOCS_SCHEMA,
    )
    rows = (
        find_benchmark_leaks(docs, frame(items, ITEMS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        [*range(1, 31)],
        [31],
    ]


def test_scores_are_independent_of_benchmark_sharding(frame):
    boilerplate = generate_text(0, 12)
    items = [
        (
            n,
            (
                f"{boilerplate} {generate_text(n, 10 + 3 * n)}"
                if n % 2
                else generate_text(n, 30)
            ),
            generate_text(50 + n, 5),
        )
        for n in range(1, 13)
    ]
    texts = [
        None,
        generate_text(99, 80),
        *[
            f"{generate_text(70 + n, 30)} {edited(question, 15)}"
            for n, question, _ in items
        ],
    ]
    docs = frame(
        [(n, text, "stale") for n, text in enumerate([*texts, texts[-1]])],
        f"{DOCS_SCHEMA}, leaks string",
    )
    unsharded_rows = (
        find_benchmark_leaks(docs, frame(items, ITEMS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    sharded_rows = (
        find_benchmark_leaks(docs, frame(items, ITEMS_SCHEMA), index_bytes=1000)
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.leaks) for row in unsharded_rows] == [0, 0, *[1] * 13]
    for expected, actual in zip(unsharded_rows, sharded_rows, strict=True):
        assert expected[:2] == actual[:2] and [*map(tuple, expected.leaks)] == [
            pytest.approx(tuple(leak)) for leak in actual.leaks
        ]


@pytest.mark.parametrize("arrow_reaches", [True, False])
def test_indexes_are_built_on_executors(frame, monkeypatch, arrow_reaches):
    items = [(n, generate_text(n, 900), generate_text(50 + n, 5)) for n in range(6)]
    docs = frame([item[:2] for item in items], DOCS_SCHEMA)
    original_init = InvertedIndex.__init__

    def executor_only_init(*args):
        if TaskContext.get() is None:
            pytest.fail("an index was built outside a task")
        original_init(*args)

    monkeypatch.setattr(InvertedIndex, "__init__", executor_only_init)
    if arrow_reaches:
        monkeypatch.setattr(
            type(docs), "toArrow", lambda _: pytest.fail("the benchmark was collected")
        )
    else:
        monkeypatch.setattr(
            "monthwise.llm.decontamination._arrow_reaches", lambda _: False
        )
    rows = (
        find_benchmark_leaks(docs, frame(items, ITEMS_SCHEMA), index_bytes=15_000)
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        [n] for n in range(6)
    ]


def test_empty_benchmark_has_no_leaks(frame):
    assert (
        find_benchmark_leaks(
            frame([(1, generate_text(1, 50))], DOCS_SCHEMA), frame([], ITEMS_SCHEMA)
        )
        .first()
        .leaks
        == []
    )


def test_extracts_final_sentence_as_answer(frame):
    rows = [
        ("A b. C d?\nE f.", "A b. C d?", "E f."),
        ("Only one.", "Only one.", ""),
        (None, "", ""),
    ]
    assert_rows(
        split_final_sentence(frame([row[:1] for row in rows], "text string")), rows
    )


def test_sample_corpus_matches_substring_search(spark, medium_tables):
    items = [
        row.text.lower()
        for row in read_table(spark, medium_tables, "benchmark").collect()
    ]
    texts = {
        row.doc_id: row.text.lower()
        for row in read_table(spark, medium_tables).collect()
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_decontamination(spark, medium_tables)
        .filter("contaminated")
        .collect()
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        any(item[:30] in texts[doc_id] or item[-30:] in texts[doc_id] for item in items)
        for doc_id in flagged_ids - exact_match_ids
    )
