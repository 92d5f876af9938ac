from __future__ import annotations

import random
from itertools import combinations

import pytest

from monthwise.llm.paragraph_dedup import (
    ParagraphMatchConfig,
    find_paragraph_clusters,
    remove_repeated_paragraphs,
)
from tests.comparing import assert_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    edited,
    find_connected_components,
    generate_text,
)


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def jaccard(left: str, right: str) -> float:
    left_shingles = shingles(left.split())
    right_shingles = shingles(right.split())
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_lsh_banding_meets_target_recall(threshold):
    num_bands, rows_per_band = ParagraphMatchConfig(threshold).banding()
    assert (
        1 - (1 - threshold**rows_per_band) ** num_bands >= 0.995
        and num_bands * rows_per_band <= 64
    )


@pytest.mark.parametrize("block_rows", [256, 3])
def test_clusters_match_brute_force_connected_components(frame, block_rows):
    rng = random.Random(2)
    texts = [
        edited(generate_text(n % 5, 90), *rng.sample(range(90), rng.randint(0, 3)))
        for n in range(100)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(texts[a], texts[b]) >= 0.8
    ]
    expected = [
        pair
        for pair in find_connected_components(range(len(texts)), edges).items()
        if pair[0] != pair[1]
    ]
    assert 30 < len(expected) < 90
    clusters = find_paragraph_clusters(
        frame(enumerate(texts), DOCS_SCHEMA),
        ParagraphMatchConfig(block_rows=block_rows),
    )
    assert_rows(clusters.select("doc_id", "kept_doc_id"), expected)


def test_removes_duplicate_spans_and_preserves_other_text(frame):
    shared_paragraph = generate_text(1, 70)
    short_line = generate_text(2, 12)
    passage = generate_text(3, 51)
    multiline_passage = passage.replace(" ", "\n", 20)
    texts = [
        f"{short_line}\n{shared_paragraph}\n{generate_text(4, 60)} {passage} {generate_text(5, 60)}",
        f"İstanbul 😀\n{edited(shared_paragraph, 35).upper()}\n{short_line}",
        f"{generate_text(6, 30)}\nbetween\n{generate_text(6, 30)}",
        f"{generate_text(7, 80)} {multiline_passage} {generate_text(8, 80)}",
        generate_text(9, 500),
    ]
    rows = (
        remove_repeated_paragraphs(frame(enumerate(texts), DOCS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    kept_texts = [row.kept_text for row in rows]
    assert (
        kept_texts[:3]
        == [texts[0], "İstanbul 😀\n", f"{generate_text(6, 30)}\nbetween\n"]
        and kept_texts[4] == texts[4]
    )
    assert kept_texts[3] == f"{generate_text(7, 80)}  {generate_text(8, 80)}"
    ((start, end),) = rows[3].removed_spans
    assert texts[3][:start] + texts[3][end:] == kept_texts[3]


def wrap_lines(text: str, words_per_line: int) -> str:
    words = text.split()
    return "".join(
        " ".join(words[i : i + words_per_line]) + "\n"
        for i in range(0, len(words), words_per_line)
    )


def test_removes_duplicates_across_short_lines_and_keeps_isolated_boilerplate(frame):
    note = wrap_lines(generate_text(1, 43), 24)
    passage = generate_text(2, 60)
    repeated_block = wrap_lines(generate_text(3, 13), 4)
    boilerplate = generate_text(4, 9)
    first, second, third = (
        wrap_lines(generate_text(seed, 12), 3) for seed in (5, 6, 7)
    )
    originals = [
        note,
        wrap_lines(passage, 4),
        generate_text(8, 20),
        wrap_lines(generate_text(9, 11), 1),
        boilerplate,
        boilerplate,
        "?!\n",
    ]
    originals += [
        f"{boilerplate}\n{generate_text(seed, 30)}\n{boilerplate}" for seed in (10, 11)
    ]
    cases = [(text, text) for text in originals] + [
        (note, ""),
        (wrap_lines(edited(passage, 30), 7).replace("\n", "\n\n", 3), ""),
        (edited(generate_text(8, 20), 19), ""),
        (
            first + repeated_block + second + repeated_block + third,
            first + repeated_block + second + third,
        ),
    ]
    rows = (
        remove_repeated_paragraphs(
            frame(enumerate(text for text, _ in cases), DOCS_SCHEMA)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows] == [expected for _, expected in cases]


def test_removes_only_words_in_long_ngrams_from_earlier_documents(frame):
    rng = random.Random(5)
    source_words = generate_text(0, 600).split()
    texts = []
    for seed in range(1, 61):
        start = rng.randrange(450)
        length = rng.choice([36, 45, 49, 50, 51, 70, 150])
        texts.append(
            " ".join(
                [
                    generate_text(seed, 100),
                    *source_words[start : start + length],
                    generate_text(100 + seed, 100),
                ]
            )
        )

    expected, seen_ngrams = [], set()
    for words in map(str.split, texts):
        ngrams = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        duplicate_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(50)
        }
        expected.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
        seen_ngrams.update(ngrams)
    assert (
        10
        < sum(
            kept_words != text.split()
            for kept_words, text in zip(expected, texts, strict=True)
        )
        < 40
    )
    rows = (
        remove_repeated_paragraphs(frame(enumerate(texts), DOCS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text.split() for row in rows] == expected
