from __future__ import annotations

from monthwise.llm.line_dedup import remove_repeated_lines
from monthwise.llm.queries import LINE_DEDUP_SQL, line_dedup
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.texts import DOCS_SCHEMA


def test_removes_later_duplicate_windows_and_merges_overlaps(frame):
    cases = {
        1: ("a\nb\nc\nd", "a\nb\nc\nd", []),
        2: ("x\na\nb\nc\nd\ny", "x\ny", [1, 2, 3, 4]),
        3: ("a\nb\nz\nc\nd", "a\nb\nz\nc\nd", []),
        4: ("b\nc\nd", "", [0, 1, 2]),
        # This window matches the original text of document 2, even though deduplication removes part of it there.
        5: ("c\nd\ny\nend", "end", [0, 1, 2]),
        6: ("p\nq\nr\nmiddle\np\nq\nr", "p\nq\nr\nmiddle", [4, 5, 6]),
        7: ("k\nk\nk\nk", "k", [1, 2, 3]),
        8: ("\n\n\n\n\n", "\n\n\n\n\n", []),
        9: ("a\nb", "a\nb", []),
        10: (None, None, []),
    }
    docs = frame(
        [(doc_id, case[0]) for doc_id, case in reversed(cases.items())], DOCS_SCHEMA
    )
    actual = remove_repeated_lines(docs).select(
        "doc_id", "text", "kept_text", "removed_lines"
    )
    assert_rows(actual, [(doc_id, *case) for doc_id, case in cases.items()])


def test_deduplicates_very_long_documents_without_truncation(frame):
    text = "\n".join(map(str, range(100_000)))
    deduplicated = remove_repeated_lines(
        frame([(1, text), (2, f"{text}\nlast")], DOCS_SCHEMA)
    )
    assert_rows(deduplicated.select("doc_id", "kept_text"), [(1, text), (2, "last")])


def test_sample_corpus_matches_reference_sql(spark, medium_tables):
    assert_matches_sql(line_dedup(spark, medium_tables), medium_tables, LINE_DEDUP_SQL)
