from __future__ import annotations

import hashlib
import struct
import weakref

import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from monthwise.llm.byte_bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_tokens,
    encode_texts,
    read_ranks,
    reencode_texts,
)
from monthwise.llm.queries import VOCABULARY, byte_bpe_round_trip, read_table
from tests.comparing import assert_rows

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
TEXT_STRATEGY = st.text("aehnst é'.-01\n日😀", max_size=80) | st.text(
    st.characters(exclude_categories=["Cs"]), max_size=30
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer(read_ranks(VOCABULARY))


@pytest.fixture(scope="module")
def library(tokenizer) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=500)
@given(text=TEXT_STRATEGY)
@example(text="a" * 20_001 + " " * 999 + "<|endoftext|>\x1c\x85 ..........")
def test_token_ids_match_tiktoken(tokenizer, library, text):
    assert tokenizer.encode(text).tolist() == library.encode_ordinary(text)


@settings(deadline=None)
@given(word=st.text("aehnst", min_size=1, max_size=40), cut=st.integers(0, 40))
def test_last_tokens_covers_every_prefix_and_extends_incrementally(
    tokenizer, library, word, cut
):
    data = word.encode()
    last_tokens = tokenizer.last_tokens(data)
    assert last_tokens == [
        library.encode_ordinary(word[: end + 1])[-1] for end in range(len(word))
    ]
    assert tokenizer.last_tokens(data, tokenizer.last_tokens(data[:cut])) == last_tokens


@settings(deadline=None, max_examples=300)
@given(before=TEXT_STRATEGY, old=TEXT_STRATEGY, new=TEXT_STRATEGY, after=TEXT_STRATEGY)
def test_reencoding_edited_text_matches_full_encoding(
    tokenizer, library, before, old, new, after
):
    ids = tokenizer.reencode(
        tokenizer.encode(before + old + after), before + new + after
    )
    assert ids.tolist() == library.encode_ordinary(before + new + after)


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken(pattern):
    text = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    reference = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=BYTE_VOCAB, special_tokens={}
    )
    expected = set(bytes(reference.encode_ordinary(text)).decode())
    split = Tokenizer(BYTE_VOCAB, pattern).split
    assert not expected.symmetric_difference(split(text))
    assert not expected.symmetric_difference(filter(split, text))


def test_recently_assigned_unicode_letter_is_split_as_symbol(tokenizer, library):
    text = "it\U000323b0's 1\U00011de0."
    assert tokenizer.split(text) == ["it", "\U000323b0'", "s", " 1", "\U00011de0."]
    assert tokenizer.encode(text).tolist() == library.encode_ordinary(text)


def test_token_unreachable_by_merges_matches_only_whole_piece():
    assert Tokenizer(BYTE_VOCAB | {b"xyz": 256}).encode("xyz.xyzx").tolist() == [
        256,
        *b".xyzx",
    ]


def test_used_tokenizer_is_freed_immediately_on_delete():
    instance = Tokenizer(BYTE_VOCAB)
    instance.encode("some words")
    weak_ref = weakref.ref(instance)
    del instance
    assert weak_ref() is None


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_VOCAB | {b"abc": 256, b"ab": 257}])
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        Tokenizer(ranks)


def test_edited_rows_are_reencoded(frame, tokenizer, library):
    rows = [("the cat", "the cattle"), (None, "new"), ("gone", None)]
    encoded = encode_texts(frame(rows, "text string, edited string"), tokenizer)
    actual = reencode_texts(encoded, tokenizer, "edited").select("edited", "token_ids")
    assert_rows(
        actual, [(text, library.encode_ordinary(text or "")) for _, text in rows]
    )


def test_invalid_token_ids_decode_to_null(frame, tokenizer):
    rows = [(0, [], b""), (1, tokenizer.encode("é!").tolist(), "é!".encode())]
    rows += [(2, None, None), (3, [1, None], None), (4, [-5], None), (5, [10**6], None)]
    assert_rows(
        decode_tokens(
            frame([row[:2] for row in rows], "n int, token_ids array<int>"), tokenizer
        ),
        rows,
    )


def test_sample_corpus_matches_tiktoken_and_round_trips(spark, small_tables, library):
    expected = []
    for row in read_table(spark, small_tables).collect():
        ids = library.encode_ordinary(row.text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        ]
        expected.append((row.doc_id, len(ids), *digests))
    assert_rows(byte_bpe_round_trip(spark, small_tables), expected)
