from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from monthwise.llm.queries import read_table, simhash_near_dedup
from monthwise.llm.simhash import (
    build_byte_bands,
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_components,
)
from tests.comparing import assert_rows
from tests.llm.texts import find_connected_components, generate_text


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "one TWO",
        "É\xa0é\x1c x\x0by\x85z w",
        "a b c d",
        generate_text(1, 200),
    ],
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) % 2**64 == compute_reference_simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"x " * 200_000) == fingerprint(b"x x x")


@pytest.mark.parametrize("max_distance", range(8))
@pytest.mark.parametrize("route_bytes", range(5))
def test_at_least_one_band_excludes_all_differing_bytes(max_distance, route_bytes):
    bands = build_byte_bands(max_distance, route_bytes)
    assert all(
        any(map(set(differing_bytes).isdisjoint, bands))
        for differing_bytes in combinations(range(8), max_distance)
    )


def test_wider_bands_keep_fingerprint_replication_low():
    assert [len(build_byte_bands(3, band_bytes)) for band_bytes in (3, 4)] == [8, 14]


@pytest.mark.parametrize(
    ("max_distance", "route_bytes", "block_rows"), [(3, 3, 512), (3, 4, 6), (5, 0, 100)]
)
def test_fingerprint_components_match_brute_force(
    frame, max_distance, route_bytes, block_rows
):
    rng, values = random.Random(3), set()
    for centre in (rng.getrandbits(64) for _ in range(12)):
        values |= {
            (centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 7))) - 2**63
            for n in range(40)
        }
    fingerprints = frame([(value,) for value in values], "fingerprint long")
    components = dict(
        find_fingerprint_components(
            fingerprints, max_distance, route_bytes, block_rows
        ).collect()
    )
    edges = [
        pair for pair in combinations(values, 2) if distance(*pair) <= max_distance
    ]
    assert {
        value: components.get(value, value) for value in values
    } == find_connected_components(values, edges)


def test_keeps_exactly_one_row_per_duplicate_group(frame):
    text_a, text_b, text_c, text_d = (generate_text(seed, 80) for seed in range(4))
    expected = [
        (2, text_a, "a"),
        (7, text_b, "a"),
        (7, text_c, "a"),
        (None, text_d, "a"),
        (8, None, None),
    ]
    duplicates = [
        (5, text_a.upper(), "b"),
        (None, text_a, "b"),
        (7, text_b, "a"),
        (None, text_d, "a"),
        (9, " ", "b"),
    ]
    assert_rows(
        drop_near_duplicates(
            frame(duplicates + expected, "doc_id long, text string, row string")
        ),
        expected,
    )


def test_sample_corpus_matches_brute_force(spark, small_tables):
    fingerprints = {
        row.doc_id: compute_reference_simhash(row.text)
        for row in read_table(spark, small_tables).collect()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    components = find_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(simhash_near_dedup(spark, small_tables), expected)
