"""Convert batches of texts to NumPy arrays of bytes, code points or word hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from monthwise.llm.arrays import sizes_to_offsets, mix64

# Character classes. Letters come last, so ``kind >= LETTER`` matches any letter.
SPACE, SYMBOL, DIGIT, LETTER, CAPITAL = range(5)

NEWLINE = ord("\n")

# Kana and the common CJK ideographs, which are written without spaces.
_CJK_RANGE = (0x3040, 0x9FFF)
_HASH_BASE = 0xD6E8FEB86659FD93


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their offsets."""
    chunks = values.cast(pa.large_binary()).to_pylist()
    return np.frombuffer(b"".join(chunks), np.uint8), sizes_to_offsets(
        [len(chunk) for chunk in chunks]
    )


class Characters(NamedTuple):
    """Code points, character classes and offsets for a batch of texts. A newline is appended to each text."""

    codes: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray


def characters(texts: pa.Array) -> Characters:
    """Decode ``texts`` to code points and classify each one. ``texts`` must not contain nulls."""
    strings = texts.to_pylist()
    codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
    alphabet = np.arange(codes.max(initial=0) + 1, dtype="<u4").view("<U1")
    is_letter = np.strings.isalpha(alphabet)
    is_upper = np.strings.isupper(alphabet)
    conditions = [
        is_letter & is_upper,
        is_letter,
        np.strings.isdigit(alphabet),
        np.strings.isspace(alphabet),
    ]
    char_classes = np.select(
        conditions, [CAPITAL, LETTER, DIGIT, SPACE], SYMBOL
    ).astype(np.uint8)
    return Characters(
        codes,
        char_classes.take(codes),
        sizes_to_offsets([len(string) + 1 for string in strings]),
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span from prefix sums, rescaled to be independent of position."""
    powers = np.cumprod(np.full(len(codes) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:-1], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_HASH_BASE, -len(codes), 1 << 64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(codes) - starts]
        * inverse_power
    )


class Words(NamedTuple):
    """Words in a batch of texts: their hashes, their spans in ``characters``, and each text's word offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    characters: Characters


def words(texts: pa.Array) -> Words:
    """Split ``texts`` into lowercase alphanumeric words. Each kana or common CJK ideograph is a separate word."""
    chars = characters(pc.utf8_lower(texts))
    is_alnum = chars.kinds >= DIGIT
    is_cjk = is_alnum & (chars.codes >= _CJK_RANGE[0]) & (chars.codes <= _CJK_RANGE[1])
    starts, ends = find_true_runs(is_alnum & ~is_cjk)
    if len(cjk_starts := np.flatnonzero(is_cjk)):
        starts = np.sort(np.concatenate((starts, cjk_starts)))
        ends = np.sort(np.concatenate((ends, cjk_starts + 1)))
    return Words(
        span_hashes(chars.codes, starts, ends),
        starts,
        ends,
        np.searchsorted(starts, chars.bounds),
        chars,
    )
