"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair in it is. Each prefix
of a byte string therefore has one valid last token: the token ending there that does not merge with
the encoding of the preceding bytes. The table of last tokens is filled from left to right and then
backtracked. An entry never depends on later bytes, so incremental encoding after an append is exact.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Hashable, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from monthwise.llm.arrays import sizes_to_offsets
from monthwise.llm.corpus import Columns, annotate, column, sanitize_text

# Pre-tokenization pattern of the public 50k byte-level vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits assigned after Unicode 16.0. ``regex`` recognises them, but tiktoken splits them as symbols.
_RECENT_CHARACTER = re.compile(
    "[՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢꟱꭬꭭"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
# Prefilter on a superset, which is much faster to search because ``re`` tries each range beyond U+FFFF in turn.
_MAYBE_RECENT = re.compile(
    "[\u0558-\u058c\u088f\u0c5c\u0cdc\u208f-\u209f\ua7ce-\uab6d\U00010000-\U0010ffff]"
)
_UNASSIGNED = "￿"

_NO_TOKEN = -1
_STEM_BYTES = 6
_MAX_CACHE_ENTRIES = 300_000
_TOKEN_IDS_SCHEMA = "token_ids array<int>"


def read_ranks(filename: str, folder: str | None = None) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    lines = (
        Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class _BoundedCache(dict):
    """A memoization cache for a method that evicts all entries when it is full."""

    def __init__(self, method: Callable[[Any], Any]) -> None:
        super().__init__()
        # Avoid a reference cycle, which would make a reused worker retain the lookup tables of finished tasks.
        self.method = WeakMethod(method)

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.method()(key)
        return value


class Tokenizer:
    """A byte-level BPE tokenizer with regex pre-tokenization. A token's id is its merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        # Indexed by token id: its bytes, the right part of its merge pair, and a map from left neighbour to merged id.
        ids = range(max(ranks.values()) + 1)
        self.tokens: list[bytes | None] = [None for _ in ids]
        self.right_parts = [_NO_TOKEN for _ in ids]
        self.merges: list[dict[int, int]] = [{} for _ in ids]
        for token, rank in ranks.items():
            self.tokens[rank] = token
            if parts := _find_last_merge(token, ranks):
                self.right_parts[rank] = parts[1]
                self.merges[parts[1]][parts[0]] = rank

    def __getstate__(self) -> dict[str, Any]:
        """Exclude the caches from the pickled state."""
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def last_tokens(self, data: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Return the last token of the encoding of every non-empty prefix of ``data``.

        ``prefix_table`` holds precomputed entries for a prefix of ``data``, such as those before an append or edit.

        The first candidate is the new byte. As merges are applied, its left neighbour is each successive
        right part of the preceding entry. The candidate is valid unless it merges with one of these before
        another merge consumes that neighbour, in which case the earliest such merge is the next candidate.
        """
        tokens = self.tokens
        right_parts = self.right_parts
        merges = self.merges
        table = [_NO_TOKEN, *prefix_table]
        for byte in data[len(prefix_table) :]:
            token, candidate = _NO_TOKEN, self.byte_ids[byte]
            while candidate != token:
                token, left_merges = candidate, merges[candidate]
                neighbour = table[-len(tokens[token])]
                rank_limit = len(tokens)
                while neighbour != _NO_TOKEN:
                    if neighbour in left_merges and left_merges[neighbour] < rank_limit:
                        candidate = left_merges[neighbour]
                    neighbour, rank_limit = right_parts[neighbour], neighbour
            table.append(token)
        return table[1:]

    def split(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` into pieces, using the Unicode 16.0 definitions of letters and digits."""
        if text.isascii() or not (
            _MAYBE_RECENT.search(text) and _RECENT_CHARACTER.search(text)
        ):
            return self.pattern.findall(text, concurrent=False)
        matches = self.pattern.finditer(_RECENT_CHARACTER.sub(_UNASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids. No string is treated as a special token."""
        return self._encode_pieces(self.split(text))

    def reencode(self, ids: np.ndarray, new_text: str) -> np.ndarray:
        """Encode ``new_text`` from a previous version's ``ids``, re-encoding only the pieces around the change."""
        tokens = [self.tokens[token_id] for token_id in ids.tolist()]
        old = self.split(b"".join(tokens).decode())
        new = self.split(new_text)
        prefix_len = _common_prefix_length(old, new)
        suffix_len = _common_prefix_length(
            old[prefix_len:][::-1], new[prefix_len:][::-1]
        )
        edit_offsets = [
            len("".join(old[:num_pieces]).encode())
            for num_pieces in (prefix_len, len(old) - suffix_len)
        ]
        start, end = np.searchsorted(
            sizes_to_offsets([len(token) for token in tokens]), edit_offsets
        )
        return np.concatenate(
            (
                ids[:start],
                self._encode_pieces(new[prefix_len : len(new) - suffix_len]),
                ids[end:],
            )
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Return null for a list that is null or contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._token_array) - 1
        tokens = self._token_array.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = pa.array(
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_pieces(self, pieces: list[str]) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._piece_ids.__getitem__, pieces)), np.int32
        )

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece in the vocabulary is encoded as a single token, even if no sequence of merges produces it.
        if data in self.ranks:
            return array("i", [self.ranks[data]]).tobytes()
        table = self.last_tokens(data, self._stem_tables[data[:_STEM_BYTES]])
        tokens = self.tokens
        ids, end = array("i"), len(data)
        while end:
            ids.append(token := table[end - 1])
            end -= len(tokens[token])
        return ids[::-1].tobytes()

    def _stem_table(self, prefix: bytes) -> tuple[int, ...]:
        return tuple(self.last_tokens(prefix))

    @cached_property
    def _token_array(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing null for unknown ids."""
        return pa.array([*self.tokens, None], pa.binary())

    @cached_property
    def _stem_tables(self) -> _BoundedCache:
        """Cache of last-token tables, reused by pieces that share a prefix."""
        return _BoundedCache(self._stem_table)

    @cached_property
    def _piece_ids(self) -> _BoundedCache:
        return _BoundedCache(self._encode_piece)


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Add ``token_ids``, which is empty for null or empty text. Rows are encoded independently, without a shuffle."""

    def encode(texts: pa.Array) -> Columns:
        return [
            _to_list_array([tokenizer.encode(value) for value in texts.to_pylist()])
        ]

    return annotate(docs, encode, _TOKEN_IDS_SCHEMA, sanitize_text(text))


def round_trip_texts(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens`, using one Python worker per task instead of two.

    Also adds ``packed_ids``: the ids as little-endian 32-bit integers, the format training data loaders read.
    """

    def round_trip(texts: pa.Array) -> Columns:
        rows = [tokenizer.encode(value) for value in texts.to_pylist()]
        token_ids = _to_list_array(rows)
        return (
            token_ids,
            [row.astype("<u4").tobytes() for row in rows],
            tokenizer.decode(token_ids),
        )

    return annotate(
        docs,
        round_trip,
        f"{_TOKEN_IDS_SCHEMA}, packed_ids binary, decoded binary",
        sanitize_text(text),
    )


def reencode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text", ids: str = "token_ids"
) -> DataFrame:
    """Like :func:`encode_texts`, for texts edited or appended to since ``ids`` were computed. Null ids are empty."""

    def reencode(texts: pa.Array, previous_ids: pa.Array) -> Columns:
        id_arrays = [np.array(row or [], np.int32) for row in previous_ids.to_pylist()]
        return [
            _to_list_array(list(map(tokenizer.reencode, id_arrays, texts.to_pylist())))
        ]

    return annotate(docs, reencode, _TOKEN_IDS_SCHEMA, sanitize_text(text), column(ids))


def decode_tokens(
    docs: DataFrame, tokenizer: Tokenizer, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the ids decoded to bytes. It is null if the array is null or contains a null or unknown id."""
    return annotate(
        docs,
        lambda token_ids: [tokenizer.decode(token_ids)],
        "decoded binary",
        column(ids),
    )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """Return the pair of ids whose merge produces ``token``, or ``None`` if no merge does."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        candidates = [
            (ranks[pair], i)
            for i, pair in enumerate(map(b"".join, pairwise(parts)))
            if pair in ranks
        ]
        if not candidates:
            return None
        _, i = min(candidates)
        parts[i] += parts.pop(i + 1)
    if any(len(part) > 1 and ranks[part] > ranks[token] for part in parts):
        raise ValueError(f"the token {token!r} ranks before one of its parts")
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


def _to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(row) for row in rows]).astype(np.int32),
        np.concatenate(rows),
    )


def _common_prefix_length(left: list[str], right: list[str]) -> int:
    mismatches = (
        i for i, pair in enumerate(zip(left, right, strict=False)) if pair[0] != pair[1]
    )
    return next(mismatches, min(len(left), len(right)))
