"""SimHash near-duplicate detection using a byte-position inverted index and a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. A global
index over single bytes would pair every fingerprint with 1 in 32 of all others, so the index is
partitioned first. A *band* (the ``route`` column) is a set of byte positions, and bands are chosen
so that any ``8 - d`` matching bytes contain one. Fingerprints that match on a band share a bucket
(the ``cell`` column). Within each bucket, posting lists for the remaining positions count each pair's
matching bytes, and the Hamming distance is computed only for pairs with at least ``8 - d`` matches.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import batched, combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.arrays import union_sets, sequence_ids, concat_ranges, run_offsets
from monthwise.llm.corpus import Columns, annotate, column, sanitize_text
from monthwise.llm.grouping import (
    find_bucket_components,
    find_bucket_collisions,
    map_groups,
    stored,
)

_BYTES = 8
_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts = np.zeros(8 * _BYTES, np.int64)
    n_shingles = 0
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(batch), np.uint8))
            .reshape(len(batch), -1)
            .sum(0, np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    band_bytes: int | None = None,
    block_rows: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and the near-duplicate group for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, with no false
    negatives. ``component`` is the minimum fingerprint and ``component_id`` the minimum id in the connected
    component; the latter is null if all its ids are null. Null and blank texts have fingerprint 0 and
    are linked like any other text. Duplicate rows belong to the same group.

    ``band_bytes`` and ``block_rows`` only affect performance. A bucket holds one in ``256 ** band_bytes``
    of the distinct fingerprints. Bands default to three bytes, or four if buckets would be too large.
    """

    def fingerprint_batch(texts: pa.Array) -> Columns:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    projected = docs.select(
        column(id_col).alias("doc_id"), column(text_col).alias("text")
    )
    hashed = annotate(
        projected,
        fingerprint_batch,
        "fingerprint long",
        sanitize_text("text").cast("binary"),
    )
    doc_hashes = stored(
        hashed.select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint")
    )
    distinct = stored(
        doc_hashes.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest_id"))
    )

    roots = find_fingerprint_components(
        distinct.select("fingerprint"), max_distance, band_bytes, block_rows
    )
    labelled = distinct.join(roots, "fingerprint", "left").withColumn(
        "component", F.coalesce("leader", "fingerprint")
    )
    component_ids = stored(
        labelled.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    )
    groups = labelled.join(component_ids, "component").select(
        "fingerprint", "component", "component_id"
    )
    return doc_hashes.join(groups, "fingerprint").select(
        "doc_id", "text_hash", *groups.columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, per group from :func:`find_near_duplicate_groups`.

    Null ids sort last. Ties on id are broken by content hash.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    order = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    keep_keys = groups.groupBy("component").agg(
        F.min_by(F.concat_ws(" ", "doc_id", "text_hash"), order).alias("name")
    )
    # Partial aggregation deduplicates rows before the shuffle, and the join reuses the partitioning.
    row = F.struct(*map(column, docs.columns))
    key = F.concat_ws(" ", column(id_col), F.xxhash64(column(text_col)))
    deduplicated = docs.groupBy(key.alias("name")).agg(
        F.min_by(row, F.xxhash64(row.cast("string"))).alias("row")
    )
    return deduplicated.join(
        keep_keys.hint("shuffle_hash"), "name", "left_semi"
    ).select("row.*")


def build_byte_bands(max_distance: int, band_bytes: int) -> list[tuple[int, ...]]:
    """Build bands of byte positions so that at least one band matches when any ``max_distance`` bytes differ."""
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"the bit distance must be from 0 to {_BYTES - 1}, not {max_distance}"
        )
    min_matching_bytes = _BYTES - max_distance
    width = min(band_bytes, min_matching_bytes - 1)
    # Split the positions round-robin into as many groups as possible while guaranteeing one has ``width`` matches.
    n_groups = (min_matching_bytes - 1) // (width - 1) if width > 1 else 1
    bands = [
        band
        for group in range(n_groups)
        for band in combinations(range(group, _BYTES, n_groups), width)
    ]
    if width == 4 and n_groups == 1:
        # Any five positions include four whose XOR is zero, so only 14 of the 70 bands are needed.
        return [band for band in bands if reduce(xor, band) == 0]
    return bands


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = 3,
    band_bytes: int | None = None,
    block_rows: int = 512,
) -> DataFrame:
    """Map each distinct non-root ``fingerprint`` to its connected component's root (minimum) as ``leader``."""
    if band_bytes is None:
        band_bytes = 3 if fingerprints.count() / 256**3 < block_rows / 2 else 4
    masks = [
        int.from_bytes(
            bytes(255 * (position in band) for position in range(_BYTES)), signed=True
        )
        for band in build_byte_bands(max_distance, band_bytes)
    ]
    banded = fingerprints.withColumn(
        "route", F.explode(F.array(*[F.lit(mask).cast("long") for mask in masks]))
    )
    bucketed = banded.withColumn(
        "cell", F.col("fingerprint").bitwiseAND(F.col("route"))
    )
    buckets = find_bucket_collisions(
        bucketed.withColumnRenamed("fingerprint", "node"), ["route", "cell"]
    )

    def link(tiles: DataFrame) -> DataFrame:
        rows = tiles.select("tile", "route", "node")
        return map_groups(
            rows, "tile", partial(_link_tiles, max_distance), "node long, leader long"
        )

    return find_bucket_components(
        buckets, ["route", "cell"], block_rows, link
    ).withColumnRenamed("node", "fingerprint")


def _link_tiles(max_distance: int, rows: pa.RecordBatch) -> Columns:
    fingerprints = rows["node"].to_numpy()
    fingerprint_bytes = fingerprints.view(np.uint8).reshape(-1, _BYTES)
    in_band = rows["route"].to_numpy().view(np.uint8).reshape(-1, _BYTES) > 0
    tile_ids = sequence_ids(run_offsets(rows["tile"].to_numpy()))

    pairs_by_position = [
        _posting_pairs(
            np.flatnonzero(~in_band[:, position]),
            tile_ids * 256 + fingerprint_bytes[:, position],
        )
        for position in range(_BYTES)
    ]
    pairs, match_counts = np.unique(
        np.concatenate(pairs_by_position), return_counts=True
    )
    left, right = np.divmod(
        pairs[match_counts + in_band[0].sum() >= _BYTES - max_distance],
        len(fingerprints),
    )
    is_match = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )

    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, node_indices[left[is_match]], node_indices[right[is_match]])
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _posting_pairs(row_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the pairs of ``row_indices`` that share a posting list, encoded as ``left * len(terms) + right``."""
    postings = row_indices[np.argsort(terms[row_indices], kind="stable")]
    offsets = run_offsets(terms[postings])
    next_positions = np.arange(1, len(postings) + 1)
    pair_counts = offsets[1:][sequence_ids(offsets)] - next_positions
    return (
        np.repeat(postings * len(terms), pair_counts)
        + postings[concat_ranges(next_positions, pair_counts)]
    )
