"""Exact substring deduplication using a sharded suffix array.

Suffixes are sharded by the anchor of their first ``min_bytes`` bytes, so any two with a common prefix
that long land in the same shard. Consecutive suffixes with the same anchor are shuffled together as a
*fragment* shorter than twice ``min_bytes``. Three optimizations keep shards small without missing repeats:

* A fragment whose anchor is unique in the corpus cannot contain a repeat, so its bytes are never shuffled.
* Identical fragments are deduplicated before building the suffix array; the results apply to every copy.
* Fragments with a hot anchor are split again using longer anchors, up to the full window length.

Each shard's interval tree is then scanned for maximal repeats and all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.arrays import (
    anchored_runs,
    sizes_to_offsets,
    sequence_ids,
    concat_ranges,
    run_offsets,
)
from monthwise.llm.characters import flatten_bytes
from monthwise.llm.corpus import (
    DOCUMENT_KEYS,
    SPANS_TYPE,
    Columns,
    annotate,
    cut_spans,
    extract,
    temp_column_name,
    select_documents,
    sanitize_text,
    with_findings,
)
from monthwise.llm.grouping import map_groups, find_duplicate_keys, stored
from monthwise.llm.suffix_array import NO_BYTE, find_maximal_repeats, sort_suffixes

_FRAGMENT_SCHEMA = "start int, size int, anchor long, digest binary, text binary"
_LOCATION_TYPE = "struct<doc_id long, version int, start int>"
_MEMBER_SCHEMA = f"digest binary, offset int, length int, is_whole boolean, place {_LOCATION_TYPE}, first {_LOCATION_TYPE}"
_FRAGMENT_BATCH_SIZE = 20_000


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    key: str = "doc_id",
    text: str = "text",
    shard_fragments: int = 1_000,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then by offset. Matches may overlap, never cross documents,
    and are computed on the original input. Adds ``n_bytes``, ``removed_spans`` (the merged spans, as byte
    offsets) and ``kept_bytes``, which is binary because a span boundary can split a multi-byte character.

    Null text is treated as empty, and rows with a null id are left unchanged. Duplicate rows get the same
    result and do not count as repeats of each other. ``shard_fragments`` only affects performance.
    """
    fragments = _shard_fragments(
        select_documents(docs, key, text), min_bytes, shard_fragments
    )
    members = _find_group_members(fragments, min_bytes, outermost=True)
    # Later copies of a fragment are removed entirely, so partial matches only matter in its first copy.
    full_matches = _expand_occurrences(fragments, members.filter("is_whole"))
    occurrences = full_matches.unionByName(
        members.filter("NOT is_whole").select(*full_matches.columns)
    )
    span = F.struct(
        "place.start", (F.col("place.start") + F.col("length")).alias("end")
    )
    duplicates = stored(
        occurrences.filter("place != first").select(
            "place.doc_id", "place.version", span.alias("span")
        )
    )
    spans_col = temp_column_name(docs)
    with_spans = with_findings(docs, duplicates, F.col("span"), key, text, spans_col)
    schema = f"n_bytes long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    return annotate(
        with_spans,
        _remove_spans,
        schema,
        sanitize_text(text).cast("binary"),
        F.col(spans_col),
    ).drop(spans_col)


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = 100,
    key: str = "doc_id",
    text: str = "text",
    shard_fragments: int = 1_000,
) -> DataFrame:
    """Return each occurrence ``(doc_id, start)`` of every repeat, with the repeat's first location and ``length``.

    Shards find repeats that are maximal within a fragment. Adjacent or overlapping repeats with the same
    occurrences are merged here, so a group spans the full text shared by exactly those occurrences. If part
    of it also occurs elsewhere, that part forms its own group and may split the longer one.
    """
    fragments = _shard_fragments(
        select_documents(docs, key, text), min_bytes, shard_fragments
    )
    occurrences = _expand_occurrences(
        fragments, _find_group_members(fragments, min_bytes, outermost=False)
    )
    shift = F.col("place.start") - F.col("first.start")
    segments = stored(
        occurrences.select(
            "first", "length", "place.doc_id", "place.version", shift.alias("shift")
        ).distinct()
    )

    fingerprints = segments.groupBy("first", "length").agg(
        F.bit_xor(F.xxhash64(*DOCUMENT_KEYS, "shift")).alias("shape")
    )
    merge_keys = ["first.doc_id", "first.version", "shape"]
    start = F.col("first.start")
    end = F.expr("first.start + length")
    window = Window.partitionBy(*merge_keys).orderBy(start, "length")
    is_contiguous = start <= F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = fingerprints.withColumn("opens", F.coalesce(~is_contiguous, F.lit(True)))
    runs = flagged.withColumn("chain", F.count_if("opens").over(window)).groupBy(
        *merge_keys, "chain"
    )
    repeats = runs.agg(
        F.min(F.struct("first", "length")).alias("head"), F.max(end).alias("end")
    )
    return segments.join(repeats.select("head.*", "end"), ["first", "length"]).select(
        F.col("first.doc_id").alias("first_doc_id"),
        start.alias("first_start"),
        (F.col("end") - start).alias("length"),
        "doc_id",
        (start + F.col("shift")).alias("start"),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    raw_texts = texts.to_pylist()
    kept_bytes, removed_spans = zip(
        *map(cut_spans, raw_texts, spans.to_pylist()), strict=True
    )
    return [len(value) for value in raw_texts], removed_spans, kept_bytes


def _shard_fragments(
    corpus: DataFrame, min_bytes: int, shard_fragments: int
) -> DataFrame:
    """Return the fragments that may contain a repeat, with at most ``shard_fragments`` distinct ones per anchor."""
    if min_bytes < 3:
        raise ValueError(f"a repeat has at least 3 bytes, not {min_bytes}")
    locations = extract(
        corpus,
        partial(_locate_fragments, min_bytes, min_bytes // 3),
        "start int, size int, anchor long",
    )
    candidates = stored(
        locations.join(
            find_duplicate_keys(locations, ["anchor"]), "anchor", "left_semi"
        )
    )
    with_candidates = with_findings(
        corpus,
        candidates,
        F.struct("start", "size", "anchor"),
        "doc_id",
        "text",
        "places",
    )
    fragments = stored(
        extract(
            with_candidates.filter("size(places) > 0"),
            _read_fragments,
            _FRAGMENT_SCHEMA,
        )
    )

    non_skewed_parts = []
    for anchor_bytes in (2 * min_bytes // 3, min_bytes):
        distinct_counts = (
            fragments.select("anchor", "digest").distinct().groupBy("anchor").count()
        )
        hot_anchors = stored(
            distinct_counts.filter(F.col("count") > shard_fragments).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        non_skewed_parts.append(fragments.join(hot_anchors, "anchor", "left_anti"))
        split_fn = partial(_split_fragments, min_bytes, anchor_bytes)
        fragments = stored(
            extract(
                fragments.join(hot_anchors, "anchor", "left_semi"),
                split_fn,
                _FRAGMENT_SCHEMA,
            )
        )
    return reduce(DataFrame.unionByName, non_skewed_parts, fragments)


def _locate_fragments(
    min_bytes: int, anchor_bytes: int, rows: pa.RecordBatch
) -> Iterator[Columns]:
    data, bounds = flatten_bytes(rows["text"])
    runs = anchored_runs(data, bounds, min_bytes, anchor_bytes)
    yield runs.owner, runs.start - bounds[
        runs.owner
    ], runs.end - runs.start, runs.anchor.view(np.int64)


def _read_fragments(rows: pa.RecordBatch) -> Iterator[Columns]:
    row_indices = sequence_ids(
        sizes_to_offsets(rows["places"].value_lengths().to_numpy())
    )
    return _with_content(
        rows["text"],
        row_indices,
        *[field.to_numpy() for field in rows["places"].flatten().flatten()],
    )


def _split_fragments(
    min_bytes: int, anchor_bytes: int, rows: pa.RecordBatch
) -> Iterator[Columns]:
    (locations,) = _locate_fragments(min_bytes, anchor_bytes, rows)
    for row_indices, offsets, *rest in _with_content(rows["text"], *locations):
        yield row_indices, rows["start"].to_numpy()[row_indices] + offsets, *rest


def _with_content(texts: pa.Array, *locations: np.ndarray) -> Iterator[Columns]:
    """Add the digest and bytes to each location ``(row, start, size, anchor)``, yielding batches of bounded size."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    for batch_start in range(0, len(locations[0]), _FRAGMENT_BATCH_SIZE):
        rows, starts, sizes, anchors = (
            values[batch_start : batch_start + _FRAGMENT_BATCH_SIZE]
            for values in locations
        )
        spans = zip(
            rows.tolist(), starts.tolist(), (starts + sizes).tolist(), strict=True
        )
        contents = [raw_texts[row][start:end] for row, start, end in spans]
        yield rows, starts, sizes, anchors, [
            xxhash.xxh3_128_digest(content) for content in contents
        ], contents


def _find_group_members(
    fragments: DataFrame, min_bytes: int, outermost: bool
) -> DataFrame:
    """Return each distinct fragment's repeats, with their ``place`` in its first copy and overall ``first`` location."""
    location = F.struct(*DOCUMENT_KEYS, "start")
    deduped = fragments.groupBy("anchor", "text").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    shards = deduped.select(
        "anchor", "text", "first.*", F.expr("first != last AS has_copies")
    )
    return stored(
        map_groups(
            shards,
            "anchor",
            partial(_scan_shards, min_bytes, outermost),
            _MEMBER_SCHEMA,
        )
    )


def _expand_occurrences(fragments: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group members to every copy of their fragment, returning ``place``, ``length`` and ``first``."""
    location = F.struct(
        *DOCUMENT_KEYS, (F.col("start") + F.col("offset")).alias("start")
    )
    return fragments.join(members, "digest").select(
        location.alias("place"), "length", "first"
    )


def _scan_shards(min_bytes: int, outermost: bool, rows: pa.RecordBatch) -> Columns:
    """Return the members of all repeat groups in a batch of distinct fragments."""
    group, fragment, offset, length = _find_repeat_members(min_bytes, rows)
    doc_id, version = (rows[name].to_numpy()[fragment] for name in DOCUMENT_KEYS)
    start = rows["start"].to_numpy()[fragment] + offset
    first_idx = np.lexsort((start, version, doc_id, group))[run_offsets(group)[:-1]][
        group
    ]
    is_first = first_idx == np.arange(len(first_idx))
    selected = (
        _select_outermost(fragment, offset, length, is_first)
        if outermost
        else np.arange(len(first_idx))
    )

    digests = pa.array(
        [xxhash.xxh3_128_digest(content) for content in rows["text"].to_pylist()],
        pa.binary(),
    )
    is_whole = length == pc.binary_length(rows["text"]).to_numpy()[fragment]
    locations = pa.StructArray.from_arrays(
        [doc_id, version, start], [*DOCUMENT_KEYS, "start"]
    )
    member_columns = (
        digests.take(fragment[selected]),
        offset[selected],
        length[selected],
        is_whole[selected],
    )
    return (
        *member_columns,
        locations.take(selected),
        locations.take(first_idx[selected]),
    )


def _find_repeat_members(
    min_bytes: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return ``(group, fragment, offset, length)`` for each occurrence of every maximal repeat, sorted by group."""
    data, bounds = flatten_bytes(rows["text"])
    sizes = np.diff(bounds)
    shard_offsets = run_offsets(rows["anchor"].to_numpy())
    # The only fragment in a shard can only repeat in full, so its first suffix is enough.
    suffix_counts = np.where(
        np.diff(shard_offsets)[sequence_ids(shard_offsets)] > 1,
        sizes - min_bytes + 1,
        1,
    )
    # Add one placeholder entry per duplicated fragment to represent all its other copies.
    duplicated = np.flatnonzero(rows["has_copies"].to_numpy(zero_copy_only=False))
    fragment = np.concatenate(
        (sequence_ids(sizes_to_offsets(suffix_counts)), duplicated)
    )
    offset = np.concatenate(
        (
            concat_ranges(np.zeros_like(suffix_counts), suffix_counts),
            np.zeros_like(duplicated),
        )
    )

    starts = bounds[fragment] + offset
    order, lcp = sort_suffixes(data, starts, sizes[fragment] - offset)
    preceding = np.where(offset > 0, data[starts - 1].astype(np.int16), NO_BYTE)[order]
    length, low, high = (
        np.array(list(find_maximal_repeats(lcp, preceding, min_bytes)), np.int64)
        .reshape(-1, 3)
        .T
    )

    group = sequence_ids(sizes_to_offsets(high - low))
    entry = order[concat_ranges(low, high - low)]
    is_real = entry < suffix_counts.sum()
    return (
        group[is_real],
        fragment[entry[is_real]],
        offset[entry[is_real]],
        length[group[is_real]],
    )


def _select_outermost(
    fragment: np.ndarray, offset: np.ndarray, length: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return member indices, skipping members nested in another that is removed from every copy of the fragment."""
    order = np.lexsort((-length, offset, fragment))
    end = ((fragment << 32) + offset + length)[order]
    max_removed_end = np.maximum.accumulate(np.where(is_first[order], 0, end))
    return order[end > np.append(0, max_removed_end)[:-1]]
