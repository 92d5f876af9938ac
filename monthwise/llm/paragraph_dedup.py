"""Near-duplicate paragraph removal using MinHash LSH.

Exact duplicates are collapsed first. Distinct paragraphs become candidates when a band of their MinHash
signatures matches, and are linked if the exact Jaccard similarity of their shingles reaches the
threshold. Only the earliest paragraph in each connected component is kept.

Consecutive short lines are merged into one paragraph. Because only some of those lines may be
duplicated, every *window* of them that just reaches the minimum length is also checked for exact matches.

A passage pasted into the middle of other text is not a paragraph itself, and is too small a part of one
to reach the threshold. So every run of ``passage_words`` words is also treated as a paragraph, with a
single MinHash as its signature: the hash of its lowest-hashing *excerpt*. Colliding runs are verified
to have the same words, and those that occur in an earlier document are removed too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.arrays import (
    anchored_runs,
    sizes_to_offsets,
    mix64,
    sequence_ids,
    sequence_ids_at,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from monthwise.llm.characters import NEWLINE, span_hashes, words
from monthwise.llm.corpus import (
    DOCUMENT_KEYS,
    SPANS_TYPE,
    Columns,
    annotate,
    column,
    cut_spans,
    extract,
    temp_column_name,
    select_documents,
    sanitize_text,
    with_findings,
)
from monthwise.llm.grouping import (
    find_bucket_components,
    find_bucket_collisions,
    map_groups,
    find_duplicate_keys,
    stored,
)

_LOCATION_TYPE = "struct<doc_id long, version int, start int, end int>"


@dataclass(frozen=True)
class ParagraphMatchConfig:
    """Settings for matching duplicate paragraphs. Words are case-insensitive runs of letters and digits."""

    threshold: float = 0.8
    shingle_words: int = 5
    # Consecutive shorter lines are merged. Anything still shorter, such as a single heading or stock phrase, is kept.
    min_words: int = 10
    # Every shared run of this many words is detected, regardless of context, by hashing excerpts of excerpt_words.
    passage_words: int = 50
    excerpt_words: int = 36
    # Minimum probability that a pair exactly at the threshold becomes a candidate, and the maximum signature size.
    recall: float = 0.995
    max_hashes: int = 64
    # Buckets with more paragraphs than this are verified across several tasks.
    block_rows: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.excerpt_words <= self.passage_words
        ):
            raise ValueError(
                "a shingle must fit into a paragraph, and an excerpt into a passage"
            )

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` reaching the target recall with the most rows, to minimize false positives."""
        for rows in range(self.max_hashes, 0, -1):
            bands = math.ceil(
                math.log1p(-self.recall) / math.log1p(-(self.threshold**rows))
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def sign_paragraphs(self, rows: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the span, word digest and LSH band keys of each paragraph and each window of short lines."""
        tokens = words(rows["text"])
        bounds = tokens.characters.bounds
        breaks = np.append(0, np.flatnonzero(tokens.characters.codes == NEWLINE) + 1)
        word_counts = np.diff(np.searchsorted(tokens.starts, breaks))
        lines = np.flatnonzero(word_counts)
        if not len(lines):
            return
        word_offsets = sizes_to_offsets(word_counts[lines])
        row_ids = sequence_ids_at(bounds, breaks[lines])
        start = breaks[lines] - bounds[row_ids]
        end = np.minimum(breaks[lines + 1], bounds[row_ids + 1] - 1) - bounds[row_ids]
        is_short = word_counts[lines] < self.min_words
        paragraph_bounds = run_offsets(
            sizes_to_offsets(
                ~(is_short[1:] & is_short[:-1] & (row_ids[1:] == row_ids[:-1]))
            )
        )

        def hash_line_ranges(low: np.ndarray, high: np.ndarray, seed: int) -> Columns:
            spans = zip(
                word_offsets[low].tolist(), word_offsets[high].tolist(), strict=True
            )
            digests = [
                xxhash.xxh3_128_digest(tokens.hashes[first:last], seed)
                for first, last in spans
            ]
            return row_ids[low], start[low], end[high - 1], digests

        eligible = np.flatnonzero(
            np.diff(word_offsets[paragraph_bounds]) >= self.min_words
        )
        if len(eligible):
            low, high = paragraph_bounds[eligible], paragraph_bounds[eligible + 1]
            yield *hash_line_ranges(low, high, seed=0), self._band_keys(
                tokens.hashes, word_offsets[low], word_offsets[high]
            )
        # Windows have no bands and use a separate seed, so a paragraph is never removed for matching part of itself.
        low, high = self._windows(word_offsets, paragraph_bounds)
        if len(low):
            yield *hash_line_ranges(low, high, seed=1), [[]] * len(low)

    def _windows(
        self, word_offsets: np.ndarray, paragraph_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the bounds of the shortest multi-line windows with ``min_words`` that start or end at each line."""
        lines = np.arange(len(word_offsets) - 1)
        paragraph_ids = np.tile(sequence_ids(paragraph_bounds), 2)
        low = np.append(
            lines, sequence_ids_at(word_offsets, word_offsets[1:] - self.min_words)
        )
        high = np.append(
            np.searchsorted(word_offsets, word_offsets[:-1] + self.min_words), lines + 1
        )
        is_valid = (
            (low >= paragraph_bounds[paragraph_ids])
            & (high <= paragraph_bounds[paragraph_ids + 1])
            & (high - low > 1)
        )
        return np.array(
            np.divmod(np.unique(low[is_valid] << 32 | high[is_valid]), 1 << 32)
        )

    def _band_keys(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return one key per band of the MinHash signature of each word range ``[start, end)``."""
        counts = ends - starts - self.shingle_words + 1
        shingles = window_hashes(hashes, self.shingle_words)[
            concat_ranges(starts, counts)
        ]
        bands, band_rows = self.banding()
        multipliers = mix64(
            np.arange(1, bands * band_rows + 1, dtype=np.uint64)
        ) | np.uint64(1)
        offsets = sizes_to_offsets(counts)[:-1]
        signatures = np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, offsets)
                for multiplier in multipliers
            ],
            axis=1,
        )
        keys = mix64(signatures).reshape(-1, band_rows).sum(axis=1).view(np.int64)
        return pa.FixedSizeListArray.from_arrays(keys, bands)

    def sign_stretches(self, rows: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the span, MinHash and digest of each *stretch*, a group of adjacent runs with the same MinHash."""
        tokens = words(rows["text"])
        runs = anchored_runs(
            tokens.hashes, tokens.bounds, self.passage_words, self.excerpt_words
        )
        doc_offsets = tokens.characters.bounds[runs.owner]
        span = (
            tokens.starts[runs.start] - doc_offsets,
            tokens.ends[runs.end - 1] - doc_offsets,
        )
        digests = span_hashes(tokens.hashes, runs.start, runs.end)
        yield runs.owner, *span, runs.anchor.view(np.int64), digests.view(np.int64)

    def hash_runs(self, rows: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the span and two independent hashes of every run of ``passage_words`` within each text's ``spans``."""
        tokens, (row_ids, starts, ends) = words(rows["text"]), _flatten_spans(rows)
        doc_offsets = tokens.characters.bounds
        start_words = np.searchsorted(tokens.starts, doc_offsets[row_ids] + starts)
        counts = (
            np.searchsorted(tokens.starts, doc_offsets[row_ids] + ends)
            - start_words
            - self.passage_words
            + 1
        )
        row_ids = np.repeat(row_ids, counts)
        first = concat_ranges(start_words, counts)
        last = first + self.passage_words - 1
        digests = window_hashes(tokens.hashes, self.passage_words)[first]
        prefix_sums = np.cumsum(tokens.hashes)
        span = (
            tokens.starts[first] - doc_offsets[row_ids],
            tokens.ends[last] - doc_offsets[row_ids],
        )
        yield row_ids, *span, digests.view(np.int64), (
            prefix_sums[last] - prefix_sums[first]
        ).astype(np.int32)

    def link_tiles(self, rows: pa.RecordBatch) -> Columns:
        """Return verified links that form a spanning forest of the similar pairs within each tile."""
        rows = rows.sort_by([("tile", "ascending"), ("place", "ascending")])
        tokens = words(rows["text"])
        hashes = window_hashes(tokens.hashes, self.shingle_words)
        starts = tokens.bounds[:-1]
        ends = tokens.bounds[1:] - self.shingle_words + 1
        links = []
        for low, high in pairwise(run_offsets(rows["tile"].to_numpy()).tolist()):
            shingle_sets = [
                set(hashes[starts[row] : ends[row]].tolist())
                for row in range(low, high)
            ]
            links += [
                (low + later, low + earlier)
                for later, earlier in self._spanning_links(shingle_sets)
            ]
        return [
            rows["place"].take(indices)
            for indices in np.array(links, np.int64).reshape(-1, 2).T
        ]

    def _spanning_links(
        self, shingle_sets: list[set[int]]
    ) -> Iterator[tuple[int, int]]:
        """Link each set to at most one similar member per existing cluster, so dense clusters take linear time."""
        clusters: list[list[int]] = []
        for index, shingles in enumerate(shingle_sets):
            merged, unmatched = [], []
            for cluster in clusters:
                match_index = next(
                    (
                        member
                        for member in cluster
                        if self._similar(shingles, shingle_sets[member])
                    ),
                    None,
                )
                if match_index is None:
                    unmatched.append(cluster)
                else:
                    merged += cluster
                    yield index, match_index
            clusters = [*unmatched, [*merged, index]]

    def _similar(self, left: set[int], right: set[int]) -> bool:
        overlap = len(left & right)
        return overlap / (len(left) + len(right) - overlap) >= self.threshold


def remove_repeated_paragraphs(
    docs: DataFrame,
    matching: ParagraphMatchConfig = ParagraphMatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove near-duplicate paragraphs, and passages that occur in an earlier document.

    Each cluster keeps its earliest paragraph, ordered by document id and then position. A paragraph is
    one line, or consecutive lines of fewer than ``min_words`` words each, including the trailing line
    break. Short lines are also removed if they duplicate earlier ones for ``min_words`` consecutive words.
    A passage is a run of at least ``passage_words`` words at any position, and is removed from its first
    word to its last.

    Adds ``removed_spans`` (merged spans, in code points) and ``kept_text``. A null text stays null, and
    rows with a null id are left unchanged. Identical input rows get the same result and are not
    deduplicated against each other.
    """
    corpus = select_documents(docs, key, text)
    duplicate_paragraphs = stored(
        _cluster_paragraphs(corpus, matching)
        .filter("place != keeper")
        .select("place.*")
    )
    duplicates = duplicate_paragraphs.unionByName(
        _find_duplicate_passages(corpus, matching)
    )
    spans_col = temp_column_name(docs)
    annotated = with_findings(
        docs, duplicates, F.struct("start", "end"), key, text, spans_col
    )
    texts = F.when(column(text).isNotNull(), sanitize_text(text))
    return annotate(
        annotated,
        _remove_spans,
        f"removed_spans {SPANS_TYPE}, kept_text string",
        texts,
        F.col(spans_col),
    ).drop(spans_col)


def find_paragraph_clusters(
    docs: DataFrame,
    matching: ParagraphMatchConfig = ParagraphMatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, start, end`` of each duplicate paragraph or window, and the location its cluster keeps."""
    duplicates = _cluster_paragraphs(
        select_documents(docs, key, text), matching
    ).filter("place != keeper")
    canonical_cols = [
        F.col("keeper.doc_id").alias("kept_doc_id"),
        F.col("keeper.start").alias("kept_start"),
    ]
    return duplicates.select(
        "place.doc_id", "place.start", "place.end", *canonical_cols
    ).distinct()


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    kept_texts, removed_spans = zip(
        *[
            cut_spans(text, doc_spans) if doc_spans else (text, [])
            for text, doc_spans in pairs
        ],
        strict=True,
    )
    return removed_spans, kept_texts


def _cluster_paragraphs(corpus: DataFrame, matching: ParagraphMatchConfig) -> DataFrame:
    """Return each paragraph that has an exact duplicate or an earlier near-duplicate.

    ``place`` is the paragraph's location and ``keeper`` is the location of its cluster's canonical paragraph.
    """
    signatures = extract(
        corpus,
        matching.sign_paragraphs,
        "start int, end int, digest binary, bands array<long>",
    )
    paragraphs = stored(
        signatures.select(
            F.struct(*DOCUMENT_KEYS, "start", "end").alias("place"), "digest", "bands"
        )
    )
    distinct_paragraphs = stored(
        paragraphs.groupBy("digest").agg(
            F.min("place").alias("node"),
            F.first("bands").alias("bands"),
            F.count("*").alias("copies"),
        )
    )
    leaders = _find_cluster_leaders(corpus, distinct_paragraphs, matching)
    duplicates = distinct_paragraphs.join(leaders, "node", "left").filter(
        "copies > 1 OR leader IS NOT NULL"
    )
    canonical_locations = duplicates.select(
        "digest", F.coalesce("leader", "node").alias("keeper")
    )
    return paragraphs.join(canonical_locations, "digest").select("place", "keeper")


def _find_cluster_leaders(
    corpus: DataFrame, distinct_paragraphs: DataFrame, matching: ParagraphMatchConfig
) -> DataFrame:
    """Return ``(node, leader)``, mapping paragraph locations to the earliest location in their cluster.

    Text is only fetched for paragraphs that collide in an LSH bucket.
    """
    buckets = find_bucket_collisions(
        distinct_paragraphs.select("node", F.explode("bands").alias("band")), ["band"]
    )
    candidates = extract(
        _with_spans(corpus, buckets.select("node.*")),
        _read_spans,
        "start int, end int, text string",
    )
    texts = stored(
        candidates.select(
            F.struct(*DOCUMENT_KEYS, "start", "end").alias("node"), "text"
        )
    )

    def find_links(tiles: DataFrame) -> DataFrame:
        rows = tiles.join(texts, "node").select(
            "tile", F.col("node").alias("place"), "text"
        )
        return stored(
            map_groups(
                rows,
                "tile",
                matching.link_tiles,
                f"node {_LOCATION_TYPE}, leader {_LOCATION_TYPE}",
            ).distinct()
        )

    return find_bucket_components(buckets, ["band"], matching.block_rows, find_links)


def _with_spans(corpus: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the documents referenced by ``locations``, with their locations collected into a ``spans`` array."""
    return with_findings(
        corpus, locations, F.struct("start", "end"), "doc_id", "text", "spans"
    ).filter("size(spans) > 0")


def _flatten_spans(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Flatten the ``spans`` column into arrays of row indices, starts and ends."""
    row_ids = sequence_ids(sizes_to_offsets(rows["spans"].value_lengths().to_numpy()))
    return row_ids, *[field.to_numpy() for field in rows["spans"].flatten().flatten()]


def _read_spans(rows: pa.RecordBatch) -> Iterator[Columns]:
    texts, (row_ids, starts, ends) = rows["text"].to_pylist(), _flatten_spans(rows)
    yield row_ids, starts, ends, [
        texts[row][start:end]
        for row, start, end in zip(row_ids, starts, ends, strict=True)
    ]


def _find_duplicate_passages(
    corpus: DataFrame, matching: ParagraphMatchConfig
) -> DataFrame:
    """Return spans covering exactly the runs of ``passage_words`` that also occur in a document with a lower id.

    Exact duplicates of a stretch are returned whole. Only when different stretches share a MinHash, such
    as at the ends of a passage, are their first occurrences compared run by run.
    """
    location_cols = [*DOCUMENT_KEYS, "start", "end"]
    content_keys = ["minhash", "digest"]
    stretches = extract(
        corpus, matching.sign_stretches, "start int, end int, minhash long, digest long"
    )
    candidates = stored(
        stretches.join(
            _find_first_doc_ids(stretches, ["minhash"]), "minhash", "left_semi"
        )
    )
    variants = stored(
        candidates.groupBy(*content_keys).agg(F.min("doc_id").alias("first_id"))
    )
    matched_stretches = candidates.join(variants, content_keys)

    collisions = matched_stretches.filter("doc_id = first_id").join(
        find_duplicate_keys(variants, ["minhash"]), "minhash", "left_semi"
    )
    candidate_docs = _with_spans(corpus, stored(collisions.select(*location_cols)))
    runs = stored(
        extract(
            candidate_docs,
            matching.hash_runs,
            "start int, end int, digest long, check int",
        )
    )
    matched_runs = runs.join(
        _find_first_doc_ids(runs, ["digest", "check"]), ["digest", "check"]
    )
    duplicate_stretches, duplicate_runs = (
        df.filter("doc_id > first_id").select(*location_cols)
        for df in (matched_stretches, matched_runs)
    )
    return stored(duplicate_stretches.union(duplicate_runs))


def _find_first_doc_ids(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that occur in multiple documents, with the lowest document id as ``first_id``."""
    id_ranges = rows.groupBy(*keys).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return stored(id_ranges.filter("first_id < last_id").drop("last_id"))
