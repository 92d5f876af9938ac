"""Detect benchmark contamination by finding training documents that contain benchmark items.

Items are indexed with BM25. Each document is split into passages with 50% overlap, and each passage
is run as a query. Every retrieved item is verified by measuring how much of its question and answer
appears in the document around that passage. The corpus is scanned once per index.

Overlap is measured with shingles, which may be spread over several passages. An item's threshold is
therefore its lowest shingle score, so every passage containing any part of a leak retrieves the item.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.arrays import (
    sizes_to_offsets,
    sequence_ids,
    sequence_ids_at,
    concat_ranges,
    window_hashes,
)
from monthwise.llm.bm25 import HashSet, InvertedIndex, build_weighted_postings
from monthwise.llm.characters import find_true_runs, words
from monthwise.llm.corpus import (
    Columns,
    annotate,
    column,
    temp_column_name,
    sanitize_text,
)
from monthwise.llm.grouping import stored
from monthwise.storage import create_scratch_folder

_LEAKS_TYPE = "array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"

# Floating-point tolerance: a score exactly at its threshold must pass regardless of summation order.
_EPSILON = 1e-9
# A serialized index is stored in chunks of this size, one per row.
_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class LeakMatchConfig:
    """Leak detection settings. Words are runs of letters and digits, compared case-insensitively."""

    # Index terms are word n-grams of this size. Bigrams distinguish a quotation from text on the same topic.
    term_words: int = 2
    # Passages start this many words apart and are twice as long.
    stride_words: int = 64
    # An item's word counts as overlapping if it is in a shingle of this many words that also occurs in the document.
    shingle_words: int = 5
    # Minimum overlap ratio and word count. The question, or the question and answer together, must meet both.
    min_overlap: float = 0.5
    min_words: int = 10
    # This many consecutive overlapping words also count as a leak, regardless of the overlap ratio.
    quotation_words: int = 50

    def __post_init__(self) -> None:
        if not 1 <= self.term_words <= self.shingle_words <= self.stride_words:
            raise ValueError(
                "a term must fit into a shingle, and a shingle into a stride"
            )

    def terms(self, texts: pa.Array) -> Columns:
        """Return the hashed index terms of each text."""
        tokens = words(texts)
        terms = window_hashes(tokens.hashes, self.term_words)
        row_ids = sequence_ids(tokens.bounds)
        valid_starts = np.flatnonzero(
            row_ids[: len(terms)] == row_ids[self.term_words - 1 :]
        )
        offsets = np.searchsorted(valid_starts, tokens.bounds).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, terms[valid_starts].view(np.int64))]


class BenchmarkIndex:
    """A search index over the items in one benchmark shard."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, config: LeakMatchConfig
    ) -> None:
        items = items.sort_by("item")
        self.matching = config
        self.ids = items["item_id"].to_pylist()
        self.question_words = np.diff(words(items["question"].combine_chunks()).bounds)
        tokens = words(items["text"].combine_chunks())
        self.words = tokens.hashes
        self.bounds = tokens.bounds
        item, term, weight = (
            postings[name].to_numpy() for name in ("item", "term", "weight")
        )
        item_indices = np.searchsorted(items["item"].to_numpy(), item)
        self.index = InvertedIndex(
            item_indices, term.view(np.uint64), weight, config.stride_words
        )

        # For each word, store how much the term starting there contributes to its item's normalised score.
        terms = window_hashes(self.words, config.term_words)
        lengths = np.diff(self.bounds)
        word_to_item = sequence_ids(self.bounds)
        starts = concat_ranges(self.bounds[:-1], lengths - config.term_words + 1)
        self.shares = np.zeros(len(terms))
        self.shares[starts] = self.index.impacts_of(word_to_item[starts], terms[starts])

        self.shingles: dict[int, HashSet] = {}
        widths = np.minimum(lengths, config.shingle_words)
        thresholds = np.full(len(lengths), np.inf)
        for width in np.unique(widths).tolist():
            starts = concat_ranges(
                self.bounds[:-1][widths == width], lengths[widths == width] - width + 1
            )
            self.shingles[width] = HashSet(window_hashes(self.words, width)[starts])
            scores = self.shares[starts]
            for offset in range(1, width - config.term_words + 1):
                is_new = np.all(
                    [
                        terms[starts + offset] != terms[starts + prev]
                        for prev in range(offset)
                    ],
                    axis=0,
                )
                scores += self.shares[starts + offset] * is_new
            np.minimum.at(thresholds, word_to_item[starts], scores)
        self.index.rescale(thresholds)

    def leaks(self, texts: pa.Array) -> Columns:
        """Return ``(item_id, score, question_overlap, answer_overlap)`` for the verified leaks in each text."""
        tokens = words(texts)
        stride = self.matching.stride_words
        positions, term_ids = self._query_terms(tokens.hashes, tokens.bounds)
        row_ids = sequence_ids_at(tokens.bounds, positions)

        # Each term belongs to the passage that starts in its stride and to the previous passage.
        passage_offsets = sizes_to_offsets(np.diff(tokens.bounds) // stride + 1)
        passage_ids = (
            passage_offsets[row_ids] + (positions - tokens.bounds[row_ids]) // stride
        )
        query_ids = np.concatenate(
            (passage_ids, np.maximum(passage_ids - 1, passage_offsets[row_ids]))
        )

        verified: list[dict[int, tuple[float, float, float]]] = [
            {} for _ in range(len(texts))
        ]
        for passage, item, _ in self.index.search(
            query_ids, np.tile(term_ids, 2), 1 - _EPSILON
        ):
            row_id = sequence_ids_at(passage_offsets, passage)
            document = tokens.hashes[tokens.bounds[row_id] : tokens.bounds[row_id + 1]]
            start = (passage - passage_offsets[row_id]) * stride
            item_len = self.bounds[item + 1] - self.bounds[item]
            if overlaps := self._verify(
                item, document[max(start - item_len, 0) : start + 2 * stride + item_len]
            ):
                score = self._score(
                    item,
                    document[start : start + 2 * stride + self.matching.term_words - 1],
                )
                verified[row_id][item] = max(
                    (score, *overlaps), verified[row_id].get(item, ())
                )
        return [
            [
                [(self.ids[item], *metrics) for item, metrics in leaks.items()]
                for leaks in verified
            ]
        ]

    def _query_terms(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of terms within any item's shingles. Other terms cannot add to an overlap."""
        in_shingle = np.zeros(len(hashes), bool)
        for width, shingles in self.shingles.items():
            starts, _ = shingles.look_up(window_hashes(hashes, width))
            starts = starts[
                starts + width <= offsets[sequence_ids_at(offsets, starts) + 1]
            ]
            in_shingle[
                starts[:, None] + np.arange(width - self.matching.term_words + 1)
            ] = True
        positions = np.flatnonzero(in_shingle)
        matches, term_ids = self.index.look_up(
            window_hashes(hashes, self.matching.term_words)[positions]
        )
        return positions[matches], term_ids

    def _score(self, item: int, passage: np.ndarray) -> float:
        """Return the item's normalised BM25 score, using all terms of ``passage`` as the query."""
        start = self.bounds[item]
        end = self.bounds[item + 1]
        width = self.matching.term_words
        terms, first_positions = np.unique(
            window_hashes(self.words[start:end], width), return_index=True
        )
        return self.shares[
            start + first_positions[np.isin(terms, window_hashes(passage, width))]
        ].sum()

    def _verify(self, item: int, context: np.ndarray) -> tuple[float, float] | None:
        """Return the item's question and answer overlap ratios with ``context``, or ``None`` if there is no leak."""
        item_words = self.words[self.bounds[item] : self.bounds[item + 1]]
        width = min(self.matching.shingle_words, len(item_words))
        context_shingles = set(window_hashes(context, width).tolist())
        is_shared = [
            shingle in context_shingles
            for shingle in window_hashes(item_words, width).tolist()
        ]
        overlaps = np.convolve(is_shared, np.ones(width)) > 0
        question, answer = np.split(overlaps, [self.question_words[item]])
        min_words = min(self.matching.min_words, len(item_words))
        is_leak = (
            mask.sum() >= max(min_words, self.matching.min_overlap * len(mask))
            for mask in (question, overlaps)
        )
        starts, ends = find_true_runs(overlaps)
        if not any(is_leak) and (ends - starts < self.matching.quotation_words).all():
            return None
        return question.sum() / max(len(question), 1), answer.sum() / max(
            len(answer), 1
        )


class _StoredIndex:
    """A :class:`BenchmarkIndex` stored in the checkpoint folder and loaded lazily by each task."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        # If only Spark can read the filesystem, collect the index on the driver and ship it in the task closure.
        self.pieces = (
            None if _arrow_reaches(folder) else spark.read.parquet(folder).toArrow()
        )

    @cached_property
    def _index(self) -> BenchmarkIndex:
        chunks = self.pieces
        if chunks is None:
            filesystem, path = pyarrow.fs.FileSystem.from_uri(self.folder)
            chunks = pq.read_table(
                path, filesystem=filesystem, partitioning=None, use_threads=False
            )
        return cloudpickle.loads(
            b"".join(chunks.sort_by("offset")["piece"].to_pylist())
        )

    def leaks(self, texts: pa.Array) -> Columns:
        return self._index.leaks(texts)


def _arrow_reaches(folder: str) -> bool:
    try:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(folder)
        return filesystem.get_file_info(path).type == pyarrow.fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _build_indexes(
    item_terms: DataFrame, config: LeakMatchConfig, num_shards: int
) -> list[str]:
    """Build and write an index for each non-empty shard on the executors, and return the index folders."""

    def build_shard(items: pa.Table, postings: pa.Table) -> pa.Table:
        serialized = cloudpickle.dumps(BenchmarkIndex(items, postings, config))
        offsets = range(0, len(serialized), _CHUNK_BYTES)
        chunks = [serialized[offset : offset + _CHUNK_BYTES] for offset in offsets]
        return pa.table(
            {
                "shard": pa.repeat(items["shard"][0], len(chunks)),
                "offset": offsets,
                "piece": chunks,
            }
        )

    inputs = item_terms.drop("terms"), stored(build_weighted_postings(item_terms))
    sharded = [
        df.withColumn("shard", F.pmod("item", F.lit(num_shards))) for df in inputs
    ]
    items, postings = (
        df.repartition(num_shards, "shard").groupBy("shard") for df in sharded
    )
    folder = f"{create_scratch_folder(item_terms.sparkSession, 'index')}/shards"
    index_chunks = items.cogroup(postings).applyInArrow(
        build_shard, "shard long, offset long, piece binary"
    )
    index_chunks.write.parquet(folder, partitionBy="shard", compression="zstd")
    return [
        f"{folder}/shard={shard}"
        for (shard,) in sharded[0].select("shard").distinct().collect()
    ]


def split_final_sentence(items: DataFrame, text: str = "text") -> DataFrame:
    """Treat each item as a completion task: add its last sentence as ``answer`` and the rest as ``question``."""
    content = sanitize_text(text)
    prefix = F.regexp_extract(content, r"(?s)^(.*[.?!])\s+\S", 1)
    question = F.when(prefix == "", content).otherwise(prefix)
    return items.withColumns(
        {"question": question, "answer": F.substr(content, F.length(question) + 2)}
    )


def find_benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakMatchConfig = LeakMatchConfig(),
    text: str = "text",
    item_key: str = "item_id",
    question: str = "question",
    answer: str = "answer",
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``leaks``: the id, score, question overlap and answer overlap of each item in the document, sorted by id.

    Each index holds about ``index_bytes`` of item text. With a single index, the corpus is not shuffled. A larger
    benchmark is sharded into several indexes, built and written by executors and queried sequentially so that a task
    holds only one. Term statistics cover the whole benchmark, so ``index_bytes`` does not affect the results.

    A null text, question or answer is treated as empty, and an empty part has an overlap of 0. An item shorter
    than ``min_words`` must overlap completely, and one shorter than ``term_words`` is never matched.
    Items are deduplicated. Each row of ``docs`` is evaluated on its text alone.
    """
    item_text = F.concat_ws(" ", sanitize_text(question), sanitize_text(answer))
    clean = items.select(
        column(item_key).cast("long"), sanitize_text(question), item_text
    ).toDF("item_id", "question", "text")
    deduped = clean.distinct().withColumn("item", F.xxhash64(*clean.columns))
    item_terms = stored(
        annotate(deduped, config.terms, "terms array<long>", F.col("text")).filter(
            "size(terms) > 0"
        )
    )
    ((total_bytes,),) = item_terms.agg(F.sum(F.octet_length("text"))).collect()
    if not total_bytes:
        return docs.withColumn("leaks", F.array().cast(_LEAKS_TYPE))
    folders = _build_indexes(item_terms, config, math.ceil(total_bytes / index_bytes))

    def search_shard(folder: str) -> DataFrame:
        return annotate(
            docs,
            _StoredIndex(docs.sparkSession, folder).leaks,
            f"leaks {_LEAKS_TYPE}",
            sanitize_text(text),
        )

    if len(folders) == 1:
        return search_shard(folders[0]).withColumn(
            "leaks", F.sort_array(F.array_distinct("leaks"))
        )

    digest = F.md5(sanitize_text(text))
    join_key = temp_column_name(docs)
    matches = [
        stored(search_shard(folder).select(digest.alias(join_key), F.explode("leaks")))
        for folder in folders
    ]
    leaks_df = (
        reduce(DataFrame.union, matches)
        .groupBy(join_key)
        .agg(F.sort_array(F.collect_set("col")).alias("leaks"))
    )
    joined = (
        docs.drop("leaks")
        .join(stored(leaks_df), digest == F.col(join_key), "left")
        .drop(join_key)
    )
    return joined.withColumn("leaks", F.coalesce("leaks", F.array()))
