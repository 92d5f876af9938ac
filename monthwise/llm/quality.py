"""Document quality scoring using gradient-boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.arrays import (
    sequence_ids,
    sequence_ids_at,
    run_offsets,
    window_hashes,
)
from monthwise.llm.boosting import BoostingConfig, Forest
from monthwise.llm.characters import (
    CAPITAL,
    DIGIT,
    LETTER,
    NEWLINE,
    SPACE,
    SYMBOL,
    Characters,
    characters,
    span_hashes,
    find_true_runs,
)
from monthwise.llm.corpus import Columns, annotate, column, sanitize_text
from monthwise.llm.grouping import stored

_SENTENCE_ENDS = [ord(char) for char in ".?!"]
_OWNER_SHIFT = np.uint64(48)


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-independent statistics per text, keyed by name. Ratios with a zero denominator are 0."""
    chars = characters(texts)
    return (
        _character_statistics(chars) | _word_statistics(chars) | _line_statistics(chars)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train boosted trees on the documents labelled 0 or 1 in ``labels``, joined on ``id_col``.

    At most ``max_examples`` documents are sampled by id hash, and only their features are collected
    to the driver. Null ids and other label values are ignored. Multiple labels for a document are
    averaged, and duplicate rows count once. With no training examples, every text scores 0.5.
    """
    texts = docs.select(
        column(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    numeric_labels = labels.select(
        column(id_col).alias("doc_id"), column(label_col).cast("double").alias("label")
    )
    mean_labels = (
        numeric_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(texts.select("doc_id").distinct(), "doc_id")
    sample = stored(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )

    def featurize(batch: pa.Array) -> Columns:
        return [list(_build_feature_matrix(batch))]

    # The broadcast is bounded by ``max_examples``.
    features = annotate(
        texts.join(F.broadcast(sample), "doc_id"),
        featurize,
        "features array<double>",
        F.col("text"),
    )
    deduplicated = features.drop("text").distinct()
    examples = (
        deduplicated.orderBy(F.xxhash64("doc_id", "features"), "doc_id")
        .limit(max_examples)
        .toArrow()
    )
    return boosting.fit(
        np.array(examples["features"].to_pylist()), examples["label"].to_numpy()
    )


def score_quality(docs: DataFrame, model: Forest, text_col: str = "text") -> DataFrame:
    """Add ``quality_score``, the predicted probability of label 1, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. Null text is treated as empty.
    """

    def score_batch(batch: pa.Array) -> Columns:
        return [model.probabilities(_build_feature_matrix(batch))]

    return annotate(docs, score_batch, "quality_score double", sanitize_text(text_col))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values())).astype(
        np.float64
    )


class _TextUnits:
    """Per-text aggregations over the words, lines or other units in a batch of texts."""

    def __init__(self, text_ids: np.ndarray, texts: int) -> None:
        self.owner = text_ids
        self.count = np.bincount(text_ids, minlength=texts)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, len(self.count)) / np.maximum(
            self.count, 1
        )

    def largest(self, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self.count), values.dtype)
        np.maximum.at(result, self.owner, values)
        return result

    def repetition(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's fraction of duplicate units and the relative frequency of its most common unit."""
        keys = np.sort(
            (self.owner.astype(np.uint64) << _OWNER_SHIFT)
            | (hashes >> (np.uint64(64) - _OWNER_SHIFT))
        )
        offsets = run_offsets(keys)
        distinct = _TextUnits(
            (keys[offsets[:-1]] >> _OWNER_SHIFT).astype(np.int64), len(self.count)
        )
        total = np.maximum(self.count, 1)
        return (self.count - distinct.count) / total, distinct.largest(
            np.diff(offsets)
        ) / total


def _character_statistics(chars: Characters) -> dict[str, np.ndarray]:
    lengths = np.diff(chars.bounds) - 1

    def compute_ratio(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, chars.bounds[:-1], dtype=np.int32) / np.maximum(
            lengths, 1
        )

    full_stop_ratio = compute_ratio(chars.codes == ord("."))
    comma_ratio = compute_ratio(chars.codes == ord(","))
    return {
        "characters": lengths,
        "letter_share": compute_ratio(chars.kinds >= LETTER),
        "capital_share": compute_ratio(chars.kinds == CAPITAL),
        "digit_share": compute_ratio(chars.kinds == DIGIT),
        "full_stop_share": full_stop_ratio,
        "comma_share": comma_ratio,
        "symbol_share": compute_ratio(
            (chars.kinds == SYMBOL)
            & (chars.codes != ord("."))
            & (chars.codes != ord(","))
        ),
    }


def _word_statistics(chars: Characters) -> dict[str, np.ndarray]:
    starts, ends = find_true_runs(chars.kinds != SPACE)
    hashes = span_hashes(chars.codes, starts, ends)
    lengths = ends - starts
    text_ids = sequence_ids(np.searchsorted(starts, chars.bounds))
    n_texts = len(chars.bounds) - 1
    words = _TextUnits(text_ids, n_texts)
    duplicate_ratio, top_word_ratio = words.repetition(hashes)
    is_bigram = text_ids[:-1] == text_ids[1:]
    is_trigram = text_ids[:-2] == text_ids[2:]
    bigrams = _TextUnits(text_ids[:-1][is_bigram], n_texts)
    trigrams = _TextUnits(text_ids[:-2][is_trigram], n_texts)
    return {
        "words": words.count,
        "mean_word_length": words.mean(lengths),
        "longest_word": words.largest(lengths),
        "short_word_share": words.mean(lengths <= 3),
        "plain_word_share": words.mean(
            (chars.kinds[starts] >= LETTER) & (chars.kinds[ends - 1] == LETTER)
        ),
        "capitalised_word_share": words.mean(chars.kinds[starts] == CAPITAL),
        "repeated_word_share": duplicate_ratio,
        "top_word_share": top_word_ratio,
        "doubled_word_share": bigrams.mean((hashes[:-1] == hashes[1:])[is_bigram]),
        "repeated_triple_share": trigrams.repetition(
            window_hashes(hashes, 3)[is_trigram]
        )[0],
    }


def _line_statistics(chars: Characters) -> dict[str, np.ndarray]:
    starts, ends = find_true_runs(chars.codes != NEWLINE)
    lines = _TextUnits(sequence_ids_at(chars.bounds, starts), len(chars.bounds) - 1)
    return {
        "lines": lines.count,
        "mean_line_length": lines.mean(ends - starts),
        "finished_line_share": lines.mean(
            np.isin(chars.codes[ends - 1], _SENTENCE_ENDS)
        ),
        "repeated_line_share": lines.repetition(span_hashes(chars.codes, starts, ends))[
            0
        ],
    }
