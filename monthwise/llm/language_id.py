"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
bit-sliced, with one bit per language in every cell, so the AND of an n-gram's cells is the bitmask
of all languages that contain it. A text is assigned the language whose bit is set most often, after
correcting for the filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.arrays import sequence_ids, window_hashes
from monthwise.llm.characters import LETTER, characters
from monthwise.llm.corpus import (
    Columns,
    annotate,
    column,
    limit_arrow_batches,
    iter_slices,
    sanitize_text,
)
from monthwise.llm.grouping import stored

UNDETERMINED = "und"

_NUM_PROBES = 2
_SLOTS_PER_NGRAM = 16
_MASK_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language ``n`` uses bit ``n % 8`` of the cells in ``planes[n // 8]``."""

    languages: list[str]
    orders: tuple[int, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls,
        ngrams: dict[str, np.ndarray],
        orders: Sequence[int],
        cells: int | None = None,
    ) -> LanguageFilters:
        """Build filters with at least ``cells`` cells from each language's n-gram hashes."""
        languages = sorted(ngrams)
        cells = (
            1
            << (
                cells or _SLOTS_PER_NGRAM * max(map(len, ngrams.values()), default=1)
            ).bit_length()
        )
        planes = np.zeros((len(languages) // 8 + 1, cells), np.uint8)
        false_positive_rates = []
        for index, language in enumerate(languages):
            occupied_cells = np.unique(_probe_indices(ngrams[language], cells))
            planes[index // 8, occupied_cells] |= 1 << index % 8
            false_positive_rates.append((len(occupied_cells) / cells) ** _NUM_PROBES)
        return cls(languages, tuple(orders), planes, np.array(false_positive_rates))

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated fraction of each text's n-grams found in each language, and its n-gram count."""
        mask_counts = np.zeros((len(self.planes), len(texts) * 256), np.int64)
        for row_ids, hashes in _hash_ngrams(texts, self.orders):
            cells = _probe_indices(hashes, self.planes.shape[1])
            for counts, plane in zip(mask_counts, self.planes, strict=True):
                counts += np.bincount(
                    row_ids * 256 + np.bitwise_and.reduce(plane.take(cells)),
                    minlength=len(counts),
                )
        mask_counts = mask_counts.reshape(len(self.planes), len(texts), 256)
        totals = mask_counts[0].sum(axis=1)
        hit_rates = (
            np.hstack(mask_counts @ _MASK_BITS)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        ), totals

    def predict(self, texts: pa.Array) -> Columns:
        """Return the highest-scoring language for each text, and its score."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores, totals = self.shares(texts)
        best_indices = np.where(totals > 0, scores.argmax(axis=1), len(self.languages))
        return pa.array([*self.languages, UNDETERMINED]).take(best_indices), scores.max(
            axis=1
        ).clip(0, 1)


def train_language_filters(
    docs: DataFrame,
    label: str = "lang",
    text: str = "text",
    orders: Sequence[int] = (1, 3, 5),
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.15,
    max_languages: int = 512,
) -> LanguageFilters:
    """Build the filters from the n-gram counts of all labelled texts. Rows with a null label are ignored.

    An n-gram is added to a language's filter if its frequency in that language is at least ``min_rate``
    and at least ``min_relative_rate`` times its frequency in any other language. The first condition
    limits a filter to ``1 / min_rate`` entries for any corpus. The second prevents quotations and label
    noise from adding every n-gram to every filter.

    Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    if 1 not in orders:
        raise ValueError(
            "the orders must include 1, so that every text with a letter has an n-gram"
        )
    limit_arrow_batches(docs.sparkSession)
    labelled = docs.select(
        column(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, orders), "lang string, ngram long, count long"
    )
    counts = stored(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    )
    totals = stored(counts.groupBy("lang").agg(F.sum("count").alias("total")))
    if totals.count() > max_languages:
        raise ValueError(f"{label} has more than {max_languages} different values")

    rate = F.col("count") / F.col("total")
    frequent_ngrams = counts.join(F.broadcast(totals), "lang").filter(rate >= min_rate)
    with_top_rate = frequent_ngrams.withColumn(
        "top_rate", F.max(rate).over(Window.partitionBy("ngram"))
    )
    selected_ngrams = with_top_rate.filter(
        rate >= min_relative_rate * F.col("top_rate")
    )
    ngrams_by_lang = (
        selected_ngrams.groupBy("lang")
        .agg(F.collect_list("ngram").alias("ngrams"))
        .toArrow()
    )
    hashes = [
        ngrams.values.to_numpy().view(np.uint64) for ngrams in ngrams_by_lang["ngrams"]
    ]
    return LanguageFilters.of(
        dict(zip(ngrams_by_lang["lang"].to_pylist(), hashes, strict=True)), orders
    )


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the fraction of the text's n-grams found in that language.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the filters
    contain no languages. Ties are broken by language name. Uses only the text column and needs no shuffle.
    """
    return annotate(
        docs,
        filters.predict,
        "lang_pred string, lang_score double",
        sanitize_text(text),
    )


def _hash_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the row index and hash of every n-gram of the lowercased, space-padded words."""
    chars = characters(pc.utf8_lower(texts))
    is_letter = np.append(False, chars.kinds >= LETTER)
    codes = np.where(is_letter, np.append(np.uint32(0), chars.codes), ord(" ")).astype(
        np.uint64
    )
    row_ids = sequence_ids(chars.bounds)
    for order in orders:
        hashes = window_hashes(codes, order)
        # Spaces are only allowed at the ends of an n-gram, so it never crosses a word or text boundary.
        is_valid = (
            is_letter if order == 1 else (is_letter[:-1] | is_letter[1:])[: len(hashes)]
        )
        for offset in range(1, order - 1):
            is_valid = is_valid & is_letter[offset : offset + len(hashes)]
        starts = np.flatnonzero(is_valid)
        yield row_ids.take(starts), hashes.take(starts)


def _probe_indices(hashes: np.ndarray, cells: int) -> np.ndarray:
    """Return the cell indices for each hash, one row per probe. ``cells`` must be a power of two."""
    return np.stack(
        [
            (hashes >> np.uint64(32 * probe)).view(np.int64) & (cells - 1)
            for probe in range(_NUM_PROBES)
        ]
    )


def _count_ngrams(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            partial_counts = [
                np.unique(hashes, return_counts=True)
                for rows in iter_slices(texts)
                for _, hashes in _hash_ngrams(texts[rows], orders)
            ]
            hashes, counts = map(np.concatenate, zip(*partial_counts, strict=True))
            unique_hashes, inverse = np.unique(
                hashes.view(np.int64), return_inverse=True
            )
            totals = np.bincount(inverse, counts).astype(np.int64)
            yield pa.record_batch(
                [pa.repeat(language, len(totals)), unique_hashes, totals],
                ["lang", "ngram", "count"],
            )
