"""A BM25 inverted index that uses block-max WAND to retrieve all items meeting a score threshold.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.arrays import sequence_ids, run_offsets

# Standard BM25 parameters: term frequency saturation and length normalisation.
_K1 = 1.2
_B = 0.75

_FILTER_SLOTS_PER_TERM = 16


def build_weighted_postings(items: DataFrame) -> DataFrame:
    """Return ``item, term, weight`` rows with the BM25 weight of each distinct term in each item's ``terms`` array.

    Statistics are computed over all rows, so an item's score does not depend on which index shard holds it.
    """
    with_length = items.withColumn("length", F.size("terms"))
    ((num_items, avg_length),) = with_length.agg(
        F.count("*"), F.avg("length")
    ).collect()
    occurrences = with_length.select("item", "length", F.explode("terms").alias("term"))
    postings = occurrences.groupBy("item", "length", "term").agg(
        F.count("*").alias("frequency")
    )
    term_stats = postings.groupBy("term").agg(F.count("frequency").alias("holders"))

    doc_freq = F.col("holders")
    term_freq = F.col("frequency")
    idf = F.log1p((num_items - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.col("length") / F.lit(avg_length))
    weight = idf * term_freq * (_K1 + 1) / (term_freq + length_norm)
    return postings.join(term_stats, "term").select(
        "item", "term", weight.alias("weight")
    )


class HashSet:
    """A set of 64-bit hashes, with ids assigned in ascending hash order."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        # Single-hash Bloom filter. Most corpus hashes occur in no item, and one lookup rejects nearly all of those.
        self.sieve = np.zeros(
            1 << (_FILTER_SLOTS_PER_TERM * len(self.hashes)).bit_length(), bool
        )
        self.sieve[self.hashes.view(np.int64) & (len(self.sieve) - 1)] = True

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and ids of the hashes that are in the set."""
        positions = np.flatnonzero(
            self.sieve.take(hashes.view(np.int64) & (len(self.sieve) - 1))
        )
        hash_ids = np.searchsorted(self.hashes[:-1], hashes[positions])
        is_member = self.hashes[hash_ids] == hashes[positions]
        return positions[is_member], hash_ids[is_member]


class InvertedIndex:
    """Posting lists sorted by item and split into blocks, each storing its last item and maximum impact.

    Scores are normalised so that one threshold suits short and long items: a query containing all of an item's
    terms scores 1. An item with more than ``norm_terms`` distinct terms scores 1 with about that many matches.
    """

    def __init__(
        self,
        item: np.ndarray,
        term: np.ndarray,
        weight: np.ndarray,
        norm_terms: int,
        block_size: int = 16,
    ) -> None:
        """Index postings from :func:`build_weighted_postings`, with hashed terms and items numbered from 0."""
        order = np.lexsort((item, term))
        self.items, weights = item[order], weight[order]
        self.terms = HashSet(term)
        _, term_ids = self.look_up(term[order])
        self.lists = run_offsets(term_ids)

        lengths = np.bincount(item, minlength=1)
        score_norms = (
            np.bincount(self.items, weights, len(lengths))
            * norm_terms
            / np.maximum(lengths, norm_terms)
        )
        self.impacts = weights / score_norms[self.items]

        block_starts = np.flatnonzero(
            (np.arange(len(order)) - self.lists[term_ids]) % block_size == 0
        )
        block_offsets = np.append(block_starts, len(order))
        self.block_of = sequence_ids(block_offsets)
        self.block_last = self.items[block_offsets[1:] - 1]
        self._find_maxima()

    def _find_maxima(self) -> None:
        self.block_max = np.maximum.reduceat(
            self.impacts, run_offsets(self.block_of)[:-1]
        )
        self.list_max = np.maximum.reduceat(self.impacts, self.lists[:-1])

    def rescale(self, thresholds: np.ndarray) -> None:
        """Divide each item's scores by its threshold, so that searching at 1 applies per-item thresholds."""
        self.impacts = self.impacts / thresholds[self.items]
        self._find_maxima()

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the hashes that are in the index."""
        return self.terms.look_up(hashes)

    def impacts_of(self, item: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each hashed term's contribution to the score of its ``item``, which must contain the term."""
        _, term = self.look_up(hashes)
        return self.impacts[
            np.searchsorted(
                sequence_ids(self.lists) << 32 | self.items, term << 32 | item
            )
        ]

    def search(
        self, query: np.ndarray, term: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, item, score)`` for all scores of at least ``threshold``, given (query id, term id) pairs."""
        pairs = np.sort(query << 32 | term)
        query, term = np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << 32)
        offsets = run_offsets(query)
        # Vectorise the first pivot search: most queries cannot reach the threshold even if all their terms match.
        for i in np.flatnonzero(
            np.add.reduceat(self.list_max[term], offsets[:-1]) >= threshold
        ):
            for item, score in self._block_max_wand(
                term[offsets[i] : offsets[i + 1]].tolist(), threshold
            ):
                yield int(query[offsets[i]]), item, score

    def _block_max_wand(
        self, terms: Sequence[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        items, impacts, offsets, list_max = map(
            memoryview, (self.items, self.impacts, self.lists, self.list_max)
        )
        block_ids, block_last, block_max = map(
            memoryview, (self.block_of, self.block_last, self.block_max)
        )
        # Each cursor is (current item, position, end of posting list, maximum impact in the list).
        cursors = sorted(
            (items[offsets[term]], offsets[term], offsets[term + 1], list_max[term])
            for term in terms
        )
        while (pivot := _find_pivot(cursors, threshold)) is not None:
            num_active = bisect_left(cursors, (pivot + 1,))
            active, cursors = cursors[:num_active], cursors[num_active:]
            positions = [
                i
                for _, start, end, _ in active
                if (i := bisect_left(items, pivot, start, end)) < end
            ]
            if sum(block_max[block_ids[i]] for i in positions) >= threshold:
                score = sum(impacts[i] for i in positions if items[i] == pivot)
                if score >= threshold:
                    yield pivot, score
                target = pivot + 1
            else:
                # No item can qualify until one of these blocks ends or the next cursor's item is reached.
                target = min(
                    [block_last[block_ids[i]] + 1 for i in positions]
                    + [cursor[0] for cursor in cursors[:1]]
                )
            for _, start, end, max_impact in active:
                if (i := bisect_left(items, target, start, end)) < end:
                    cursors.append((items[i], i, end, max_impact))
            cursors.sort()


def _find_pivot(
    cursors: list[tuple[int, int, int, float]], threshold: float
) -> int | None:
    """Return the first item at which the cursors' cumulative score upper bound reaches ``threshold``, if any."""
    upper_bound = 0.0
    for item, _, _, max_impact in cursors:
        upper_bound += max_impact
        if upper_bound >= threshold:
            return item
    return None
