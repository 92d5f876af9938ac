"""NumPy utilities for ragged arrays: many short sequences concatenated into one flat array.

``offsets`` always holds the start index of each sequence, followed by the end index of the last.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_AT_ONCE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values, so that each output bit depends on every input bit."""
    mixed = values * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values by repeatedly doubling the window size."""
    hashes = values.astype(np.uint64, copy=False)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_GOLDEN_GAMMA, current_width, 1 << 64))
            + hashes[step:]
        )
        current_width += step
    return mix64(hashes)


def window_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    keys = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & _LOW_32_MASK).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence sizes to offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence id of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sequence_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the sequence id at each of ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``left``/``right`` pair in place. ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


class AnchoredRuns(NamedTuple):
    """Array spans from ``start`` to ``end``, each with its sequence id and its anchor's position and hash."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_start: np.ndarray
    anchor: np.ndarray


def anchored_runs(
    values: np.ndarray, offsets: np.ndarray, width: int, anchor_width: int
) -> AnchoredRuns:
    """Group consecutive sliding windows of ``width`` values into runs that share an anchor.

    A window's anchor is its minimizer: the span of ``anchor_width`` values with the lowest hash. Equal
    windows have equal anchors regardless of position (Schleimer et al., "Winnowing", 2003). Every
    window contained in a single sequence belongs to exactly one run.
    """
    n_windows = len(values) - width + 1
    change_chunks = [np.empty(0, np.int64)]
    position_chunks = [np.empty(0, np.int64)]
    hash_chunks = [np.empty(0, np.uint64)]
    prev_minimizer = -1
    for chunk_start in range(0, n_windows, _WINDOWS_AT_ONCE):
        hashes = window_hashes(
            values[chunk_start : chunk_start + _WINDOWS_AT_ONCE + width - 1],
            anchor_width,
        )
        minimizers = window_minimizers(hashes, width - anchor_width + 1)
        change_indices = run_offsets(minimizers)[
            int(minimizers[0] + chunk_start == prev_minimizer) : -1
        ]
        prev_minimizer = minimizers[-1] + chunk_start
        change_chunks.append(change_indices + chunk_start)
        position_chunks.append(minimizers[change_indices] + chunk_start)
        hash_chunks.append(hashes[minimizers[change_indices]])
    change_points = np.concatenate(change_chunks)
    start = np.sort(np.concatenate((change_points, offsets[offsets < n_windows])))
    seq_ids = sequence_ids_at(offsets, start)
    end = np.minimum(np.append(start, n_windows)[1:] + width - 1, offsets[seq_ids + 1])
    has_full_window = end - start >= width
    run_ids = sequence_ids_at(change_points, start[has_full_window])
    anchor_start = np.concatenate(position_chunks)[run_ids]
    anchor = np.concatenate(hash_chunks)[run_ids]
    return AnchoredRuns(
        seq_ids[has_full_window],
        start[has_full_window],
        end[has_full_window],
        anchor_start,
        anchor,
    )
