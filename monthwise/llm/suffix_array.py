"""An enhanced suffix array for short byte strings, with maximal repeat detection over its LCP interval tree.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Sentinel for the byte before the start of a string. Treated as unequal to every value, including itself.
NO_BYTE = -1


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of the suffixes ``data[start : start + length]``."""
    width = int(lengths.max(initial=0)) + 1
    order = np.argsort(lengths, kind="stable")
    suffixes = sliding_window_view(np.pad(data, (0, width)), width)[starts[order]]
    suffixes *= np.tri(width, k=-1, dtype=np.uint8)[lengths[order]]
    # Padding is indistinguishable from zero bytes, so the sort must be stable to keep the shorter suffix first on ties.
    lex_order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    order = order[lex_order]
    suffixes = suffixes[lex_order]

    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[order[1:]], lengths[order[:-1]])
    )
    return order, lcp


def find_maximal_repeats(
    lcp: np.ndarray, prev_bytes: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, low, high)`` for each maximal repeat, a prefix of the suffixes with ranks in ``[low, high)``.

    ``lcp`` holds the longest common prefix lengths and ``prev_bytes`` the byte before each suffix, both
    indexed by rank. Every LCP interval is a right-maximal repeat. It is maximal if it is also
    left-diverse, meaning its suffixes are not all preceded by the same byte.
    """
    depth = np.append(np.where(lcp >= min_length, lcp, 0), 0)
    is_left_diverse = np.zeros(len(depth), bool)
    is_left_diverse[1:-1] = (depth[1:-1] > 0) & (
        (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == NO_BYTE)
    )
    cumulative_changes = np.cumsum(is_left_diverse).tolist()

    # Skip subtrees where the preceding byte never changes, since they contain no maximal repeats.
    subtree_ids = np.cumsum(depth == 0)
    has_maximal_repeat = np.bincount(subtree_ids, is_left_diverse) > 0
    ranks = np.flatnonzero(has_maximal_repeat[subtree_ids[:-1]]) + 1

    stack = [(0, 0)]
    for rank, length in zip(ranks.tolist(), depth[ranks].tolist(), strict=True):
        low = rank - 1
        while length < stack[-1][0]:
            repeat_length, low = stack.pop()
            if cumulative_changes[rank - 1] > cumulative_changes[low]:
                yield repeat_length, low, rank
        if length > stack[-1][0]:
            stack.append((length, low))
