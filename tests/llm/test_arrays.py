from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.llm import arrays
from monthwise.llm.characters import words
from tests.llm.texts import find_connected_components


def test_runs_cover_each_window_once_and_equal_windows_share_anchor(monkeypatch):
    monkeypatch.setattr(arrays, "_WINDOWS_AT_ONCE", 37)
    sizes = [0, 5, 6, 400, 0, 0, 7, 300, 3]
    values = np.random.default_rng(1).integers(3, size=sum(sizes), dtype=np.uint8)
    offsets = arrays.sizes_to_offsets(sizes)
    runs = arrays.anchored_runs(values, offsets, 6, 3)
    anchor_by_window, window_starts = {}, []
    for start, end, anchor in zip(runs.start, runs.end, runs.anchor, strict=True):
        for pos in range(start, end - 5):
            assert (
                anchor_by_window.setdefault(values[pos : pos + 6].tobytes(), anchor)
                == anchor
            )
            window_starts.append(pos)
    assert window_starts == [
        pos
        for offset, size in zip(offsets, sizes, strict=False)
        for pos in range(offset, offset + size - 5)
    ]

    monkeypatch.undo()
    assert all(map(np.array_equal, runs, arrays.anchored_runs(values, offsets, 6, 3)))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_union_sets_matches_connected_components(edges):
    roots = np.arange(20)
    arrays.union_sets(roots, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == find_connected_components(range(20), edges)


def test_word_hashes_are_independent_of_case_position_and_batch():
    first = words(pa.array(["Été, “deux” 3x", "", "日本 a"]))
    second = words(pa.array(["deux ÉTÉ 本"]))
    assert first.bounds.tolist() == [0, 3, 3, 6]
    assert (first.starts[:3].tolist(), first.ends[:3].tolist()) == (
        [0, 6, 12],
        [3, 10, 14],
    )
    assert first.hashes[[1, 0, 4]].tolist() == second.hashes.tolist()
    assert len(set(first.hashes)) == 6
