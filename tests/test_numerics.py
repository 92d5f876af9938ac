"""Test the numeric operators against brute-force NumPy reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.execution import small_frame
from monthwise.operators import correlation
from monthwise.operators.clustering import kmeans
from monthwise.operators.components import connected_components
from monthwise.operators.kernels import lowest_linked
from monthwise.operators.regression import fit_least_squares
from monthwise.operators.smoothing import holt_smoothing
from tests.comparing import assert_rows


def make_correlated_series(num_series: int, length: int, seed: int) -> np.ndarray:
    """Generate scaled, shifted and noisy copies of a few random walks, so many correlations lie near 0.95."""
    rng = np.random.default_rng(seed)
    walks = rng.standard_normal((6, length)).cumsum(axis=1)
    noisy_walks = walks[rng.integers(6, size=num_series)] + 0.35 * rng.standard_normal(
        (num_series, length)
    )
    return noisy_walks * rng.uniform(-9, 9, (num_series, 1)) + 1000


def make_series_df(spark, series: np.ndarray):
    rows = [
        ("sheet", index, amounts)
        for index, amounts in enumerate([*series.tolist(), [3.0] * series.shape[1]])
    ]
    return small_frame(spark, rows, "scope string, id bigint, amounts array<double>")


def find_component_roots_brute_force(edges) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return {node: root for node, root in roots.items() if node != root}


def test_tiling_finds_exact_correlated_pairs_and_components(tight):
    series = make_correlated_series(120, 12, seed=1)
    corr = np.corrcoef(series)
    pairs = [(int(a), int(b)) for a, b in np.argwhere(np.triu(np.abs(corr) >= 0.95, 1))]
    assert 100 < len(pairs) < 1500
    df = make_series_df(tight, series)
    assert_rows(
        correlation.find_correlated_pairs(df, ["scope"], "id", 0.95),
        [("sheet", a, b, corr[a, b]) for a, b in pairs],
    )
    leaders_df = correlation.find_correlation_leaders(df, ["scope"], "id", 0.95)
    assert_rows(
        leaders_df.drop("scope"), find_component_roots_brute_force(pairs).items()
    )


def test_many_duplicate_series_share_one_correlation_leader(spark):
    rising = "array(1D, 2D, 4D, 8D)"
    similar = "array(1D, 2D, 4D, 8.1D)"
    unrelated = "array(5D, 0D, 5D, 1D)"
    amounts_expr = f"CASE id WHEN 0 THEN {similar} WHEN 1 THEN {unrelated} ELSE {rising} END AS amounts"
    leaders_df = correlation.find_correlation_leaders(
        spark.range(50_000).selectExpr("1 AS scope", "id", amounts_expr),
        ["scope"],
        "id",
        0.95,
    )
    assert_rows(leaders_df.groupBy("leader").count(), [(0, 49_998)])


def test_distant_tile_pairs_are_pruned(tight):
    tiled_df, pairs_df = correlation._partition_into_tiles(
        make_series_df(tight, make_correlated_series(200, 24, seed=2)),
        ["scope"],
        "id",
        0.32,
    )
    num_tiles = tiled_df.select("tile").distinct().count()
    assert pairs_df.count() < 0.5 * num_tiles * (num_tiles + 1) / 2


def test_candidate_tile_pair_fraction_decreases_with_more_independent_series(tight):
    fractions = []
    for num_series in (108, 972):
        walks = (
            np.random.default_rng(2).standard_normal((num_series, 24)).cumsum(axis=1)
        )
        tiled_df, pairs_df = correlation._partition_into_tiles(
            make_series_df(tight, walks), ["scope"], "id", 0.32
        )
        num_tiles = tiled_df.select("tile").distinct().count()
        fractions.append(pairs_df.count() / (num_tiles * (num_tiles + 1) / 2))
    assert fractions[1] < 0.6 * fractions[0]


def test_approx_positive_correlations_have_high_recall_and_no_false_positives(spark):
    series = make_correlated_series(300, 36, seed=3)
    corr = np.corrcoef(series)
    expected = {(a, b) for a, b in np.argwhere(np.triu(corr >= 0.95, 1))}
    actual = correlation.approx_correlated_pairs(
        make_series_df(spark, series), "id", 0.95
    ).collect()
    assert {(a, b) for a, b, _ in actual} <= expected
    assert 0.99 * len(expected) <= len(actual) <= len(expected)
    assert [value for _, _, value in actual] == pytest.approx(
        [corr[a, b] for a, b, _ in actual]
    )


def test_connected_components_resolve_long_chains(frame):
    nodes = random.Random(4).sample(range(1000), 60)
    edges = [
        (max(pair), min(pair))
        for chain in (nodes[:45], nodes[45:])
        for pair in zip(chain, chain[1:], strict=False)
    ]
    expected = find_component_roots_brute_force(edges)
    assert_rows(
        connected_components(frame(edges, "node long, leader long"), []),
        expected.items(),
    )
    assert (
        dict(zip(*lowest_linked(*np.array(edges).T, np.eye(len(edges))), strict=True))
        == expected
    )


def test_least_squares_fits_each_group_and_returns_null_when_rank_deficient(frame):
    points = np.random.default_rng(5).standard_normal((40, 4)) + [0, 100, -5, 3]
    rows = [("good", *point) for point in points.tolist()]
    rows += [("collinear", a, 0.1 * a + 7, c, y) for a, _, c, y in points.tolist()] + [
        ("short", 1.0, 2.0, 3.0, 4.0)
    ]
    fits_df = fit_least_squares(
        frame(rows, "key string, a double, b double, c double, y double"),
        ["key"],
        "y",
        ["a", "b", "c"],
    )
    coefficients, rss, *_ = np.linalg.lstsq(
        np.c_[np.ones(40), points[:, :3]], points[:, 3]
    )
    assert_rows(
        fits_df.select(
            "key", "intercept", "slope_a", "slope_b", "slope_c", "residual_variance"
        ),
        [
            ("good", *coefficients.tolist(), rss.item() / 40),
            ("collinear", *[None] * 5),
            ("short", *[None] * 5),
        ],
    )


@pytest.mark.parametrize(("distinct", "used"), [(1, 1), (2, 2), (4, 4), (5, 4)])
def test_kmeans_cluster_count_is_min_of_k_and_distinct_points(frame, distinct, used):
    values = [0.1] * 30 + [10.0 * step for step in range(1, distinct)]
    points_df = frame(
        [(index, [value, 1.0], value) for index, value in enumerate(values)],
        "id int, v array<double>, s double",
    )
    assert (
        kmeans(points_df, "id", "v", "s", 4)
        .agg(F.count_distinct("cluster_no"))
        .first()[0]
        == used
    )


def test_kmeans_raises_when_not_converged(frame):
    points_df = frame(
        [(n, [float(n**3)], float(n % 7)) for n in range(40)],
        "id int, v array<double>, s double",
    )
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans(points_df, "id", "v", "s", 3, max_steps=1)


def test_holt_smoothing_propagates_state_through_long_series(frame):
    rows, expected = [], []
    for key, length in (("long", 200), ("one run", 64), ("single", 1)):
        values = random.Random(length).choices(range(100), k=length)
        level, trend = values[0], 0.0
        for step, value in enumerate(values):
            new_level = 0.3 * value + 0.7 * (level + trend)
            level, trend = new_level, 0.1 * (new_level - level) + 0.9 * trend
            rows.append((key, step, value))
            expected.append((key, step, value, level, trend))
    assert_rows(
        holt_smoothing(
            frame(rows[::-1], "k string, t int, v int"), ["k"], "t", "v", 0.3, 0.1
        ),
        expected,
    )
