from __future__ import annotations

import numpy as np

from monthwise.llm.embedding_dedup import GraphSearchConfig, group_similar_embeddings
from monthwise.llm.small_world import SmallWorldGraph
from tests.comparing import assert_rows
from tests.llm.texts import find_connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(seed: int) -> np.ndarray:
    """Return a shuffled mix of random vectors, pairs around 0.9 cosine similarity, a dense cluster and duplicates."""
    rng = np.random.default_rng(seed)
    base_vectors = units(rng.standard_normal((1500, 32)))
    neighbors = base_vectors[:300] + 0.08 * rng.standard_normal((300, 32))
    dense_cluster = base_vectors[-1] + 0.03 * rng.standard_normal((400, 32))
    return rng.permutation(
        np.vstack((base_vectors, neighbors, dense_cluster, [dense_cluster[0]] * 50))
    )


def test_restored_graph_finds_neighbors_with_narrow_beam():
    rng = np.random.default_rng(0)
    vectors = units(rng.standard_normal((3000, 48))).astype(np.float32)
    graph = SmallWorldGraph.restore(
        vectors, 12, SmallWorldGraph.build(vectors, 12, 40).links()
    )
    queries = units(vectors[-200:] + 0.05 * rng.standard_normal((200, 48))).astype(
        np.float32
    )
    actual = graph.within(queries, 0.9, 32)
    expected = queries @ vectors.T >= 0.9
    assert [len(layer) for layer in graph.layers] == [3000, 250, 20]
    assert not (actual & ~expected).any() and actual.sum() >= 0.97 * expected.sum()


def test_similarity_edges_have_high_recall_and_no_false_positives(frame):
    vectors = make_clustered_vectors(1)
    true_adjacency = (units(vectors) @ units(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    rows = (
        group_similar_embeddings(frame(enumerate(vectors.tolist()), VECTORS_SCHEMA))
        .rows.orderBy("vec_id")
        .collect()
    )
    degrees = np.array([row.n_links for row in rows])
    assert (degrees <= true_adjacency.sum(axis=1)).all()
    assert (
        degrees.sum() >= 0.99 * true_adjacency.sum()
        and degrees[true_adjacency.sum(axis=1) == 1].mean() >= 0.97
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(true_adjacency).tolist()
    )
    assert all(components[row.component_id] == components[row.vec_id] for row in rows)
    assert (
        np.mean([row.component_id == components[row.vec_id] for row in rows]) >= 0.995
    )


def test_beam_widens_until_low_quality_graph_passes_recall_audit(frame):
    config = GraphSearchConfig(
        degree=3, build_beam=4, first_beam=1, audit_every=5, min_shards=2
    )
    audits = group_similar_embeddings(
        frame(enumerate(make_clustered_vectors(2).tolist()), VECTORS_SCHEMA),
        search=config,
    ).audits.collect()
    assert len(audits) == 3
    assert all(
        row.beam > 1 and row.found_links >= 0.99 * row.true_links > 0 for row in audits
    )


def test_handles_vector_and_id_edge_cases_and_transitive_matches(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        (20 + n, vector, 0, 20 + n, True) for n, vector in enumerate(invalid_vectors)
    ]
    rows += [
        (3, [1e300, 0.0], 1, 1, False),
        (2, [0.94, 0.34], 2, 1, False),
        (1, [0.77e-300, 0.64e-300], 1, 1, True),
        (4, [1.0, 0.0, 0.0], 0, 4, True),
        (5, [-1.0, 0.0], 2, 5, True),
        (5, [-1.0, 0.0], 2, 5, True),
        (None, [-1.0, 0.0], 2, 5, False),
    ]
    embeddings = frame(
        [(*row[:2], "x", "y") for row in rows],
        f"{VECTORS_SCHEMA}, node string, kept string",
    )
    assert_rows(
        group_similar_embeddings(embeddings).rows, [(row[0], *row[2:]) for row in rows]
    )


def test_empty_input_produces_no_groups(frame):
    result = group_similar_embeddings(frame([], VECTORS_SCHEMA)).rows
    assert (
        result.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result.isEmpty()
    )
