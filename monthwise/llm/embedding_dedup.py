"""Near-duplicate detection for embeddings, using one small-world graph index per shard.

Identical vectors are deduplicated, then hash-partitioned into shards of bounded size, so a dense
cluster is spread across all shards. A graph is built for each shard. Each pair of shards is searched
in one task, where the vectors of one shard query the graph of the other. The beam width is doubled
until a recall audit against brute force passes, and all candidates are verified in double precision.
A task returns link counts and a spanning forest, never the full list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.arrays import union_sets
from monthwise.llm.corpus import arrow_schema, column, to_record_batch
from monthwise.llm.grouping import stored
from monthwise.llm.small_world import QUERY_BATCH_SIZE, SmallWorldGraph
from monthwise.operators.components import connected_components
from monthwise.settings import get_task_count

_SHARD_SCHEMA = "width int, shard long, nodes array<binary>, copies array<long>, audited array<boolean>, vectors binary"
_GRAPH_SCHEMA = f"{_SHARD_SCHEMA}, links binary, beam int"
_SEARCH_RESULT_SCHEMA = "beam int, true_links long, found_links long, linked array<struct<node binary, leader binary, links long>>"

# Graph search runs in single precision and also traverses nodes up to this far below the threshold.
_SLACK = 0.02


@dataclass(frozen=True)
class GraphSearchConfig:
    """Settings for graph construction, search and recall audits."""

    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    min_recall: float = 0.99
    # Rows whose id is divisible by this are also compared with all rows by brute force.
    audit_every: int = 100
    # Approximate maximum number of vector components per shard, which bounds task memory.
    shard_values: int = 1 << 21
    min_shards: int = 4


class EmbeddingGroups(NamedTuple):
    """``rows`` has one row per input row. ``audits`` has each task's beam width and true and found link counts."""

    rows: DataFrame
    audits: DataFrame


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    key: str = "vec_id",
    vector: str = "embedding",
    search: GraphSearchConfig = GraphSearchConfig(),
) -> EmbeddingGroups:
    """Cluster vectors by approximate search, linking only pairs with cosine similarity of at least ``threshold``.

    The output columns are ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the lowest id in the connected component) and ``kept`` (whether the row has that id).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different dimensions are not linked to each other. Duplicate rows are linked like any
    other identical vectors. A row with a null id can be linked but is never kept.
    """
    values = column(vector).cast("array<double>")
    is_finite = F.forall(
        values, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_vector = F.when(
        is_finite & F.exists(values, lambda value: value != 0), values
    )
    vectors = embeddings.select(
        column(key).alias("vec_id"), valid_vector.alias("vector")
    )
    hash_parts = [F.xxhash64(F.lit(seed), "vector").cast("string") for seed in range(2)]
    node = F.when(
        F.col("vector").isNotNull(), F.unhex(F.md5(F.concat_ws(" ", *hash_parts)))
    )
    hashed_vectors = vectors.withColumn("node", node)
    distinct_vectors = stored(
        hashed_vectors.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("lowest_id"),
            (F.count_if(F.col("vec_id") % search.audit_every == 0) > 0).alias(
                "audited"
            ),
        )
    )
    search_results = _search_shards(distinct_vectors, threshold, search)
    linked_nodes = search_results.select(F.inline("linked"))
    link_counts = linked_nodes.groupBy("node").agg(F.sum("links").alias("links"))
    leaders = connected_components(
        linked_nodes.filter("node != leader").select("node", "leader").distinct(), []
    )

    nodes = distinct_vectors.join(link_counts, "node", "left").join(
        leaders, "node", "left"
    )
    nodes = nodes.withColumn("component", F.coalesce("leader", "node"))
    min_ids = stored(
        nodes.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    )
    groups = nodes.join(min_ids, "component").selectExpr(
        "node", "coalesce(links, 0) + copies - 1 AS n", "component_id"
    )
    component_id = F.coalesce("component_id", "vec_id")
    rows = hashed_vectors.join(groups, "node", "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
    return EmbeddingGroups(rows, search_results.drop("linked"))


def _search_shards(
    vectors: DataFrame, threshold: float, search: GraphSearchConfig
) -> DataFrame:
    """Build the graphs and search each shard against itself and all later shards. Links count for both endpoints."""
    num_tasks = get_task_count(vectors.sparkSession)
    ((num_values,),) = vectors.agg(F.sum(F.size("vector"))).collect()
    num_shards = max(
        math.ceil((num_values or 0) / search.shard_values), search.min_shards
    )
    sharded = vectors.withColumns(
        {
            "width": F.size("vector"),
            "shard": F.pmod(F.xxhash64("node"), F.lit(num_shards)),
        }
    )
    graph_schema = arrow_schema(_GRAPH_SCHEMA)

    def build_graph(rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_build_shard(rows, threshold, search)], graph_schema
        )

    by_shard = sharded.repartition(
        max(num_tasks, num_shards), "width", "shard"
    ).groupBy("width", "shard")
    graphs = stored(by_shard.applyInArrow(build_graph, _GRAPH_SCHEMA))

    targets = F.explode(F.sequence("shard", F.lit(num_shards - 1))).alias("target")
    sources = F.explode(F.sequence(F.lit(0), "shard")).alias("source")
    query_shard = F.struct(*arrow_schema(_SHARD_SCHEMA).names).alias("asking")
    join_keys = ["width", "source", "target"]
    num_partitions = max(num_tasks, num_shards * (num_shards + 1) // 2)
    left = graphs.select(
        "width", F.col("shard").alias("source"), targets, query_shard
    ).repartition(num_partitions, *join_keys)
    right = graphs.select(
        "width",
        sources,
        F.col("shard").alias("target"),
        F.struct(*graphs.columns).alias("asked"),
    )
    shard_pairs = left.join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    ).select("asking", "asked")
    return stored(
        shard_pairs.mapInArrow(
            partial(
                _search_shard_pairs,
                threshold,
                search,
                arrow_schema(_SEARCH_RESULT_SCHEMA),
            ),
            _SEARCH_RESULT_SCHEMA,
        )
    )


class _Vectors:
    """Float64 vectors, scaled by powers of two so squaring cannot overflow, and their float32 unit vectors."""

    def __init__(self, values: np.ndarray) -> None:
        self.exact = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.exact, axis=1)
        self.units = (self.exact / self.norms[:, None]).astype(np.float32)

    @classmethod
    def of(cls, shard: dict[str, Any]) -> _Vectors:
        return cls(np.frombuffer(shard["vectors"], "<f8").reshape(-1, shard["width"]))

    def cosines(
        self, rows: np.ndarray, other: _Vectors, other_rows: np.ndarray
    ) -> np.ndarray:
        products = self.exact[rows] @ other.exact[other_rows].T
        products /= np.outer(self.norms[rows], other.norms[other_rows])
        return products


def _build_shard(
    rows: pa.Table, threshold: float, search: GraphSearchConfig
) -> dict[str, Any]:
    rows = rows.sort_by("node")
    values = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    )
    graph = SmallWorldGraph.build(
        _Vectors(values).units, search.degree, search.build_beam
    )
    return {
        "width": values.shape[1],
        "shard": rows["shard"][0].as_py(),
        "nodes": rows["node"].to_pylist(),
        "copies": rows["copies"].to_pylist(),
        "audited": rows["audited"].to_pylist(),
        "vectors": values.astype("<f8").tobytes(),
        "links": graph.links(),
        "beam": _calibrate_beam_width(graph, threshold, search),
    }


def _calibrate_beam_width(
    graph: SmallWorldGraph, threshold: float, search: GraphSearchConfig
) -> int:
    """Return a beam width that reaches the target recall on synthetic queries exactly at the threshold.

    Isolated pairs are the hardest links to find, and are too rare to show up in an audit of real rows.
    """
    rng = np.random.default_rng(0)
    nodes = rng.integers(len(graph.units), size=QUERY_BATCH_SIZE)
    unit_vectors = graph.units[nodes]
    orthogonal = rng.standard_normal(unit_vectors.shape, np.float32)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    queries = threshold * unit_vectors + math.sqrt(1 - threshold**2) * orthogonal
    beam_width = search.first_beam
    rows = np.arange(len(nodes))
    while beam_width < len(graph.units):
        if (
            graph.within(queries, threshold - _SLACK, beam_width)[rows, nodes].mean()
            >= search.min_recall
        ):
            break
        beam_width *= 2
    return beam_width


class _ShardPairSearch:
    """Searches the graph of an index shard (``asked``) with the vectors of a query shard (``asking``)."""

    def __init__(
        self,
        query_shard: dict[str, Any],
        index_shard: dict[str, Any],
        threshold: float,
        search: GraphSearchConfig,
    ) -> None:
        self.asking = query_shard
        self.asked = index_shard
        self.threshold = threshold
        self.search = search
        self.queries = _Vectors.of(query_shard)
        self.indexed = _Vectors.of(index_shard)
        self.graph = SmallWorldGraph.restore(
            self.indexed.units, search.degree, index_shard["links"]
        )
        self.is_same_shard = query_shard["shard"] == index_shard["shard"]

    def _links(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the verified ``(query, node)`` index pairs for each batch of queries, excluding self-matches."""
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries[start : start + QUERY_BATCH_SIZE]
            is_candidate = self.graph.within(
                self.queries.units[batch], self.threshold - _SLACK, beam_width
            )
            candidates = np.flatnonzero(is_candidate.any(axis=0))
            verified = is_candidate[:, candidates] & (
                self.queries.cosines(batch, self.indexed, candidates) >= self.threshold
            )
            if self.is_same_shard:
                verified &= batch[:, None] != candidates
            query, node = np.nonzero(verified)
            yield batch[query], candidates[node]

    def audit(self) -> tuple[int, int, int]:
        """Return the beam width that reaches the target recall on audited rows, and the true and found link counts."""
        audited = np.flatnonzero(self.asking["audited"])

        def count_links(beam_width: int) -> int:
            return sum(len(query) for query, _ in self._links(audited, beam_width))

        beam_width, num_nodes = self.asked["beam"], len(self.graph.units)
        true_links = count_links(num_nodes)
        while (
            found_links := count_links(beam_width)
        ) < self.search.min_recall * true_links and beam_width < num_nodes:
            beam_width *= 2
        return beam_width, true_links, found_links

    def linked(self, beam_width: int) -> list[tuple[bytes, bytes, int]]:
        """Return each linked node, the lowest node of its component in this shard pair, and its linked row count."""
        node_ids = sorted({*self.asking["nodes"], *self.asked["nodes"]})
        index_by_id = {node_id: index for index, node_id in enumerate(node_ids)}
        left, right = (
            np.array([index_by_id[node_id] for node_id in shard["nodes"]])
            for shard in (self.asking, self.asked)
        )
        copies = np.zeros(len(node_ids), np.int64)
        link_counts = np.zeros(len(node_ids), np.int64)
        leaders = np.arange(len(node_ids))
        copies[left], copies[right] = self.asking["copies"], self.asked["copies"]
        for query, node in self._links(np.arange(len(left)), beam_width):
            dedup_mask = (query < node) | (not self.is_same_shard)
            src = left[query[dedup_mask]]
            dst = right[node[dedup_mask]]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            union_sets(leaders, src, dst)
        return [
            (node_ids[node], node_ids[leaders[node]], int(link_counts[node]))
            for node in np.flatnonzero(link_counts)
        ]


def _search_shard_pairs(
    threshold: float,
    search: GraphSearchConfig,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_shard, index_shard in zip(
            batch["asking"], batch["asked"], strict=True
        ):
            pair_search = _ShardPairSearch(
                query_shard.as_py(), index_shard.as_py(), threshold, search
            )
            beam_width, true_links, found_links = pair_search.audit()
            yield to_record_batch(
                [
                    [beam_width],
                    [true_links],
                    [found_links],
                    [pair_search.linked(beam_width)],
                ],
                schema,
            )
