"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with component size, and no step collects a whole component in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.execution import materialize
from monthwise.operators.joins import enrich


def connected_components(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Map each node to the minimum node of its component, given edges ``(node, leader)`` with ``leader < node``.

    The minimum node itself has no output row. Each ``group_keys`` group is a separate graph.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges, group_keys):
        edges = materialize(_small_star(_large_star(edges, group_keys), group_keys))
    return edges


def _is_star_forest(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether every node has at most one leader and no leader has a leader of its own."""
    endpoints = edges.selectExpr(
        *group_keys, "stack(2, node, true, leader, false) AS (id, follows)"
    )
    node_status = endpoints.groupBy(*group_keys, "id").agg(
        F.expr("bool_or(follows) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _min_leaders(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group_keys, "node").agg(F.min("leader").alias("lowest"))


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Redirect each edge to its leader's minimum leader, if there is one."""
    next_leaders = _min_leaders(edges, group_keys).withColumnRenamed("node", "leader")
    return enrich(edges, next_leaders, [*group_keys, "leader"]).selectExpr(
        *group_keys, "node", "coalesce(lowest, leader) AS leader"
    )


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its other leaders to that node's minimum leader."""
    with_min_leader = enrich(
        edges, _min_leaders(edges, group_keys), [*group_keys, "node"]
    )
    return with_min_leader.selectExpr(
        *group_keys, "IF(leader = lowest, node, leader) AS node", "lowest AS leader"
    ).distinct()
