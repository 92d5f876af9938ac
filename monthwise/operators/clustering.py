"""Deterministic k-means clustering.

MLlib initializes k-means from a sample, so its clusters depend on partitioning. Here Lloyd's
algorithm starts from equal-sized quantile bands of a score column. The same input always produces
the same clusters, and they are never worse than the initial bands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.execution import materialize
from monthwise.operators.windows import number_rows

Centroids = dict[int, list[float]]

# Round centroids to this many significant digits when assigning points, so summation order does not affect the result.
_DIGITS = 10
_DISTANCE_TOLERANCE = 1e-7


def kmeans(
    points: DataFrame,
    id_col: str,
    vector_col: str,
    score_col: str,
    k: int,
    tolerance: float = 0.02,
    max_steps: int = 200,
) -> DataFrame:
    """Add a zero-based ``cluster_no`` and the ``distance`` from ``vector_col`` to its cluster's centroid.

    Converges once the fraction of points closer to another centroid is at most ``tolerance``, and raises
    ``RuntimeError`` if that takes more than ``max_steps`` iterations. All ``k`` clusters are used if there
    are at least ``k`` distinct points. Each iteration is one aggregation that returns ``k`` centroids.
    """
    ranked = number_rows(
        points.withColumn("_all", F.lit(0)),
        ["_all"],
        [score_col, id_col],
        "_rank",
        "_total",
        split=True,
    )
    banded = materialize(ranked.select(*points.columns, _band(k).alias("_band")))

    assignment = F.col("_band")
    centroids, _ = _update_centroids(banded, vector_col, assignment, assignment)
    for _ in range(max_steps if centroids else 0):
        seeds = (
            _reseed_empty_cluster(banded, vector_col, centroids, k)
            if len(centroids) < k
            else centroids
        )
        new_assignment = _nearest_centroid(vector_col, seeds)["cluster_no"]
        new_centroids, reassigned_fraction = _update_centroids(
            banded, vector_col, new_assignment, assignment
        )
        if reassigned_fraction <= tolerance and len(seeds) == len(centroids):
            break
        assignment = new_assignment
        centroids = new_centroids
    else:
        if centroids:
            raise RuntimeError(f"the clusters have not settled after {max_steps} steps")

    centroid_expr = f"map_from_entries({_centroids_sql(centroids, 17)})[cluster_no]"
    clustered = banded.withColumn("cluster_no", assignment).drop("_band")
    return clustered.withColumn(
        "distance", F.expr(_distance_sql(vector_col, centroid_expr))
    )


def _band(k: int) -> Column:
    """Assign rows to ``k`` bands by rank, like a zero-based ``ntile``: sizes differ by at most one, larger bands first."""
    base_size = f"(_total div {k})"
    remainder = f"pmod(_total, {k})"
    return F.expr(
        f"int(greatest((_rank - 1) div ({base_size} + 1), (_rank - 1 - {remainder}) div nullif({base_size}, 0)))"
    )


def _centroids_sql(centroids: Centroids, digits: int) -> str:
    entries = [
        f"struct({cluster_no}, array({', '.join(repr(f'{value:.{digits}g}') for value in centroid)}))"
        for cluster_no, centroid in centroids.items()
    ]
    return f"CAST(array({', '.join(entries)}) AS array<struct<cluster_no int, centre array<double>>>)"


def _distance_sql(vector_col: str, centroid_expr: str) -> str:
    return f"sqrt(aggregate(zip_with({vector_col}, {centroid_expr}, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap))"


def _nearest_centroid(vector_col: str, centroids: Centroids) -> Column:
    """Return a struct of the ``distance`` to the nearest centroid and its ``cluster_no``."""
    candidate_expr = f"struct({_distance_sql(vector_col, 'option.centre')} AS distance, option.cluster_no AS cluster_no)"
    return F.expr(
        f"array_min(transform({_centroids_sql(centroids, _DIGITS)}, option -> {candidate_expr}))"
    )


def _update_centroids(
    points: DataFrame, vector_col: str, assignment: Column, prev_assignment: Column
) -> tuple[Centroids, float]:
    """Return the centroid of each non-empty cluster and the fraction of points that changed cluster."""
    assigned = points.select(
        vector_col, assignment.alias("cluster_no"), prev_assignment.alias("before")
    )
    stats = (
        assigned.selectExpr(
            "cluster_no", "cluster_no != before AS moved", f"posexplode({vector_col})"
        )
        .groupBy("cluster_no", "pos")
        .agg(
            F.expr("avg(col) AS mean"),
            F.expr("count(*) AS n"),
            F.expr("count_if(moved) AS moved"),
        )
        .collect()
    )
    centroids: Centroids = {}
    for row in sorted(stats):
        centroids.setdefault(row.cluster_no, []).append(row.mean)
    return centroids, sum(row.moved for row in stats) / max(
        sum(row.n for row in stats), 1
    )


def _reseed_empty_cluster(
    points: DataFrame, vector_col: str, centroids: Centroids, k: int
) -> Centroids:
    """Reseed one empty cluster at the point farthest from its nearest centroid, unless that distance is negligible."""
    ((distance, farthest),) = points.agg(
        F.max(
            F.struct(_nearest_centroid(vector_col, centroids)["distance"], vector_col)
        )
    ).first()
    if distance <= _DISTANCE_TOLERANCE * max(1.0, *map(abs, farthest)):
        return centroids
    return {**centroids, min(set(range(k)) - set(centroids)): farthest}
