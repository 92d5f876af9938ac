"""Find highly correlated series, using a spatial tree to prune candidate pairs.

If two centered, unit-length series have an absolute correlation of at least ``t``, one is within
``sqrt(2 - 2t)`` of the other or of its negation, and so are their leading discrete cosine transform
(DCT) coefficients (Zhu and Shasha, "StatStream", 2002). The series are recursively partitioned along
their highest-variance coefficient into tiles of bounded size. At each level, only pairs of bounding
boxes within that distance, directly or with one negated, are refined. Each remaining pair of tiles
takes one matrix multiplication. No pair is missed, and the fraction of pairs compared falls as the
number of series grows, unless the leading coefficients do not separate them, as with pure noise.

Inputs have one row per series, with an ``amounts`` array of finite values and equal length within a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthwise.execution import materialize
from monthwise.operators.components import connected_components
from monthwise.operators.joins import enrich, enrich_required
from monthwise.operators.kernels import linked_pairs, lowest_linked, unit_rows
from monthwise.operators.windows import number_rows
from monthwise.settings import HOT_GROUP_ROWS, TILE_SERIES, get_task_count

_NUM_COEFFICIENTS = 8
_FAN_OUT = 3
_MIN_HASH_BITS = 3
_SERIES_PER_BUCKET = 512

Summary = Callable[[np.ndarray, np.ndarray, np.ndarray], Sequence[np.ndarray]]


def find_correlated_pairs(
    series: DataFrame, group_keys: Sequence[str], id_col: str, threshold: float
) -> DataFrame:
    """Return every pair within a group whose absolute ``correlation`` is at least ``threshold``.

    ``id_col`` identifies a series within its group; ``series_a`` is the lower id. Constant series are excluded.
    """
    return _pairs(_with_empty_prior_buckets(series), group_keys, id_col, threshold)


def find_correlation_leaders(
    series: DataFrame, group_keys: Sequence[str], id_col: str, threshold: float
) -> DataFrame:
    """Map each series (``node``) to the lowest id (``leader``) in its connected component of correlated pairs.

    Leaders have no row of their own. Identical series are deduplicated before comparison, and each tile
    pair yields at most one edge per series, so a large set of duplicates never expands into all its pairs.
    """
    non_constant = _drop_constant_series(series)
    deduped = materialize(
        non_constant.groupBy(*group_keys, "amounts").agg(F.min(id_col).alias("leader"))
    )
    duplicate_edges = enrich(
        non_constant, deduped, [*group_keys, "amounts"]
    ).selectExpr(*group_keys, f"{id_col} AS node", "leader")
    candidates = _with_empty_prior_buckets(deduped)
    edges = _compare_tiles(
        candidates,
        group_keys,
        "leader",
        threshold,
        lowest_linked,
        "node long, leader long",
    )
    return connected_components(
        edges.unionByName(duplicate_edges.where("node != leader")), group_keys
    )


def approx_correlated_pairs(
    series: DataFrame, id_col: str, threshold: float, miss_rate: float = 0.001
) -> DataFrame:
    """Find pairs with a positive ``correlation`` of at least ``threshold`` in inputs too large for an exact search.

    Series are bucketed into several tables by random-hyperplane locality-sensitive hashing (Charikar, 2002)
    and compared exactly within each bucket. The bucket count scales with the number of series, and a
    pair is only emitted from the first bucket it shares. There are no false positives, and even a pair
    exactly at the threshold is missed with probability at most ``miss_rate``.
    """
    series = materialize(_drop_constant_series(series).select(id_col, "amounts"))
    num_bits = max(_MIN_HASH_BITS, (series.count() // _SERIES_PER_BUCKET).bit_length())
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_tables = (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )

    @F.pandas_udf("array<bigint>")
    def compute_lsh_buckets(amounts: pd.Series) -> pd.Series:
        unit_vectors = unit_rows(amounts)
        hyperplanes = np.random.default_rng(0).standard_normal(
            (unit_vectors.shape[1], num_tables * num_bits)
        )
        sign_bits = (unit_vectors @ hyperplanes > 0).reshape(-1, num_tables, num_bits)
        return pd.Series(
            list(
                sign_bits @ (1 << np.arange(num_bits))
                + (np.arange(num_tables) << num_bits)
            )
        )

    hashed = series.withColumn("buckets", compute_lsh_buckets("amounts")).select(
        "*", F.posexplode_outer("buckets")
    )
    bucketed = hashed.selectExpr(
        id_col, "amounts", "col AS bucket", "slice(buckets, 1, pos) AS met_in"
    )
    return (
        _pairs(bucketed, ["bucket"], id_col, threshold)
        .where("correlation > 0")
        .drop("bucket")
    )


def _drop_constant_series(series: DataFrame) -> DataFrame:
    return series.where("array_min(amounts) < array_max(amounts)")


def _with_empty_prior_buckets(series: DataFrame) -> DataFrame:
    return series.withColumn("met_in", F.array().cast("array<bigint>"))


def _pairs(
    series: DataFrame, group_keys: Sequence[str], id_col: str, threshold: float
) -> DataFrame:
    id_type = series.schema[id_col].dataType.simpleString()
    pairs = _compare_tiles(
        series,
        group_keys,
        id_col,
        threshold,
        linked_pairs,
        f"a {id_type}, b {id_type}, correlation double",
    )
    return pairs.selectExpr(
        *group_keys,
        "least(a, b) AS series_a",
        "greatest(a, b) AS series_b",
        "correlation",
    )


def _with_signature(series: DataFrame) -> DataFrame:
    """Add ``signature``: the leading DCT coefficients of each series, negated if the first is negative."""

    @F.pandas_udf("array<double>")
    def compute_signature(amounts: pd.Series) -> pd.Series:
        coefficients = np.zeros((len(amounts), _NUM_COEFFICIENTS))
        for length, row_indices in amounts.groupby(amounts.map(len)).indices.items():
            frequencies = np.arange(1, min(_NUM_COEFFICIENTS + 1, length))
            basis = np.cos(
                np.outer(np.arange(length) + 0.5, frequencies) * np.pi / length
            ) * np.sqrt(2 / length)
            coefficients[row_indices, : len(frequencies)] = (
                unit_rows(amounts.iloc[row_indices]) @ basis
            )
        return pd.Series(
            list(np.where(coefficients[:, :1] < 0, -coefficients, coefficients))
        )

    return series.withColumn("signature", compute_signature("amounts"))


def _compute_bounding_boxes(tiled: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each tile's ``size``, its ``low`` and ``high`` bounds, and its highest-variance ``axis``."""

    def build_axis_array(template: str) -> str:
        return f"array({', '.join(template.format(axis) for axis in range(_NUM_COEFFICIENTS))})"

    return materialize(
        tiled.groupBy(*group_keys, "tile").agg(
            F.expr("count(*) AS size"),
            F.expr(f"{build_axis_array('min(signature[{0}])')} AS low"),
            F.expr(f"{build_axis_array('max(signature[{0}])')} AS high"),
            F.expr(
                f"array_max({build_axis_array('struct(var_pop(signature[{0}]), {0} AS axis)')}).axis AS axis"
            ),
        )
    )


def _filter_pairs_within_radius(
    pairs: DataFrame, boxes: DataFrame, group_keys: Sequence[str], radius: float
) -> DataFrame:
    """Keep the ``(tile, other)`` pairs whose bounding boxes are within ``radius``, directly or with one negated."""

    def build_squared_distance(template: str) -> str:
        return " + ".join(
            f"pow(greatest({template.format(axis)}, 0D), 2)"
            for axis in range(_NUM_COEFFICIENTS)
        )

    direct_sql = build_squared_distance(
        "low[{0}] - other_high[{0}], other_low[{0}] - high[{0}]"
    )
    negated_sql = build_squared_distance(
        "low[{0}] + other_low[{0}], -other_high[{0}] - high[{0}]"
    )
    other_boxes = boxes.selectExpr(
        *group_keys, "tile AS other", "low AS other_low", "high AS other_high"
    )
    with_boxes = enrich_required(
        enrich_required(pairs, boxes, [*group_keys, "tile"]),
        other_boxes,
        [*group_keys, "other"],
    )
    return with_boxes.where(
        F.expr(f"least({direct_sql}, {negated_sql})") <= radius**2
    ).select(*group_keys, "tile", "other")


def _partition_into_tiles(
    series: DataFrame, group_keys: Sequence[str], id_col: str, radius: float
) -> tuple[DataFrame, DataFrame]:
    """Return the series with their ``tile``, and the pairs ``tile <= other`` that may contain series within ``radius``."""
    spark = series.sparkSession
    max_tile_size = TILE_SERIES.get(spark)
    tile_keys = [*group_keys, "tile"]
    tiled = materialize(
        _with_signature(_drop_constant_series(series)).withColumn("tile", F.expr("0L"))
    )
    boxes = _compute_bounding_boxes(tiled, group_keys)
    pairs = boxes.selectExpr(*tile_keys, "tile AS other")
    while (largest_size := boxes.agg(F.max("size")).first()[0] or 0) > max_tile_size:
        with_split_value = enrich(
            tiled, boxes.select(*tile_keys, "size", "axis"), tile_keys
        ).withColumn("value", F.expr("signature[axis]"))
        ranked = number_rows(
            with_split_value,
            tile_keys,
            ["value", id_col],
            "place",
            split=largest_size > HOT_GROUP_ROWS.get(spark),
        )
        child_tile = f"tile * {_FAN_OUT} + (place - 1) * least({_FAN_OUT}, (size - 1) div {max_tile_size} + 1) div size"
        tiled = materialize(
            ranked.withColumn("tile", F.expr(child_tile)).select(*tiled.columns)
        )
        boxes = _compute_bounding_boxes(tiled, group_keys)

        pairs = pairs.repartition(get_task_count(spark), *tile_keys, "other")
        for side in ("tile", "other"):
            first_child = F.col(side) * _FAN_OUT
            pairs = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + (_FAN_OUT - 1)))
            )
        pairs = materialize(
            _filter_pairs_within_radius(
                pairs.where("tile <= other"), boxes, group_keys, radius
            )
        )
    return tiled.drop("signature"), pairs


def _compare_tiles(
    series: DataFrame,
    group_keys: Sequence[str],
    id_col: str,
    threshold: float,
    summarize: Summary,
    result_ddl: str,
) -> DataFrame:
    """Apply ``summarize(left_ids, right_ids, correlations)`` to each candidate tile pair, returning ``result_ddl`` rows.

    Correlations below ``threshold`` in absolute value are zeroed in that matrix. So are those of series
    that share an earlier bucket in ``met_in``, because that bucket already reports them.
    """
    radius = math.sqrt(2 - 2 * threshold) + 1e-6
    tiled, pairs = _partition_into_tiles(
        series.select(*group_keys, id_col, "amounts", "met_in"),
        group_keys,
        id_col,
        radius,
    )
    pair_members = pairs.selectExpr(
        *group_keys,
        "tile AS host",
        "other AS guest",
        "explode(array_distinct(array(tile, other))) AS member",
    )
    result_schema = StructType.fromDDL(result_ddl)
    result_cols = result_schema.names

    def compare_tile_pair(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["tile"] == pdf["host"]]
        right = pdf[pdf["tile"] == pdf["guest"]]
        correlations = np.clip(
            unit_rows(left["amounts"]) @ unit_rows(right["amounts"]).T, -1, 1
        )
        already_compared = (
            np.stack(list(left["met_in"]))[:, None] == np.stack(list(right["met_in"]))
        ).any(axis=2)
        matches = np.where(
            (np.abs(correlations) >= threshold) & ~already_compared, correlations, 0
        )
        if len(left) == len(pdf):
            # Comparing a tile with itself yields duplicate pairs and self-pairs, so keep only the upper triangle.
            matches = np.triu(matches, 1)
        values = summarize(left[id_col].to_numpy(), right[id_col].to_numpy(), matches)
        result = pd.DataFrame(dict(zip(result_cols, values, strict=True)))
        return result.assign(**{key: pdf[key].iloc[0] for key in group_keys})

    pair_keys = [*group_keys, "host", "guest"]
    return (
        enrich(
            tiled,
            pair_members.withColumnRenamed("member", "tile"),
            [*group_keys, "tile"],
        )
        .repartition(get_task_count(series.sparkSession), *pair_keys)
        .groupBy(*pair_keys)
        .applyInPandas(
            compare_tile_pair,
            StructType([*series.select(*group_keys).schema, *result_schema]),
        )
    )
