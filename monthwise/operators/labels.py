"""Operators that name series from a code-to-label lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.execution import materialize
from monthwise.operators.aggregates import keep_last
from monthwise.operators.filters import keep_values, require_values
from monthwise.operators.joins import enrich, enrich_skew_aware


def read_lookup(labels: DataFrame, feed: str) -> DataFrame:
    """Return a feed's lookup table with one row per ``series_code``: its highest ``entry_id``, that entry's
    ``series_label``, and ``n_entries``."""
    entries = require_values(keep_values(labels, "feed", [feed]), ["series_code"]).drop(
        "feed"
    )
    return keep_last(
        entries, ["series_code"], ["entry_id"], F.expr("count(*) AS n_entries")
    )


def relabel_series(
    df: DataFrame, lookup: DataFrame, code_col: str = "series_code"
) -> DataFrame:
    """Add ``series_name`` by looking up the label for ``code_col``, falling back to the code itself."""
    labelled = enrich(
        df,
        lookup.select(F.col("series_code").alias(code_col), "series_label"),
        [code_col],
    )
    return labelled.withColumn(
        "series_name", F.coalesce("series_label", code_col)
    ).drop("series_label")


def flag_duplicate_names(
    series: DataFrame, scope: Sequence[str], name_col: str, split: bool = True
) -> DataFrame:
    """Add ``name_shared``, which is true if ``name_col`` is duplicated within the scope, ignoring case.

    The default aggregates and joins, which is safe for skewed names. When all scopes are small,
    pass ``split=False`` to use a cheaper window.
    """
    keys = [*scope, "_folded"]
    lowercased = series.withColumn("_folded", F.lower(name_col))
    if split:
        # Materialize the duplicate names so that the planner sees how few there are before shuffling the series.
        duplicate_names = materialize(
            lowercased.groupBy(*keys)
            .agg(F.expr("count(*) AS _uses"))
            .filter("_uses > 1")
        )
        with_counts = enrich_skew_aware(lowercased, duplicate_names, keys)
    else:
        with_counts = lowercased.withColumn(
            "_uses", F.count("*").over(Window.partitionBy(*keys))
        )
    return with_counts.withColumn(
        "name_shared", F.expr("coalesce(_uses > 1, false)")
    ).drop("_folded", "_uses")


def assign_column_names(
    series: DataFrame,
    scope: Sequence[str],
    code_col: str,
    reserved_name: str,
    split: bool = True,
) -> DataFrame:
    """Add ``column_name``, which is ``series_name`` with collisions resolved. Expects one row per series.

    The code is appended in brackets if a name is duplicated or equals ``reserved_name``, the date column's name.
    A second pass handles names that collide with a suffixed name.
    """
    name_with_code = F.format_string("%s [%s]", "series_name", code_col)
    named = series.withColumn("column_name", F.col("series_name"))
    for _ in range(2):
        has_collision = F.col("name_shared") | (
            F.lower("column_name") == reserved_name.lower()
        )
        flagged = flag_duplicate_names(named, scope, "column_name", split)
        named = flagged.withColumn(
            "column_name",
            F.when(has_collision, name_with_code).otherwise(F.col("column_name")),
        )
    return named.drop("name_shared")
