"""Projections that plain ``select`` and ``drop`` do not cover."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from monthwise.functions.text import quoted

_EXTRA_PREFIX = "_further_"


def select_or_null(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({quoted(field.name) if field.name in existing_cols else 'NULL'} AS {field.dataType.simpleString()}) "
            f"AS {quoted(field.name)}"
            for field in StructType.fromDDL(schema)
        ]
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so that two names can be swapped. Unknown names are ignored."""
    names = [mapping.get(name, name) for name in df.columns]
    require_distinct_names(names)
    return df.toDF(*names)


def require_distinct_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, compared case-insensitively as in Spark."""
    seen: set[str] = set()
    for name in names:
        if name.lower() in seen:
            raise ValueError(f"more than one column would be called {name!r}")
        seen.add(name.lower())


def _replace(df: DataFrame, columns: Sequence[str], template: str) -> DataFrame:
    missing_cols = sorted(set(columns) - set(df.columns))
    if missing_cols:
        raise ValueError(f"no such columns: {missing_cols}")
    return df.selectExpr(
        *[
            (f"{template} AS {{0}}" if name in columns else "{0}").format(quoted(name))
            for name in df.columns
        ]
    )


def nullify_nans(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null in ``columns``. Infinite values are preserved."""
    return _replace(df, columns, "nanvl({0}, NULL)")


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and positive or negative infinity with null in ``columns``."""
    return _replace(df, columns, "IF(abs({0}) < double('inf'), {0}, NULL)")


def union_feeds(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def encode_extra_name(header: str) -> str:
    """Encode a header that no schema declares as a safe, collision-free column name for use in plans."""
    return _EXTRA_PREFIX + header.encode().hex()


def decode_extra_name(name: str) -> str:
    """Return the original header for a name produced by :func:`encode_extra_name`."""
    return bytes.fromhex(name.removeprefix(_EXTRA_PREFIX)).decode()


def list_extra_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` named by :func:`encode_extra_name`."""
    return [name for name in df.columns if name.startswith(_EXTRA_PREFIX)]


def make_unique_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return ``base_name``, adding a numeric suffix if it is already in ``existing_names`` (case-insensitive)."""
    existing_lower = {name.lower() for name in existing_names}
    candidates = [
        base_name,
        *[f"{base_name}_{suffix}" for suffix in range(2, len(existing_lower) + 2)],
    ]
    return next(name for name in candidates if name.lower() not in existing_lower)
