"""String helpers for identifiers, join keys and paths."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: ColumnOrName) -> Column:
    """Convert an exact column name to a Column. Column inputs are returned unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def normalize_key(key: ColumnOrName, upper: bool = True) -> Column:
    """Cast a join key to string, upper-casing it by default. Whitespace and nulls are preserved."""
    text = as_column(key).cast("string")
    return F.upper(text) if upper else text


def qualify_key(key: ColumnOrName, segment: ColumnOrName, target_key: str) -> Column:
    """Append ``-<segment>`` to keys equal to ``target_key``. If the segment is null, only the dash is appended."""
    key = as_column(key)
    return F.when(
        key == target_key, F.concat_ws("", F.lit(f"{target_key}-"), segment)
    ).otherwise(key)


def route_by_path(
    path: ColumnOrName, rules: Mapping[str, str], ignore_case: bool = False
) -> Column:
    """Return the role of the first ``{substring: role}`` rule that matches ``path``, or null if none matches."""
    text = F.lower(path) if ignore_case else as_column(path)
    return F.coalesce(
        *[
            F.when(text.contains(substring.lower() if ignore_case else substring), role)
            for substring, role in rules.items()
        ]
    )


def parent_folder(path: ColumnOrName) -> Column:
    """Return the part of ``path`` before the last slash."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def path_segment(path: ColumnOrName, position: int) -> Column:
    """Return the path segment at the 1-based ``position``. Negative positions count from the end."""
    return F.split_part(path, F.lit("/"), F.lit(position))


def path_key(name: ColumnOrName) -> Column:
    """Convert ``name`` to a short key that is safe to use as a directory name on any file system.

    Names that are already short and safe are unchanged. Others become a readable slug plus a hash of the full name.
    """
    name = as_column(name)
    slug = F.regexp_replace(F.lower(F.right(name, F.lit(40))), "[^a-z0-9.-]+", "_")
    return F.when(name.rlike(r"^[a-z0-9._-]{1,120}\z"), name).otherwise(
        F.concat(slug, F.lit("_"), F.md5(name))
    )
