"""Corpus-wide deduplication of repeated line sequences, such as menus, footers and quoted blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.corpus import (
    DOCUMENT_KEYS,
    column,
    temp_column_name,
    select_documents,
    sanitize_text,
    with_findings,
)
from monthwise.llm.grouping import stored


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive lines that duplicates an earlier one.

    Occurrences are ordered by document id, then by position in the document. Windows overlap and are
    evaluated on the original input. Lines are split on ``\\n`` and must match exactly; a window of blank
    lines is never a duplicate.

    Adds ``n_lines``, ``removed_lines`` (zero-based line numbers) and ``kept_text``. A null text counts as
    one empty line and stays null. Rows with a null id or fewer than ``window`` lines are left unchanged.
    Identical input rows get the same result and are not deduplicated against each other.
    """
    if window < 1:
        raise ValueError(f"a window has at least one line, not {window}")
    windows = _hash_line_windows(select_documents(docs, key, text), window)
    location = F.struct(*DOCUMENT_KEYS, "line")
    digest_counts = windows.groupBy("digest").agg(
        F.min(location).alias("first"), F.count("*").alias("count")
    )
    duplicate_digests = stored(digest_counts.filter("count > 1").drop("count"))
    duplicates = stored(
        windows.join(duplicate_digests, "digest")
        .filter(location > F.col("first"))
        .select(*DOCUMENT_KEYS, "line")
    )

    starts_col = temp_column_name(docs)
    annotated = with_findings(docs, duplicates, F.col("line"), key, text, starts_col)
    lines_col = temp_column_name(annotated)
    removed_lines = F.array_distinct(
        F.flatten(
            F.transform(
                starts_col, lambda start: F.sequence(start, start + (window - 1))
            )
        )
    )
    kept_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines_col) - 1), removed_lines),
        lambda i: F.col(lines_col)[i],
    )
    output_columns = {
        "n_lines": F.size(lines_col),
        "removed_lines": removed_lines,
        "kept_text": F.when(
            F.size(starts_col) > 0, F.array_join(kept_lines, "\n")
        ).otherwise(column(text)),
    }
    return (
        annotated.withColumn(lines_col, _lines(sanitize_text(text)))
        .withColumns(output_columns)
        .drop(starts_col, lines_col)
    )


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_line_windows(corpus: DataFrame, window: int) -> DataFrame:
    """Return each window's starting ``line`` and 128-bit ``digest``, so its text never has to be shuffled."""

    def hash_window(_: Column, start: Column) -> Column:
        content = F.array_join(F.slice("lines", start + 1, window), "\n")
        return F.when(
            (start + window <= F.size("lines")) & content.rlike(r"\S"),
            F.unhex(F.md5(content)),
        )

    doc_lines = corpus.select(*DOCUMENT_KEYS, _lines(F.col("text")).alias("lines"))
    hashed = doc_lines.select(
        *DOCUMENT_KEYS,
        F.posexplode(F.transform("lines", hash_window)).alias("line", "digest"),
    )
    return stored(hashed.filter("digest IS NOT NULL"))
