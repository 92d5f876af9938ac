"""Convert raw documents to token ids for training: filter by language, deduplicate, decontaminate, tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes all rows of ``docs``. All stages but the last preserve the input columns, and extra columns
pass through unchanged regardless of their names. Every stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.byte_bpe import Tokenizer, read_ranks, round_trip_texts
from monthwise.llm.corpus import sanitize_text
from monthwise.llm.decontamination import find_benchmark_leaks
from monthwise.llm.grouping import stored
from monthwise.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_filters,
)
from monthwise.llm.line_dedup import remove_repeated_lines
from monthwise.llm.queries import VOCABULARY, benchmark_items, read_table
from monthwise.llm.simhash import drop_near_duplicates

# Minimum fraction of a text's n-grams that must match its predicted language.
MIN_LANGUAGE_SCORE = 0.5


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest the input in a ``row`` struct to avoid collisions with operator output columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``.

    If no row has a ``lang`` label, there is no training data, so every text containing a letter is kept.
    """
    filters = train_language_filters(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_languages(_nest_rows(docs), filters)
        .filter(is_known_language)
        .select("row.*")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows, update ``n_chars``, and drop documents left blank as a result.

    Documents with no lines removed, such as those with a null text or id, pass through unchanged.
    """
    is_unchanged = F.size("removed_lines") == 0
    kept_text = F.col("kept_text")
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length(kept_text))
    row = F.col("row").withField("text", kept_text).withField("n_chars", n_chars)
    # Use explode instead of a filter: predicate pushdown would rebuild each text a second time.
    retained_row = F.explode(
        F.when(is_unchanged | kept_text.rlike(r"\S"), F.array(row))
    )
    return (
        remove_repeated_lines(_nest_rows(docs))
        .select(retained_row.alias("survivor"))
        .select("survivor.*")
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest id in each near-duplicate cluster.

    Exact duplicate rows form a cluster, as do all null and blank texts.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    leaks_df = find_benchmark_leaks(_nest_rows(docs), benchmark_items(spark, sf_dir))
    return leaks_df.filter(F.size("leaks") == 0).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which flags whether the ids decode back to the text.

    Existing columns with these names are overwritten. A null or empty text has no tokens.
    """
    nested_df = _nest_rows(docs.drop("token_ids", "n_tokens", "round_trip"))
    return round_trip_texts(nested_df, Tokenizer(read_ranks(VOCABULARY))).select(
        "row.*",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
