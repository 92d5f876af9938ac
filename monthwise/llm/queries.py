"""Queries that run the corpus operators on a directory of Parquet tables, returning one row per document or vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.byte_bpe import Tokenizer, read_ranks, round_trip_texts
from monthwise.llm.decontamination import find_benchmark_leaks, split_final_sentence
from monthwise.llm.embedding_dedup import group_similar_embeddings
from monthwise.llm.language_id import identify_languages, train_language_filters
from monthwise.llm.line_dedup import remove_repeated_lines
from monthwise.llm.paragraph_dedup import remove_repeated_paragraphs
from monthwise.llm.quality import score_quality, train_quality_model
from monthwise.llm.secret_scan import BASE_RULES, find_secrets
from monthwise.llm.simhash import find_near_duplicate_groups
from monthwise.llm.suffix_dedup import remove_repeated_bytes
from monthwise.sources.tables import get_table_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.7

# DuckDB SQL equivalent of ``line_dedup``.
LINE_DEDUP_SQL = """
WITH split AS (
    SELECT doc_id, text, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), windows AS (
    SELECT doc_id, line_no, line || chr(10) || lead(line) OVER w || chr(10) || lead(line, 2) OVER w AS content
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT doc_id, line_no FROM windows WHERE regexp_matches(content, '[^[:space:]]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest([line_no, line_no + 1, line_no + 2]) AS line_no, true AS removed FROM later
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '') AS kept
    FROM numbered LEFT JOIN covered USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, n_lines, n_removed, CASE WHEN text IS NOT NULL THEN kept END AS text
FROM split JOIN rebuilt USING (doc_id)
"""


def read_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(get_table_path(tables_dir, name))


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``benchmark`` table and split each item into a question and an answer."""
    return split_final_sentence(read_table(spark, tables_dir, "benchmark"))


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a quality model with a quarter of the labels held out, then score every document."""
    docs = read_table(spark, tables_dir)
    held_out = _in_fold(2, of=4)
    model = train_quality_model(
        docs, read_table(spark, tables_dir, "labels").filter(~held_out)
    )
    score = F.col("quality_score")
    predicted = (score >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, tables_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group, using a cosine similarity threshold of 0.9."""
    return group_similar_embeddings(read_table(spark, tables_dir, "embeddings")).rows


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, using a maximum Hamming distance of 3."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicate_groups(read_table(spark, tables_dir))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, returning each cleaned text with its removed character and span counts."""
    cleaned = remove_repeated_paragraphs(read_table(spark, tables_dir))
    return cleaned.select(
        "doc_id", *_removal_counts(), F.col("kept_text").alias("text")
    )


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best match."""
    docs = find_benchmark_leaks(
        read_table(spark, tables_dir), benchmark_items(spark, tables_dir)
    )
    best_match = F.array_max(
        F.transform("leaks", lambda leak: F.struct(leak["score"], leak.alias("leak")))
    )["leak"]
    return docs.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        *[
            best_match[name].alias(name)
            for name in ("item_id", "score", "question_overlap", "answer_overlap")
        ],
    )


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return round_trip_texts(
        read_table(spark, tables_dir), Tokenizer(read_ranks(VOCABULARY))
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, returning per-document removal counts and a digest of the kept bytes."""
    cleaned = remove_repeated_bytes(read_table(spark, tables_dir))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        *_removal_counts(),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate three-line windows, returning each cleaned text with its original and removed line counts."""
    return remove_repeated_lines(read_table(spark, tables_dir)).select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.col("kept_text").alias("text"),
    )


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train language filters with a third of the documents held out, then predict every document's language."""
    docs = read_table(spark, tables_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _removal_counts() -> list[Column]:
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return [
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
    ]
