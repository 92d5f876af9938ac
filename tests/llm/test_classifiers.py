from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from monthwise.llm.boosting import BoostingConfig
from monthwise.llm.language_id import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from monthwise.llm.quality import (
    compute_document_statistics,
    score_quality,
    train_quality_model,
)
from monthwise.llm.queries import language_id, quality_classifier, read_table
from tests.comparing import assert_rows
from tests.llm.texts import DOCS_SCHEMA, generate_text


def test_boosted_trees_learn_feature_interaction():
    samples = np.random.default_rng(0).random((4000, 5))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 3] > 0.6)).astype(float)
    model = BoostingConfig().fit(samples[:3000], labels[:3000])
    assert np.mean((model.probabilities(samples[3000:]) > 0.5) == labels[3000:]) > 0.97

    margin = model.prior
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves, strict=True
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[0, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert model.probabilities(samples[:1])[0] == pytest.approx(
        1 / (1 + np.exp(-margin))
    )


def test_document_statistics_match_hand_computed_values():
    stats = compute_document_statistics(
        pa.array(["", "Go go go.\nGo go go.\n#1", "go"])
    )
    expected = {
        "characters": [0, 22, 2],
        "words": [0, 7, 1],
        "lines": [0, 3, 1],
        "capital_share": [0, 2 / 22, 0],
        "symbol_share": [0, 1 / 22, 0],
        "repeated_word_share": [0, 3 / 7, 0],
        "top_word_share": [0, 2 / 7, 1],
        "repeated_triple_share": [0, 1 / 5, 0],
        "repeated_line_share": [0, 1 / 3, 0],
        "finished_line_share": [0, 2 / 3, 0],
    }
    assert {name: stats[name].tolist() for name in expected} == expected


@pytest.mark.parametrize(
    ("marks", "low", "high"),
    [([], 0.5, 0.5), ([(1, 1), (1, 1), (2, None), (None, 0)], 0.6, 1)],
)
def test_insufficient_labels_produce_constant_score(frame, marks, low, high):
    docs = frame(
        [(1, "some text"), (1, "some text"), (2, None), (None, "#")], DOCS_SCHEMA
    )
    model = train_quality_model(docs, frame(marks, "doc_id long, quality int"))
    (score,) = {row.quality_score for row in score_quality(docs, model).collect()}
    assert low <= score <= high


def test_quality_classifier_predicts_holdout_without_label_leakage(
    spark, medium_tables, tmp_path
):
    scored = quality_classifier(spark, medium_tables).collect()
    labels = {
        row.doc_id: row.quality
        for row in read_table(spark, medium_tables, "labels").collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    for label, min_recall in ((0, 0.75), (1, 0.95)):
        hits = [
            row.predicted == label
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(hits) >= min_recall

    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    read_table(spark, medium_tables, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, medium_tables).select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(quality_classifier(spark, str(tmp_path)), scored)


def test_language_id_predicts_holdout_without_label_leakage(
    spark, medium_tables, tmp_path
):
    docs = read_table(spark, medium_tables)
    predictions = language_id(spark, medium_tables).collect()
    languages = dict(docs.select("doc_id", "lang").collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.95
    )

    masked_docs = docs.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    )
    masked_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(language_id(spark, str(tmp_path)), predictions)


def test_language_id_handles_many_languages_ties_and_non_alphabetic_text(frame):
    alphabets = {
        f"l{n:02}": "".join(chr(0x4E00 + 4 * n + offset) for offset in range(4))
        for n in range(17)
    }
    training_rows = [
        (lang, generate_text(1, 400, letters)) for lang, letters in alphabets.items()
    ]
    training_rows += [
        ("twin", training_rows[0][1]),
        (None, "abc"),
        ("silent", None),
        ("digits", "123"),
    ]
    filters = train_language_filters(frame(training_rows, "lang string, text string"))
    assert filters.languages == [*alphabets, "twin"]

    cases = [
        (generate_text(2, 30, letters), lang) for lang, letters in alphabets.items()
    ]
    cases += [
        (alphabets["l09"][0], "l09"),
        (None, "und"),
        ("", "und"),
        ("12 + ½ 😀", "und"),
    ]
    predictions = identify_languages(
        frame([case[:1] for case in cases], "text string"), filters
    )
    assert_rows(predictions.select("text", "lang_pred"), cases)
    # The single letter appears in the training data, but never as a standalone word.
    expected = [1] * len(alphabets) + [0.5, 0, 0, 0]
    scores = dict(predictions.select("text", "lang_score").collect())
    assert [scores[text] for text, _ in cases] == pytest.approx(expected, abs=0.15)


def test_saturated_filter_score_is_corrected_for_false_positives():
    random_hashes = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    filters = LanguageFilters.of({"crowded": random_hashes}, orders=(5,), cells=4000)
    assert filters.false_positive_rates[0] > 0.5
    assert abs(filters.shares(pa.array([generate_text(1, 5000)]))[0][0, 0]) < 0.05


def test_language_is_undetermined_without_training_labels(frame):
    docs = frame([(None, "some text")], "lang string, text string")
    assert_rows(
        identify_languages(docs, train_language_filters(docs)),
        [(None, "some text", "und", 0.0)],
    )
