"""Tests for language identification: mixtures with known proportions and accuracy on held-out documents."""

from __future__ import annotations

import random
import zlib

import pytest

from tests.conftest import get_test_data_dir
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    documents,
    create_df,
    create_edge_case_documents,
    generate_text,
    load_sample_rows,
    with_edge_case_texts,
)
from tillbook.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_profiles,
)
from tillbook.llm.queries import document_languages

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(12)
    rows = [
        (generate_text(rng, 400, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    return train_language_profiles(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*rows, rows[0], (None, "xx"), ("", "en"), (rows[0][0], None)],
        )
    )


def test_detects_languages_and_proportions_in_mixed_text(spark, profiles):
    rng = random.Random(13)
    word_counts_by_doc = [
        {"de": 300},
        {"en": 400, "ru": 60},
        {"en": 30, "de": 600},
        {"de": 200, "en": 220, "ru": 130},
    ]
    segments_by_doc = [
        {lang: generate_text(rng, count, lang) for lang, count in word_counts.items()}
        for word_counts in word_counts_by_doc
    ]
    docs = documents(
        spark,
        {
            doc_id: " ".join(segments.values())
            for doc_id, segments in enumerate(segments_by_doc)
        },
    )
    for row in identify_languages(docs, profiles).collect():
        expected_mixture = {
            lang: len(text.encode()) / len(row.text.encode())
            for lang, text in segments_by_doc[row.doc_id].items()
        }
        assert dict(row.mixture) == pytest.approx(expected_mixture, abs=0.03)
        assert (row.lang_pred, row.score) == pytest.approx(tuple(row.mixture[0]))
    assert sorted(collect_by_id(filter_by_language_score(docs, profiles))) == [0, 1, 2]


def test_classifies_all_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, profiles
):
    docs = create_edge_case_documents(
        spark, with_edge_case_texts(["12 + 3 = 15 …", "😀", "ж"])
    )
    predictions = identify_languages(docs, profiles).collect()
    assert len(predictions) == docs.count() and profiles.languages == ["de", "en", "ru"]
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in profiles.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.mixture) == ("und", 0, [])
        assert (row["row"], row.prediction) == ("own row", "own prediction")


def test_accuracy_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in load_sample_rows("documents", "sf0.01")
    }
    predictions = collect_by_id(
        document_languages(spark, get_test_data_dir("sf0.01")), "held_out", "lang_pred"
    )
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert (
        predictions.keys() == labels.keys()
        and [doc_id for doc_id in labels if predictions[doc_id][0]] == held_out_ids
    )
    assert sum(
        predictions[doc_id][1] == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.97 * len(held_out_ids)


def test_handles_empty_documents_or_training_data(spark, profiles):
    assert identify_languages(documents(spark, {}), profiles).collect() == []
    empty_profiles = train_language_profiles(create_df(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, {1: "word", 2: "42"})
    assert collect_by_id(
        identify_languages(docs, empty_profiles), "lang_pred", "score"
    ) == {1: ("und", 0), 2: ("und", 0)}
    assert filter_by_language_score(docs, empty_profiles).collect() == [(1, "word")]
