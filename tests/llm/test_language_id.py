"""Tests for language identification on monolingual and mixed-language documents."""

import random

import pytest

from bindery.llm import queries
from bindery.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.helpers import create_df, collect_rows, read_stored_rows
from tests.llm.documents import SYLLABLES, create_documents_df, generate_text


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, generate_text(random.Random(lang), 3000, lang)) for lang in SYLLABLES
    ]
    invalid_examples = [(None, "unlabelled"), ("dd", None), ("ee", "123")]
    return fit_language_model(
        create_df(spark, "lang string, text string", examples + invalid_examples)
    )


def mixed_language_text(**num_words):
    return " ".join(
        generate_text(random.Random(count), count, lang)
        for lang, count in num_words.items()
    )


def identify(spark, model, texts):
    return (
        identify_languages(create_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )


def test_estimates_language_proportions_and_ignores_isolated_foreign_words(
    spark, model
):
    texts = [
        mixed_language_text(bb=3),
        mixed_language_text(aa=300, cc=2),
        mixed_language_text(aa=100, bb=300),
        mixed_language_text(aa=100, bb=150, cc=250),
    ]
    expected = [
        {"bb": 1},
        {"aa": 1},
        {"bb": 0.75, "aa": 0.25},
        {"cc": 0.5, "bb": 0.3, "aa": 0.2},
    ]
    assert model.languages == ["aa", "bb", "cc"]
    for row, proportions in zip(identify(spark, model, texts), expected):
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert [lang for lang, _ in row.languages] == list(proportions)
        assert (row.lang_pred, row.score) == pytest.approx(
            next(iter(proportions.items())), abs=0.02
        )


def test_only_texts_without_letters_are_undetermined(spark, model):
    *no_letter_rows, unseen_script_row = identify(
        spark, model, [None, "", "12 ?! 🌙 ́", "語"]
    )
    assert [(row.lang_pred, row.score, row.languages) for row in no_letter_rows] == [
        ("und", 0, [])
    ] * 3
    assert unseen_script_row.lang_pred in model.languages


def test_filters_out_documents_without_dominant_language(spark, model):
    texts = [
        mixed_language_text(aa=50),
        "12 34",
        mixed_language_text(aa=100, bb=110, cc=120),
        mixed_language_text(aa=30, cc=90),
        None,
    ]
    assert collect_rows(
        filter_by_language_score(create_documents_df(spark, texts), model)
    ) == [(0, texts[0]), (3, texts[3])]


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        doc_id: lang
        for doc_id, _, lang, *_ in read_stored_rows(medium_dir, "documents")
    }
    predictions = collect_rows(
        queries.language_id(spark, medium_dir)
        .filter("held_out")
        .select("doc_id", "lang_pred")
    )
    assert sum(labels[doc_id] == lang for doc_id, lang in predictions) > 0.98 * len(
        predictions
    )
