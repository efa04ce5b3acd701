"""Tests for license notice detection, covering match positions and false positives."""

import random

import pytest

from bindery.llm.license_templates import TEMPLATES, Template
from bindery.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.documents import create_documents_df


def notices(spark, texts, templates=TEMPLATES):
    scanned_df = scan_licenses(create_documents_df(spark, texts).coalesce(1), templates)
    return [row.notices for row in scanned_df.orderBy("doc_id").collect()]


def test_template_text_matches_only_its_own_label(spark):
    matches_per_doc = notices(
        spark,
        [
            f"Some words. {template.wording.upper()} More words."
            for template in TEMPLATES
        ],
    )
    for template, matches in zip(TEMPLATES, matches_per_doc):
        assert {match.label for match in matches} == {template.label}
        assert max(match.score for match in matches) == pytest.approx(1)


def test_requires_all_key_phrases_near_expected_positions(spark):
    gpl_prefix = "under the terms of the GNU General Public License"
    texts = [
        f"{gpl_prefix} as published by the Free Software Foundation, either version 3",
        f"{gpl_prefix} {'and so on ' * 9} version 3",
        "the license of general public GNU, version 3",
        "released under the",
        "MIT license",
    ]
    [match], *other_results = notices(spark, texts)
    assert (match.start, match.label) == (5, "gpl-3")
    assert 0.5 < match.score < 1
    assert other_results == [[]] * 4


def test_finds_all_occurrences_in_repetitive_text(spark):
    rng = random.Random(0)
    word_lists = [rng.choices("ab", k=rng.randrange(60)) for _ in range(50)]
    matches_per_doc = notices(
        spark, map("-".join, word_lists), [Template("x", "b [a b a b a] a")]
    )
    for words, matches in zip(word_lists, matches_per_doc):
        expected_starts = [
            pos
            for pos, window in enumerate(brute_force.windows(words, 5))
            if window == tuple("ababa")
        ]
        assert [match.start for match in matches] == expected_starts


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        notices(spark, [], [Template("x", "no brackets")])
