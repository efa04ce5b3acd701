"""Check text column expressions against worked examples and a pure-Python reference implementation."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, size, struct

from bindery.functions import text, tokens
from tests import brute_force, odd_corpus
from tests.helpers import create_df


def evaluate(spark, expression, values):
    """Evaluate the expression with ``values`` as the ``text`` column and return the results."""
    input_df = create_df(spark, "text string", [(value,) for value in values])
    return input_df.select(expression).toArrow().column(0).to_pylist()


def assert_maps(spark, expression, expected):
    assert dict(zip(expected, evaluate(spark, expression, expected))) == expected


def test_word_count_and_split_count_differ_only_on_trailing_whitespace(spark):
    counts = array(text.word_count("text"), text.split_count("text"))
    expected = {
        "a b": [2, 2],
        " a b": [3, 3],
        "a b ": [2, 3],
        "a \t\n\x0b b": [2, 2],
        "a\xa0b": [1, 1],
        "": [1, 1],
        " ": [0, 2],
        None: [None, None],
    }
    assert_maps(spark, counts, expected)


def test_clean_text_removes_only_standalone_lowercase_phrases(spark):
    expected = {
        "  a   b  ": "a b",
        "\ta\nb\n": " a b ",
        "isbn 123 copyright x": " 123  x",
        "isbn-13 : 978": "-13 : 978",
        "all  rights\nreserved .": " .",
        "printed in the u.s.a.": ".",
        "printed in the u-s-a": "printed in the u-s-a",
        "all rights copyright reserved": "all rights  reserved",
        "isbn13 copyrighted copyright_page éisbn": "isbn13 copyrighted copyright_page éisbn",
        "ISBN All rights reserved.": "ISBN All rights reserved.",
        None: None,
    }
    assert_maps(spark, text.clean_text("text"), expected)


def test_strip_metadata_keeps_phrase_after_letter_with_any_number_of_accents(spark):
    accents = "\N{COMBINING ACUTE ACCENT}" * 1000
    unchanged = [
        f"e{accents}isbn",
        f"𐐨{accents}isbn",
        "𐐨isbn",
        f"1{accents}copyright{accents}isbn",
    ]
    expected = {
        **dict(zip(unchanged, unchanged)),
        f" {accents}isbn": f" {accents}",
        f"e{accents} isbn": f"e{accents} ",
    }
    assert_maps(spark, text.strip_metadata("text"), expected)


def test_cleaning_options(spark):
    cleaned = text.clean_text(
        "text", trim="control", lowercase=True, phrases=["[c]", "^ e-book"]
    )
    assert_maps(spark, cleaned, {"\x00\tA [C] ^ E-book isbn\n": "a   isbn"})
    with pytest.raises(ValueError, match="mode"):
        text.trim_text("text", "tabs")
    with pytest.raises(ValueError, match="phrases"):
        text.strip_metadata("text", [])


def test_is_book_start_matches_only_lowercase_marker_at_any_position(spark):
    expected = {"isbn": True, "an eisbn13": True, "ISBN": False, "": False, None: False}
    assert_maps(spark, text.is_book_start("text"), expected)


def test_split_at_delimiter_drops_only_trailing_empty_fragments(spark):
    expected = {
        "a isbn-13 b": ["a ", " b"],
        "isbn-13 a": ["", " a"],
        "aisbn-13isbn-13b": ["a", "", "b"],
        "a isbn-13isbn-13": ["a "],
        "aisbn-13 ": ["a", " "],
        "isbn-13": [],
        "": [""],
        None: None,
    }
    assert_maps(spark, text.split_at_delimiter("text"), expected)


def test_sentences_end_at_punctuation_before_whitespace(spark):
    expected = {
        "Pi is 3.14. What?! So": ["Pi is 3.14.", "What?!", "So"],
        ". . . a\nb": [". .", ". a\nb"],
        " \n": [],
    }
    assert_maps(spark, tokens.extract_raw_sentences("text"), expected)


def test_tokens_keep_single_inner_apostrophes_and_hyphens(spark):
    expected = {
        "It's well-known?!": ["It's", "well-known", "?", "!"],
        "a--b 'c' 月砂🌙\xa0": [
            "a",
            "-",
            "-",
            "b",
            "'",
            "c",
            "'",
            "月砂",
            "🌙",
            "\xa0",
        ],
    }
    assert_maps(spark, tokens.tokens("text"), expected)


def test_very_long_matches_do_not_overflow_the_stack(spark):
    repeats = 100_000
    assert evaluate(spark, size(tokens.tokens("text")), ["a-" * repeats + "a"]) == [1]
    assert evaluate(
        spark, size(tokens.extract_raw_sentences("text")), ["a." * repeats]
    ) == [1]
    num_fragments = size(text.split_at_delimiter("text"))
    delimiters = "isbn-13" * repeats
    assert evaluate(spark, num_fragments, [delimiters, delimiters + "a"]) == [
        0,
        repeats + 1,
    ]


edge_case_text_strategy = st.lists(
    st.sampled_from(
        odd_corpus.WORDS
        + odd_corpus.BOILERPLATE_WORDS
        + odd_corpus.WORD_SEPARATORS * 4
        + ["\n"]
    )
).map("".join)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(edge_case_text_strategy, min_size=40, max_size=40))
def test_text_functions_match_python_reference(spark, texts):
    results = struct(
        text.clean_text("text"), text.word_count("text"), tokens.tokens("text")
    )
    expected = [
        (brute_force.clean(t), brute_force.word_count(t), brute_force.tokens(t))
        for t in texts
    ]
    assert [
        tuple(result.values()) for result in evaluate(spark, results, texts)
    ] == expected
