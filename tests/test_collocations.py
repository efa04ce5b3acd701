"""Test collocation counts and the shuffles needed to compute them."""

import re

import pytest

from bindery.nlp import phrases
from bindery.operators import ordering
from bindery.sources.tables import empty_table
from bindery.sources.workspace import checkpoint
from tests.helpers import create_lines_df, plan_of, collect_rows, table


def record_checkpoints(monkeypatch, modules, describe):
    """Patch ``checkpoint`` in each module and return a list that records ``describe(df)`` per call."""
    recorded = []

    def checkpoint_spy(df):
        recorded.append(describe(df))
        return checkpoint(df)

    for module in modules:
        monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    return recorded


def test_text_is_shuffled_once(spark, monkeypatch):
    plans = record_checkpoints(monkeypatch, [ordering, phrases], plan_of)
    lines = create_lines_df(spark, ["red wine", "old oak"] * 5)
    collocations = phrases.find_collocations(lines, empty_table(spark, "stop_words"))
    assert collect_rows(collocations) == [
        ("old", "oak", 5, 1, 2.0),
        ("red", "wine", 5, 1, 2.0),
    ]
    assert (
        len(
            re.findall(r"hashpartitioning\(file_id.*REPARTITION_BY_NUM", "".join(plans))
        )
        == 1
    )
    assert not re.search(r"hashpartitioning\(file_id.*first_word", "".join(plans))


def test_bigrams_with_stop_words_are_not_counted_individually(spark, monkeypatch):
    stop_words = ["a", "the", "this", "that"]
    lines = create_lines_df(
        spark,
        [f"{first} {second} oak" for first in stop_words for second in stop_words],
    )
    row_counts = record_checkpoints(monkeypatch, [phrases], lambda df: df.count())
    assert (
        collect_rows(
            phrases.find_collocations(
                lines, table(spark, "stop_words", zip(stop_words)), 1
            )
        )
        == []
    )
    assert row_counts == [2]


@pytest.mark.parametrize("early_stop_words", [1, 100])
def test_stop_word_filtering_preserves_metrics_on_edge_case_rows(
    spark, strained, monkeypatch, early_stop_words
):
    monkeypatch.setattr(phrases, "_EARLY_STOP_WORDS", early_stop_words)
    edge_case_rows = [
        (1, 1, "The red wine of the red"),
        (1, 2, None),
        (1, 3, ""),
        (1, 7, "isbn"),
        (1, 8, "red wine, red of, the wine"),
        (1, 8, "red wine, red of, the wine"),
        (2, 1, "RED wine"),
        (2, None, "red wine"),
        (None, 1, "red wine"),
    ]
    stop_words = table(spark, "stop_words", zip([None, "THE", "the", "", "of"]))
    collocations = phrases.find_collocations(
        table(spark, "corpus_lines", edge_case_rows), stop_words, 1
    )
    assert collect_rows(collocations) == [
        ("red", "wine", 4, 2, round(4 * 12 / (6 * 6), 9))
    ]
