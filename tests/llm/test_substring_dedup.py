"""Test substring deduplication against a brute-force reference implementation."""

import random

import pytest

from bindery.llm.substring_dedup import (
    find_duplicate_passages,
    remove_repeated_passages,
)
from tests.helpers import collect_rows
from tests.llm import brute_force
from tests.llm.documents import create_documents_df, generate_text


def assert_equals_brute_force(spark, texts, window):
    result = collect_rows(
        remove_repeated_passages(
            create_documents_df(spark, texts).repartition(5), window
        )
    )
    assert {
        row[0]: brute_force.words(row[1]) for row in result
    } == brute_force.deduplicate_substrings(texts, window)


@pytest.mark.parametrize("window", [1, 3, 7, 12])
def test_removes_overlapping_duplicates(spark, window):
    rng = random.Random(window)
    texts = {
        n: " ".join(rng.choices("ab", k=rng.randrange(80)))
        for n in rng.sample(range(-99, 99), 60)
    }
    assert_equals_brute_force(spark, texts, window)


def test_removes_duplicate_exceeding_automaton_size_limit(spark):
    text = generate_text(random.Random(0), 250_000)
    assert_equals_brute_force(
        spark, {1: text, 2: f"before {text} after", 3: "la " * 50_000}, 20
    )


def test_preserves_whitespace_in_retained_text(spark):
    texts = ["a b c", " x\n\ny a\tb  c\nz ", "x\ta b c\n", "A b c", "a b", "c"]
    deduplicated = collect_rows(
        remove_repeated_passages(
            create_documents_df(spark, texts).coalesce(1), window=3
        )
    )
    assert [row[1] for row in deduplicated] == [
        "a b c",
        " x\n\ny z ",
        "x",
        "A b c",
        "a b",
        "c",
    ]


def test_passage_shared_by_all_documents_does_not_skew_source_ids(spark):
    passage = generate_text(random.Random(0), 60)
    texts = [f"start{n} {passage} end{n}" for n in range(600)]
    duplicates = find_duplicate_passages(
        create_documents_df(spark, texts).repartition(6)
    )
    assert collect_rows(duplicates.groupBy("passage").count()) == [
        (" ".join(passage.split()), 599)
    ]
    assert (
        max(count for _, count in collect_rows(duplicates.groupBy("source_id").count()))
        <= 2
    )
