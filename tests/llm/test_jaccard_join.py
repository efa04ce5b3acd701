"""Tests for the set trie and Jaccard similarity join, checked against all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bindery.llm import jaccard_join
from bindery.llm.jaccard_join import cluster_near_duplicates
from bindery.llm.set_trie import SetTrie
from tests.helpers import collect_rows, normalize_rows
from tests.llm import brute_force
from tests.llm.documents import (
    create_documents_df,
    mutate_text,
    edge_case_corpus,
    generate_text,
)

SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


@given(
    SETS,
    SETS,
    st.sampled_from([Fraction(1, 5), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_trie_finds_each_similar_pair_once(indexed_sets, probe_sets, threshold):
    def to_arrays(sets):
        return [np.array(sorted(tokens)) for tokens in sets], np.array(
            list(map(len, sets))
        )

    matches = SetTrie(*to_arrays(indexed_sets)).search(
        *to_arrays(probe_sets), threshold
    )
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (set_id, probe_id)
        for set_id, a in enumerate(indexed_sets)
        for probe_id, b in enumerate(probe_sets)
        if len(a & b) >= threshold * len(a | b)
    ]


def near_duplicate_texts():
    """Return edge-case texts, a long chain where only neighbours are similar, and variants of one base text."""
    rng = random.Random(5)
    words = generate_text(rng, 600).split()
    base_text = generate_text(rng, 60)
    texts = [" ".join(words[start : start + 60]) for start in range(0, 540, 6)]
    texts += [mutate_text(rng, base_text, rng.randrange(6)) for _ in range(120)]
    return edge_case_corpus() | dict(zip(rng.sample(range(1, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "block_tokens"), [(5, 0.8, 500), (2, 0.5, 2000)]
)
def test_finds_all_similar_pairs_across_small_blocks(
    spark, width, threshold, block_tokens
):
    texts = near_duplicate_texts()
    expected = brute_force.similarity_components(texts, width, threshold)
    for count_links in (False, True):
        clusters_df = cluster_near_duplicates(
            create_documents_df(spark, texts),
            width,
            threshold,
            count_links,
            block_tokens,
        )
        assert collect_rows(clusters_df) == normalize_rows(
            row[: 3 + count_links] for row in expected
        )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e", "A B C D", "a b c f g", "p q r s", "p q r"]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), shingle_words=1, threshold=0.8
    )
    assert [row[-1] for row in collect_rows(clusters_df)] == [0, 0, 2, 3, 4]


@pytest.fixture
def seats_per_step(monkeypatch):
    """Record the number of sets passed to the trie search in each join step."""
    counts = []
    search_tries = jaccard_join._TrieJoin._search_tries

    def spy_search_tries(join, assignments_df):
        counts.append(assignments_df.count())
        return search_tries(join, assignments_df)

    monkeypatch.setattr(jaccard_join._TrieJoin, "_search_tries", spy_search_tries)
    return counts


def test_avoids_all_pairs_comparison_for_large_cluster(spark, seats_per_step):
    rng = random.Random(0)
    base_text = generate_text(rng, 200)
    texts = [f"{mutate_text(rng, base_text, 1)} tail{n}" for n in range(2000)]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), block_tokens=10_000
    )
    assert collect_rows(clusters_df.groupBy("component_id").count()) == [(0, 2000)]
    assert sum(seats_per_step) < 4 * len(texts)


def test_avoids_all_pairs_comparison_when_variants_match_only_original(
    spark, seats_per_step
):
    original = " ".join(f"word{pos}" for pos in range(100))
    texts = [
        " ".join([original, *(f"tail{n}-{pos}" for pos in range(20))])
        for n in range(2000)
    ]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, [*texts, original]), block_tokens=10_000
    )
    assert collect_rows(clusters_df.groupBy("component_id").count()) == [(0, 2001)]
    assert sum(seats_per_step) < 4 * len(texts)


@pytest.mark.parametrize("count_links", [False, True])
def test_avoids_all_pairs_comparison_for_templated_texts_just_below_threshold(
    spark, seats_per_step, count_links
):
    template = " ".join(f"word{pos}" for pos in range(100))
    texts = [
        " ".join([template, *(f"tail{n}-{pos}" for pos in range(13 + n % 8))])
        for n in range(1000)
    ]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), count_links=count_links, block_tokens=10_000
    )
    assert collect_rows(clusters_df.select("component_id")) == normalize_rows(
        (doc_id,) for doc_id in range(len(texts))
    )
    assert sum(seats_per_step) < 4 * len(texts)


@pytest.mark.parametrize("count_links", [False, True])
def test_finds_pairs_at_length_filter_boundary_across_blocks(spark, count_links):
    def build_text(doc_id, num_shared, num_unique):
        return " ".join(
            [
                *(f"word{n}" for n in range(num_shared)),
                *(f"own{doc_id}-{n}" for n in range(num_unique)),
            ]
        )

    word_counts = [
        (num_shared, num_unique)
        for num_shared in (4, 8, 16, 20, 40)
        for num_unique in range(1, 10)
    ]
    texts = {
        doc_id: build_text(doc_id, *counts) for doc_id, counts in enumerate(word_counts)
    }
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), 1, 0.8, count_links, block_tokens=150
    )
    expected = brute_force.similarity_components(texts, 1, 0.8)
    assert collect_rows(clusters_df) == normalize_rows(
        row[: 3 + count_links] for row in expected
    )


def length_mismatched_texts():
    """Build groups where three texts share a rare word: a probe, one too short to match it and one too long."""
    texts = []
    for group_id in range(60):
        words = [f"word{group_id}-{pos}" for pos in range(30)]
        texts += [
            " ".join([f"rare{group_id}", *subset])
            for subset in (words[20:], words[:6], words[:20])
        ]
        texts += [
            " ".join([*words, *(f"own{group_id}-{n}-{pos}" for pos in range(20))])
            for n in range(3)
        ]
    return dict(enumerate([*texts, "a b c d e", "a b c d"]))


def test_handles_probing_block_with_no_size_compatible_sets(spark):
    texts = length_mismatched_texts()
    deduped_df = jaccard_join.drop_near_duplicates(
        create_documents_df(spark, texts), shingle_words=1
    )
    assert collect_rows(deduped_df) == normalize_rows(list(texts.items())[:-1])


def test_probing_block_with_no_size_compatible_sets_adds_no_links(spark):
    texts = length_mismatched_texts()
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), 1, 0.85, count_links=True
    )
    assert collect_rows(clusters_df) == normalize_rows(
        brute_force.similarity_components(texts, 1, 0.85)
    )
