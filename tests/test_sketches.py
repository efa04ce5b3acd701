"""Check that sketch estimates are within their error bounds of the exact results."""

import re
from collections import Counter

import pytest

from bindery import settings
from bindery.operators import sketches
from bindery.queries import statistics, vocabulary
from bindery.queries.inputs import LINE_TABLES
from tests import brute_force
from tests.helpers import configured, create_df, collect_rows, read_stored_rows


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def words_by_file(data_dir):
    """Return word counts keyed by file ID, with corpus-wide counts under ``None``."""
    counts = {None: Counter()}
    for file_id, _, line in read_stored_rows(data_dir, "corpus_lines"):
        for key in (file_id, None):
            counts.setdefault(key, Counter()).update(re.findall(r"[^.\t-\r ]+", line))
    return counts


def test_vocabulary_estimates_per_file_and_overall(spark, data_dir):
    estimates = collect_rows(vocabulary.approx_vocabulary_by_file(spark, data_dir))
    assert {file_id: counts for file_id, *counts in estimates} == {
        file_id: [word_counts.total(), pytest.approx(len(word_counts), rel=0.03)]
        for file_id, word_counts in words_by_file(data_dir).items()
    }


def test_frequent_words_include_all_common_and_exclude_rare_words(spark, data_dir):
    exact_counts = words_by_file(data_dir)[None]
    total = exact_counts.total()
    estimates = collect_rows(vocabulary.approx_frequent_words(spark, data_dir))
    assert {word for word, *_ in estimates} >= {
        word for word in exact_counts if exact_counts[word] >= total / 1000
    }
    for word, occurrences, total_words in estimates:
        assert total_words == total
        assert exact_counts[word] >= total / 2000
        assert abs(occurrences - exact_counts[word]) <= total / 4000


@pytest.mark.parametrize("lines_per_block", [1, 1024])
def test_approx_book_report_is_within_error_bounds(spark, data_dir, lines_per_block):
    lines = [
        line
        for name in LINE_TABLES
        for *_, line in sorted(read_stored_rows(data_dir, name))
    ]
    books = [brute_force.clean(text) for text in brute_force.books(lines).values()]
    *counts, num_unique, mean, _ = brute_force.statistics(books)
    with configured(spark, {settings.LINES_PER_BLOCK: lines_per_block}):
        *estimates, median = statistics.approx_book_report(spark, data_dir).first()
    assert estimates == [
        *counts,
        pytest.approx(num_unique, rel=0.03),
        pytest.approx(mean),
    ]

    lengths = [
        len(re.split(brute_force.SPACES, sentence))
        for text in books
        for sentence in text.split(".")
    ]
    assert median in (lengths or [None])
    assert sum(length < median for length in lengths) <= 0.51 * len(lengths)
    assert sum(length > median for length in lengths) <= 0.51 * len(lengths)


def test_frequent_words_are_found_when_vocabulary_far_exceeds_sketch_size(spark):
    word_expr = "CASE WHEN id % 1000 = 0 THEN 'common' WHEN id % 2001 = 0 THEN 'rare' ELSE hex(id) END"
    lines = spark.range(1_000_000, numPartitions=7).selectExpr(f"{word_expr} AS line")
    expected = ("common", pytest.approx(1000, abs=250), 1_000_000)
    assert collect_rows(sketches.approx_frequent_words(lines)) == [expected]


def test_sketches_merge_when_most_partitions_are_empty(spark, strained):
    lines = create_df(spark, "line string", [("a b a",)])
    assert collect_rows(sketches.approx_frequent_words(lines)) == [
        ("a", 2, 3),
        ("b", 1, 3),
    ]


def test_null_text_counts_as_book_without_sentences(spark, strained):
    books = create_df(spark, "text string", [(None,), ("a b .",)])
    assert collect_rows(sketches.approx_corpus_statistics(books)) == [
        (2, 2, 4, 3, 2.0, 1.0)
    ]
