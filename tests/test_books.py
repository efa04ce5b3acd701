"""Test grouping lines into books or passages and computing their statistics."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from bindery import settings
from bindery.operators import books, lengths, statistics
from bindery.operators.blocks import prefilter_blocks
from bindery.operators.lines import head_lines
from bindery.operators.passages import clean_passages, concat_passages
from bindery.sources.workspace import checkpoint
from tests import brute_force, odd_corpus
from tests.helpers import (
    configured,
    create_df,
    create_lines_df,
    collect_rows,
    table,
    normalize_rows,
)

EDGE_CASES = {
    "one empty line": [""],
    "empty line before the first marker": ["", "isbn 1", "isbn 2", ""],
    "blank lines only": [" ", "", "", "", "\t", "", " "],
    "starts like the end of a phrase": [
        "reserved",
        "",
        "rights",
        "the",
        "in the",
        " a",
        "",
        "",
        "",
        " ",
    ],
    "phrase over many blocks": [
        "isbn (printed",
        "",
        "",
        "",
        "in",
        "",
        "",
        "",
        "the",
        "",
        "",
        "u.s.a) ",
    ],
    "no full stop": [
        "a b",
        "copyright",
        "c ",
        "d",
        " e",
        "copyright",
        "copyright",
        "f",
        "g",
        "isbn",
    ],
    "interlocking phrases": [
        "all",
        *["rights", "reserved . all"] * 9,
        "rights",
        "reserved",
    ],
}


def assert_passages_equal_books(lines, texts):
    cleaned = {
        book_id: brute_force.clean(text)
        for book_id, text in brute_force.books(texts).items()
    }
    passages = checkpoint(clean_passages(lines))
    expected_books = [
        (book_id, text, brute_force.word_count(text))
        for book_id, text in cleaned.items()
    ]
    assert collect_rows(concat_passages(passages)) == normalize_rows(expected_books)
    expected_summary = brute_force.statistics(cleaned.values())
    summary, lengths_df = statistics.statistics_and_book_lengths(passages)
    assert collect_rows(summary) == normalize_rows([expected_summary])
    assert dict(collect_rows(lengths_df)) == {
        n: len(re.split(brute_force.SPACES, cleaned[n])) for n in cleaned
    }


@pytest.mark.parametrize("case", EDGE_CASES)
def test_passages_equal_whole_books_in_edge_cases(spark, strained, case):
    assert_passages_equal_books(
        create_lines_df(spark, EDGE_CASES[case]), EDGE_CASES[case]
    )


@pytest.mark.parametrize("lines_per_block", [1, 2, 7, 1024])
def test_passages_equal_whole_books_for_any_block_size(
    spark, strained, lines_per_block
):
    rng = random.Random(lines_per_block)
    texts = odd_corpus.generate_lines(rng, 3000)
    with configured(spark, {settings.LINES_PER_BLOCK: lines_per_block}):
        assert_passages_equal_books(
            table(spark, "corpus_lines", odd_corpus.assign_line_keys(rng, texts)), texts
        )


@pytest.mark.parametrize("apart", [1, 2000])
@pytest.mark.parametrize(
    "line", ["no marker and no full stop", "", "reserved .", "the", "in the"]
)
def test_passage_size_is_bounded_for_large_book(spark, line, apart):
    lines = spark.range(20_000).select(
        lit(1).alias("file_id"), (col("id") * apart).alias("line_no")
    )
    with configured(spark, {settings.LINES_PER_BLOCK: 100}):
        passages = clean_passages(lines.withColumn("line", lit(line)))
        assert passages.agg(F.max(length("text"))).first()[0] <= 200 * (len(line) + 1)


def test_statistics_on_small_corpus(spark, strained):
    corpus = "a preface .\nisbn 111\nthe cat sat .\nthe dog ran .\nisbn-13 222 copyright me\nthe end"
    passages = clean_passages(create_lines_df(spark, corpus.splitlines()))
    assert collect_rows(statistics.corpus_statistics(passages)) == [
        (3, 6, 21, 13, 3.5, 3.0)
    ]
    assert collect_rows(statistics.count_books(passages)) == [(3,)]
    assert collect_rows(lengths.words_per_book(passages).drop("file_id")) == [
        (0, 3),
        (1, 10),
        (2, 5),
    ]


@pytest.mark.parametrize("case", EDGE_CASES)
def test_raw_lengths_match_word_count_of_concatenated_lines(spark, strained, case):
    texts = EDGE_CASES[case]
    expected = {
        book_id: brute_force.word_count(text)
        for book_id, text in brute_force.books(texts).items()
    }
    if texts[0] == "":
        expected.setdefault(0, 1)
    raw_lengths = lengths.raw_book_lengths(
        lengths.measure_lines(create_lines_df(spark, texts))
    )
    assert dict(collect_rows(raw_lengths.select("book_id", "num_words"))) == expected


def test_grouping_supports_custom_marker_and_file_boundaries(spark, strained):
    lines = table(
        spark, "corpus_lines", [(1, 1, "# a"), (1, 9, "b"), (2, 1, "c"), (2, 2, "# d")]
    )
    assert collect_rows(books.group_lines_to_books(lines, "#")) == [
        (1, "# a\nb\nc", 3),
        (2, "# d", 1),
    ]
    per_file = books.group_lines_to_books(lines, "#", break_on_file=True)
    assert collect_rows(per_file) == [
        (1, 1, "# a\nb", 2),
        (2, 0, "c", 1),
        (2, 1, "# d", 1),
    ]


def test_null_lines_are_ignored(spark, strained):
    lines = create_lines_df(
        spark, ["a", None, None, None, None, None, "b", "isbn", None]
    )
    assert collect_rows(books.group_lines_to_books(lines)) == [
        (0, "a\nb", 2),
        (1, "isbn", 1),
    ]
    assert collect_rows(concat_passages(clean_passages(lines))) == [
        (0, "a b", 2),
        (1, "", 1),
    ]


def test_concatenated_sections_reconstruct_corpus(spark, strained):
    rng = random.Random(3)
    texts = odd_corpus.generate_lines(rng, 400)
    lines = table(spark, "corpus_lines", odd_corpus.assign_line_keys(rng, texts))
    sections = sorted(collect_rows(books.book_sections(lines, max_lines=4)))
    assert "\n".join(section[3] for section in sections) == "\n".join(texts)
    assert max(section[4] for section in sections) == 4


def test_head_lines_can_truncate_mid_block(spark, strained):
    rows = odd_corpus.assign_line_keys(random.Random(4), list(map(str, range(100))))
    head = head_lines(table(spark, "corpus_lines", rows), 41).select(
        "line_index", "line"
    )
    assert collect_rows(head) == normalize_rows(
        (index + 1, str(index)) for index in range(41)
    )


def test_sample_has_expected_size_and_is_independent_of_partitioning(spark):
    ids = spark.range(40_000).toDF("book_id")
    sampled = collect_rows(books.sample_books(ids))
    assert abs(len(sampled) - 400) < 60
    assert collect_rows(books.sample_books(ids.repartition(7))) == sampled
    assert collect_rows(books.sample_books(ids, seed=1)) != sampled
    assert books.sample_books(ids, fraction=1).count() == 40_000


def test_filtering_books_before_shuffle_matches_filtering_after(spark, strained):
    rng = random.Random(8)
    lines = table(
        spark,
        "corpus_lines",
        odd_corpus.assign_line_keys(rng, odd_corpus.generate_lines(rng, 2000)),
    )
    prefiltered = clean_passages(
        lines, keep_book=lambda book_id: books.is_drawn(book_id, 0.2, 42)
    )
    expected = collect_rows(
        books.sample_books(concat_passages(clean_passages(lines)), 0.2)
    )
    assert collect_rows(concat_passages(prefiltered)) == expected != []


def test_prefilter_keeps_only_selected_blocks(spark):
    lines = spark.range(200 * 1024).selectExpr("1L AS file_id", "id AS line_no")
    selected_blocks = create_df(
        spark, "file_id long, block long", [(1, 7), (1, 90), (2, 8)]
    )
    assert collect_rows(
        prefilter_blocks(lines, selected_blocks).groupBy("block").count()
    ) == [(7, 1024), (90, 1024)]


def book_lengths(spark, word_counts):
    return create_df(spark, "book_id long, num_words int", enumerate(word_counts))


def test_histogram_uses_half_open_bins_and_omits_empty_bins(spark):
    df = book_lengths(spark, [1, 2, 3, 4, 10, None])
    assert collect_rows(lengths.length_histogram(df, bins=3)) == [
        (0, 1, 5, 4),
        (2, 9, 13, 1),
    ]
    assert collect_rows(lengths.length_histogram(df, bins=None)) == [
        (0, 1, 4, 3),
        (1, 4, 7, 1),
        (3, 10, 13, 1),
    ]
    assert collect_rows(lengths.length_histogram(book_lengths(spark, [7, 7]))) == [
        (0, 7, 8, 2)
    ]


def test_top_books_break_ties_by_id(spark):
    assert collect_rows(lengths.top_books(book_lengths(spark, [7, 9, 9, None]))) == [
        (0, 1, 9),
        (1, 2, 9),
        (2, 0, 7),
    ]


def test_only_the_fragment_median_is_interpolated(spark):
    assert collect_rows(
        lengths.word_count_summary(book_lengths(spark, [1, 2, 3, 4]))
    ) == [(4, 10, 2.5, 2.5)]
    df = create_df(spark, "text string", [("a.a b.a b c.a b c d",)])
    assert statistics.corpus_statistics(df).first().median_words_per_sentence == 2.0
