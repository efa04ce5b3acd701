"""Tests for physical plan properties that matter at scale and can be checked on small inputs."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from bindery import settings
from bindery.operators.books import assign_book_ids, book_sections
from bindery.operators.passages import clean_passages
from bindery.queries import language, lengths, lines, sentiment, statistics
from tests.helpers import configured, plan_of


@pytest.mark.parametrize(
    "query",
    [
        lines.book_index,
        lines.head_lines,
        lengths.length_histogram,
        lengths.top_books_per_file,
        statistics.corpus_statistics,
        language.stem,
        language.corpus_misspellings,
        sentiment.book_sentiment,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_or_keyless_joins(spark, small_dir, query):
    assert not re.search(
        "Python|InArrow|InPandas|NestedLoop|Cartesian", plan_of(query(spark, small_dir))
    )


def test_corpus_statistics_uses_single_scan(spark, small_dir):
    assert (
        plan_of(statistics.corpus_statistics(spark, small_dir)).count("FileScan") == 1
    )


def test_count_books_prunes_all_columns(spark, small_dir):
    assert "ReadSchema: struct<>" in plan_of(statistics.count_books(spark, small_dir))


def test_top_books_applies_limit_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(lengths.top_books(spark, small_dir))
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(lengths.top_books_per_file(spark, small_dir)),
    )


@pytest.mark.parametrize("operator", [assign_book_ids, book_sections, clean_passages])
def test_single_book_file_does_not_cause_partition_skew(spark, tmp_path, operator):
    single_book = spark.range(20_000).selectExpr(
        "1L AS file_id", "id AS line_no", "'the same line' AS line"
    )
    single_book.write.parquet(str(tmp_path / "lines"))
    overrides = {
        settings.LINES_PER_BLOCK: 100,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, overrides):
        result = operator(spark.read.parquet(str(tmp_path / "lines")))
        partition_sizes = [
            count for _, count in result.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)
