"""Queries that inspect raw lines and group them into books."""

from pyspark.sql import DataFrame, SparkSession

from bindery.functions.text import is_book_start
from bindery.operators import books, lines
from bindery.queries.inputs import read_combined_lines
from bindery.sources.tables import read_table
from bindery.streaming.feed import current_lines


def union_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both inputs and number the lines in reading order."""
    numbered_lines = lines.number_lines(read_combined_lines(spark, data_dir))
    return numbered_lines.select("src", "file_id", "line_no", "line_index", "line")


def head_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100,000 lines of the corpus."""
    return lines.head_lines(read_table(spark, data_dir, "corpus_lines"))


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input file: line lengths and blank, marker, uppercase and non-ASCII line counts."""
    return lines.file_profile(read_combined_lines(spark, data_dir))


def marker_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each line starts a book."""
    corpus = read_table(spark, data_dir, "corpus_lines")
    return corpus.select(
        "file_id", "line_no", is_book_start("line").alias("is_book_start")
    )


def marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each candidate book-start marker as plain, repeat, embedded or missed."""
    return lines.marker_audit(read_table(spark, data_dir, "corpus_lines"))


def split_on_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into trimmed fragments with their word counts."""
    return lines.split_on_delimiter(
        read_table(spark, data_dir, "corpus_lines", spread=True)
    )


def assign_book_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a ``book_id`` to each line."""
    return books.assign_book_ids(read_table(spark, data_dir, "corpus_lines")).drop(
        "line"
    )


def group_lines_to_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus lines into whole, uncleaned books."""
    return books.group_lines_to_books(read_table(spark, data_dir, "corpus_lines"))


def book_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's start and end positions in the raw files."""
    return books.build_book_index(read_table(spark, data_dir, "corpus_lines"))


def book_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split books into sections of up to 200 lines that never cross a file boundary."""
    return books.book_sections(read_table(spark, data_dir, "corpus_lines"))


def concat_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the latest version of each feed line into one text per file."""
    return books.concat_by_key(current_lines(read_table(spark, data_dir, "line_feed")))
