"""Jobs that build book tables and reports from raw text dumps.

Each job reads plain text inputs in the order given and writes to a new ``run-NNNN`` folder.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bindery.concurrency import side_by_side
from bindery.operators.books import is_drawn
from bindery.operators.lengths import (
    MIN_BOOK_WORDS,
    length_frequency,
    length_histogram,
    measure_lines,
    raw_book_lengths,
    top_books,
)
from bindery.operators.passages import clean_passages, concat_passages
from bindery.operators.statistics import statistics_and_book_lengths
from bindery.sources.filesystem import next_run_folder
from bindery.sources.text_files import read_corpus
from bindery.sources.workspace import store


class BookReport(NamedTuple):
    """The output tables of a report, each stored in a subfolder named after its field."""

    statistics: DataFrame
    book_lengths: DataFrame
    histogram: DataFrame
    top_books: DataFrame


def run_book_report(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_dir: str,
    fraction: float = 1.0,
    seed: int = 42,
) -> BookReport:
    """Write the corpus statistics, the histogram of book lengths and the ten longest books.

    With a ``fraction`` below 1, all tables describe the same deterministic sample of whole books, and
    results are not extrapolated to the full corpus.
    """
    sample_filter = (
        None if fraction == 1 else partial(is_drawn, fraction=fraction, seed=seed)
    )
    passages = clean_passages(read_corpus(spark, input_paths), keep_book=sample_filter)
    statistics, lengths = statistics_and_book_lengths(passages)
    report = BookReport(
        statistics, lengths, length_histogram(lengths), top_books(lengths)
    )
    run_dir = next_run_folder(spark, output_dir)
    writes = (
        partial(store, table, f"{run_dir}/{name}")
        for name, table in report._asdict().items()
    )
    return BookReport(*side_by_side(spark, *writes))


def run_length_report(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_dir: str,
    min_words: int = MIN_BOOK_WORDS,
) -> DataFrame:
    """Write the length frequencies of raw books with at least ``min_words`` words. No text is stored."""
    lines = read_corpus(spark, input_paths, reduce_lines=measure_lines)
    long_books = raw_book_lengths(lines).filter(col("num_words") >= min_words)
    run_dir = next_run_folder(spark, output_dir)
    return store(length_frequency(long_books), f"{run_dir}/length_frequency")


def run_prepare_books(
    spark: SparkSession, input_paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Write the table of cleaned books: ``book_id, text, num_words``."""
    books = concat_passages(clean_passages(read_corpus(spark, input_paths)))
    return store(books, f"{next_run_folder(spark, output_dir)}/books")
