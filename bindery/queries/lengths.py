"""Queries for book, sentence and fragment lengths."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from bindery.functions import text
from bindery.operators import lengths
from bindery.operators.lines import split_on_delimiter
from bindery.operators.ordering import top_per_group
from bindery.operators.statistics import sentence_length_counts
from bindery.queries.inputs import read_combined_lines, read_corpus_passages
from bindery.queries.texts import clean_books
from bindery.sources.tables import read_table
from bindery.sources.workspace import checkpoint


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw book's length as measured by both ``word_count`` and ``split_count``."""
    return read_table(spark, data_dir, "book_texts", spread=True).select(
        "book_id",
        text.word_count("text").alias("num_words"),
        text.split_count("text").alias("num_pieces"),
    )


def words_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned book's word count, as used by ``length_histogram`` and ``top_books``."""
    return lengths.words_per_book(clean_books(spark, data_dir))


def filter_min_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books with at least 5,000 words."""
    return lengths.filter_min_words(read_table(spark, data_dir, "book_texts"))


def length_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw books of each length."""
    books = read_table(spark, data_dir, "book_texts", spread=True)
    return lengths.length_frequency(lengths.with_word_count(books))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of cleaned book lengths with up to 50 equal-width bins."""
    return lengths.length_histogram(words_per_book(spark, data_dir))


def top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest cleaned books."""
    return lengths.top_books(words_per_book(spark, data_dir))


def top_books_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest cleaned books that start in each raw file."""
    book_lengths = lengths.words_per_book(read_corpus_passages(spark, data_dir))
    longest_books = top_per_group(
        book_lengths, ["file_id"], [desc("num_words"), "book_id"], 10
    )
    return longest_books.select(
        "file_id", "rank", "book_id", col("num_words").cast("int")
    )


def word_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, mean and median of fragment word counts across both inputs."""
    return lengths.word_count_summary(
        split_on_delimiter(read_combined_lines(spark, data_dir))
    )


def length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven percentiles each for book, sentence and fragment lengths in the raw corpus."""
    passages = checkpoint(read_corpus_passages(spark, data_dir))
    fragments = split_on_delimiter(read_table(spark, data_dir, "corpus_lines"))
    frequencies = {
        "book": lengths.length_frequency(lengths.words_per_book(passages)),
        "sentence": sentence_length_counts(passages),
        "fragment": lengths.length_frequency(fragments),
    }
    labelled_frequencies = (
        frequency.toDF("num_words", "num_items").withColumn("unit", lit(unit))
        for unit, frequency in frequencies.items()
    )
    percentiles = lengths.length_percentiles(
        reduce(DataFrame.union, labelled_frequencies), by=["unit"]
    )
    return percentiles.withColumn("num_words", col("num_words").cast("int"))
