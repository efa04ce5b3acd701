"""Queries that clean, sample or split a table with one text per row."""

from pyspark.sql import DataFrame, SparkSession

from bindery.functions import text
from bindery.operators import books, cleaning, statistics
from bindery.sources.tables import read_table, to_text_table


def _read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_texts")


def documents_as_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the documents to the schema that the library's operators expect."""
    return to_text_table(
        read_table(spark, data_dir, "documents"), "text", keep=["doc_id"]
    )


def sample_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of whole books."""
    return books.sample_books(_read_books(spark, data_dir))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each book in two modes: spaces only, and spaces plus control characters."""
    return _read_books(spark, data_dir).select(
        "book_id",
        text.trim_text("text", "space").alias("spaces_trimmed"),
        text.trim_text("text", "control").alias("controls_trimmed"),
    )


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each book's text to lowercase."""
    return _read_books(spark, data_dir).withColumn("text", text.lowercase_text("text"))


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each run of whitespace in the books into a single space."""
    return _read_books(spark, data_dir).withColumn(
        "text", text.normalize_whitespace("text")
    )


def strip_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate phrases from each book, leaving the rest of the text unchanged."""
    return _read_books(spark, data_dir).withColumn("text", text.strip_metadata("text"))


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each book, collapse whitespace and remove boilerplate."""
    return cleaning.clean_books(read_table(spark, data_dir, "book_texts", spread=True))


def clean_books_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``clean_books`` with lowercasing, so that boilerplate removal is case-insensitive."""
    texts = read_table(spark, data_dir, "book_texts", spread=True)
    return cleaning.clean_books(texts, trim="control", lowercase=True)


def boilerplate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the removals of each boilerplate phrase, with and without lowercasing."""
    return cleaning.boilerplate_audit(
        read_table(spark, data_dir, "book_texts", spread=True)
    )


def explode_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned books on full stops into one row per sentence, with its word count."""
    return statistics.words_per_sentence(
        statistics.explode_sentences(clean_books(spark, data_dir))
    )


def words_per_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts from ``explode_sentences`` without the sentence text."""
    return explode_sentences(spark, data_dir).drop("sentence")


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the cleaned books into one row per word, with its sentence index and position."""
    return statistics.explode_words(
        statistics.explode_sentences(clean_books(spark, data_dir))
    )
