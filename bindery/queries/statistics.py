"""Queries for book, sentence and word statistics."""

from pyspark.sql import DataFrame, SparkSession

from bindery.operators import cleaning, sketches, statistics
from bindery.operators.passages import clean_passages
from bindery.queries.inputs import read_combined_lines, read_corpus_passages
from bindery.queries.texts import clean_books
from bindery.sources.tables import read_table, to_text_table


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six corpus statistics for the cleaned books."""
    return statistics.corpus_statistics(clean_books(spark, data_dir))


def count_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books in the collection."""
    return statistics.count_books(read_table(spark, data_dir, "book_texts"))


def _sentence_statistic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return statistics.sentence_statistics(clean_books(spark, data_dir)).select(name)


def count_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentences in the cleaned books, including empty sentences."""
    return _sentence_statistic(spark, data_dir, "num_sentences")


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words across all sentences in the cleaned books, including empty strings."""
    return _sentence_statistic(spark, data_dir, "num_words")


def count_unique_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words in the cleaned books."""
    return statistics.count_unique_words(clean_books(spark, data_dir))


def mean_words_per_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sentence length of the cleaned books."""
    return _sentence_statistic(spark, data_dir, "mean_words_per_sentence")


def median_words_per_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median sentence length of the cleaned books."""
    return _sentence_statistic(spark, data_dir, "median_words_per_sentence")


def document_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six corpus statistics for the documents, grouped by language."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    texts = cleaning.clean_books(to_text_table(documents, "text", keep=["lang"]))
    return statistics.corpus_statistics(texts, by=["lang"])


def corpus_statistics_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six corpus statistics for the raw corpus, excluding empty words and sentences."""
    return statistics.corpus_statistics(
        read_corpus_passages(spark, data_dir), drop_empty=True
    )


def book_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentence, word and vocabulary statistics for each book in the raw corpus."""
    passages = read_corpus_passages(spark, data_dir)
    return statistics.corpus_statistics(passages, by=["book_id"]).drop("num_books")


def sentence_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw corpus's sentence length distribution, from which exact percentiles can be derived."""
    return statistics.sentence_length_distribution(
        read_corpus_passages(spark, data_dir)
    )


def approx_book_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six corpus statistics across both inputs, approximating the distinct count and median."""
    return sketches.approx_corpus_statistics(
        clean_passages(read_combined_lines(spark, data_dir))
    )
