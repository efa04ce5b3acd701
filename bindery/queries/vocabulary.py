"""Queries for corpus vocabulary, keywords and topics."""

import math

from pyspark.sql import DataFrame, SparkSession

from bindery.nlp import phrases, terms, topics
from bindery.operators import sketches, vocabulary
from bindery.sources.tables import read_table
from bindery.sources.workspace import scratch_folder, store


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency, with each word's count and the number of books that contain it."""
    return vocabulary.word_frequencies(read_table(spark, data_dir, "corpus_lines"))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative vocabulary size after each book, in corpus order."""
    return vocabulary.vocabulary_growth(read_table(spark, data_dir, "corpus_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that each make up at least 0.1% of the corpus, with approximate counts."""
    return sketches.approx_frequent_words(
        read_table(spark, data_dir, "corpus_lines", spread=True)
    )


def approx_vocabulary_by_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct word count per file, plus a corpus-wide row with a null ``file_id``.

    One sketch is saved per file, and all estimates are computed from the saved sketches alone.
    """
    corpus = read_table(spark, data_dir, "corpus_lines", spread=True)
    saved_sketches = store(
        sketches.vocabulary_sketches(corpus),
        output_dir or scratch_folder(spark, "sketches"),
    )
    per_file = sketches.estimate_vocabulary(saved_sketches, by=["file_id"])
    return per_file.unionByName(
        sketches.estimate_vocabulary(saved_sketches), allowMissingColumns=True
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations: bigrams that occur in the corpus more often than expected by chance."""
    corpus = read_table(spark, data_dir, "corpus_lines")
    return phrases.find_collocations(corpus, read_table(spark, data_dir, "stop_words"))


def concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all occurrences of the lemmas "go", "child" and "happy", with five context tokens per side."""
    corpus, lemma_forms = (
        read_table(spark, data_dir, name) for name in ("corpus_lines", "lemma_forms")
    )
    return phrases.concordance(corpus, lemma_forms, ["go", "child", "happy"], width=5)


def _term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    books = read_table(spark, data_dir, "book_texts", spread=True)
    return terms.count_terms(books, read_table(spark, data_dir, "stop_words"))


def book_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-book term counts with IDs from a shared vocabulary, excluding stop words."""
    return terms.with_term_ids(_term_counts(spark, data_dir))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms that best set each book apart."""
    return terms.extract_book_keywords(_term_counts(spark, data_dir))


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics and return term probabilities (kind ``term``) and book topic mixtures (kind ``book``).

    Only terms that appear in at least two books and at least 0.1% of all books are included.
    """
    min_books = max(
        2, math.ceil(read_table(spark, data_dir, "book_texts").count() / 1000)
    )
    model = topics.fit_topics(
        topics.filter_by_doc_frequency(_term_counts(spark, data_dir), min_books)
    )
    return model.terms.selectExpr(
        "'term' AS kind", "term AS item", "topic", "weight"
    ).union(model.books.selectExpr("'book'", "string(book_id)", "topic", "weight"))
