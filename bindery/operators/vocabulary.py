"""Exact word counts for the raw corpus. Words are non-empty strings delimited by periods or whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    when,
)

from bindery.functions.text import extract_words
from bindery.operators.books import build_book_pieces
from bindery.operators.ordering import with_rank, with_prefix_sums


def word_counts(lines: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in the lines."""
    words = lines.select(explode(extract_words("line")).alias("word"))
    return words.groupBy("word").agg(count("*").alias("occurrences"))


def word_frequencies(lines: DataFrame) -> DataFrame:
    """Return each word's ``occurrences``, document frequency ``num_books`` and 1-based ``rank``."""
    words = build_book_pieces(lines).select(
        "book_id", explode(extract_words("text")).alias("word")
    )
    counts = words.groupBy("word").agg(
        count("*").alias("occurrences"), count_distinct("book_id").alias("num_books")
    )
    return with_rank(counts, [desc("occurrences"), "word"])


def vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Return each book's word count, its number of previously unseen words, and running totals of both."""
    # Append a null end marker to each chunk of a book; its position equals the chunk's word count.
    # This lets a single pass find both each word's first book and each book's length.
    words = array_append(extract_words("text"), lit(None).cast("string"))
    words = build_book_pieces(lines).select(
        "book_id", posexplode(words).alias("at", "word")
    )
    is_end = col("word").isNull()
    partial_aggs = words.groupBy(
        "word", when(is_end, col("book_id")).alias("sized_book")
    ).agg(
        F.min("book_id").alias("book_id"),
        F.sum(when(is_end, col("at")).otherwise(0)).alias("num_words"),
    )
    books = partial_aggs.groupBy("book_id").agg(
        F.sum("num_words").alias("num_words"), count("word").alias("new_words")
    )
    increments = {
        "total_words": col("num_words"),
        "total_unique_words": col("new_words"),
    }
    books = with_prefix_sums(books, ["book_id"], increments)
    return books.withColumns(
        {name: col(name) + increment for name, increment in increments.items()}
    )
