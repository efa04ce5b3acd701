"""Bag-of-words features for books. Terms are lower-cased tokens that start with a letter and are not stop words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, ln, lower

from bindery.functions.tokens import starts_with_letter, extract_word_tokens
from bindery.operators.joins import SkewAwareLookup
from bindery.operators.ordering import top_per_group, with_rank
from bindery.sources.workspace import checkpoint


def count_terms(books: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each book's term frequencies as ``book_id, term, occurrences``."""
    words = books.select("book_id", explode(extract_word_tokens("text")).alias("token"))
    counts = words.filter(starts_with_letter("token")).groupBy(
        "book_id", lower("token").alias("term")
    )
    counts = counts.agg(count("*").alias("occurrences"))
    stop_word_flags = stop_words.selectExpr(
        "lower(word) AS term", "true AS is_stop_word"
    ).distinct()
    return (
        SkewAwareLookup(stop_word_flags, "term")
        .attach(counts)
        .filter("is_stop_word IS NULL")
        .drop("is_stop_word")
    )


def with_term_ids(term_counts: DataFrame) -> DataFrame:
    """Add a zero-based ``term_id``, ordered by total count descending and then by term."""
    term_counts = checkpoint(term_counts)
    terms = term_counts.groupBy("term").agg(
        F.sum("occurrences").alias("total"), count("*").alias("books")
    )
    terms = with_rank(terms, [desc("total"), "term"], "term_id", first=0).drop("total")
    indexed = SkewAwareLookup(terms, "term", frequency="books").attach(term_counts)
    return indexed.select("book_id", "term", "term_id", "occurrences")


def extract_book_keywords(term_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each book's top ``k`` terms by TF-IDF ``score``, with a zero-based ``rank``."""
    term_counts = checkpoint(term_counts)
    num_books = term_counts.select("book_id").distinct().count()
    terms = term_counts.groupBy("term").agg(count("*").alias("books"))
    terms = terms.withColumn("rarity", ln(num_books / col("books")))
    scored = SkewAwareLookup(terms, "term", frequency="books").attach(term_counts)
    scored = scored.withColumn("score", col("occurrences") * col("rarity"))
    # Scores that differ only by floating-point error, such as 2 ln 2 and ln 4, must tie.
    top_terms = top_per_group(
        scored, ["book_id"], [F.round("score", 9).desc(), "term"], k
    )
    return top_terms.select("book_id", "rank", "term", "occurrences", "score")
