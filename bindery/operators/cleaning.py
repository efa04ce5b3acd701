"""Operators for cleaning text and auditing boilerplate removal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_size,
    count_if,
    inline,
    lit,
    regexp_extract_all,
    struct,
    zeroifnull,
)

from bindery.functions.text import (
    BOILERPLATE,
    TrimMode,
    clean_text,
    normalize_text,
    phrase_pattern,
)


def clean_books(
    books: DataFrame,
    trim: TrimMode = "space",
    lowercase: bool = False,
    phrases: Sequence[str] = BOILERPLATE,
) -> DataFrame:
    """Trim ``text``, optionally lowercase it, collapse whitespace and remove boilerplate.

    Group lines into books before cleaning, because cleaning removes the book marker.
    """
    return books.withColumn("text", clean_text("text", trim, lowercase, phrases))


def boilerplate_audit(
    books: DataFrame, phrases: Sequence[str] = BOILERPLATE
) -> DataFrame:
    """Count deletions, affected books and deletions after lowercasing for each phrase."""
    pattern = lit(phrase_pattern(phrases))
    matches = books.select(
        regexp_extract_all(normalize_text("text"), pattern, 0).alias("as_written"),
        regexp_extract_all(normalize_text("text", "control", True), pattern, 0).alias(
            "lowered"
        ),
    )

    def count_deletions(column: str, phrase: str) -> Column:
        return zeroifnull(
            F.sum(array_size(column) - array_size(array_remove(column, phrase)))
        )

    phrase_stats = (
        struct(
            lit(phrase).alias("phrase"),
            count_deletions("as_written", phrase).alias("num_deleted"),
            count_if(array_contains("as_written", phrase)).alias("num_books"),
            count_deletions("lowered", phrase).alias("num_deleted_lowercase"),
        )
        for phrase in phrases
    )
    return matches.agg(array(*phrase_stats).alias("rows")).select(inline("rows"))
