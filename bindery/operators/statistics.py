"""Sentence, word and vocabulary statistics.

Books are split into sentences on periods, and sentences into words on runs of whitespace. Empty
strings count unless ``drop_empty`` is set, so ``"a b ."`` has two sentences, of three words and one
word. The aggregating operators accept whole books or passages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    lit,
    nullifzero,
    posexplode,
    posexplode_outer,
    size,
    try_divide,
    when,
    zeroifnull,
)

from bindery.functions.aggregates import length_at_rank, length_counts
from bindery.functions.text import split_count, split_on_periods, split_on_whitespace
from bindery.operators.ordering import with_prefix_sums
from bindery.operators.passages import is_passage_table
from bindery.sources.workspace import checkpoint


def explode_sentences(books: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per sentence, with ``sent_idx`` and the untrimmed ``sentence``."""
    sentences = posexplode(split_on_periods("text")).alias("sent_idx", "sentence")
    return books.select("*", sentences).drop("text")


def explode_words(sentences: DataFrame) -> DataFrame:
    """Explode ``sentence`` into one row per word, with ``word_idx`` and ``word``."""
    words = posexplode(split_on_whitespace("sentence")).alias("word_idx", "word")
    return sentences.select("*", words).drop("sentence")


def words_per_sentence(sentences: DataFrame) -> DataFrame:
    """Add each sentence's length as ``num_words``."""
    return sentences.withColumn("num_words", split_count("sentence"))


def sentence_parts(
    texts: DataFrame, by: Sequence[str] = (), drop_empty: bool = False
) -> DataFrame:
    """Return the ``words`` of each sentence, or of each part of a sentence that spans several passages.

    ``part_no`` is null for a complete sentence. Otherwise it increases in corpus order and is odd for
    the first part of a sentence. ``is_new_book`` is true for exactly one row per book; if the text is
    null, that row has null ``words``.
    """
    if not is_passage_table(texts):
        texts = texts.selectExpr(
            "*", "0L AS passage_no", "true AS opens_book", "true AS closes_book"
        )
    parts = texts.withColumn("_pieces", split_on_periods("text"))
    parts = parts.withColumn("_last", size("_pieces") - 1)
    parts = parts.select("*", posexplode_outer("_pieces").alias("_index", "_piece"))
    parts = parts.select(
        *by,
        "passage_no",
        expr("opens_book AND zeroifnull(_index) = 0").alias("is_new_book"),
        expr("int(NOT opens_book AND _index = 0)").alias("cut_before"),
        expr("int(NOT closes_book AND _index = _last)").alias("cut_after"),
        split_on_whitespace("_piece").alias("words"),
    )
    is_partial = expr("cut_before + cut_after > 0")
    unpadded = expr(
        "slice(words, 1 + cut_before, size(words) - cut_before - cut_after)"
    )
    words = when(is_partial, unpadded).otherwise(col("words"))
    return parts.select(
        *by,
        "is_new_book",
        when(is_partial, expr("2 * passage_no + 1 - cut_before")).alias("part_no"),
        (array_remove(words, "") if drop_empty else words).alias("words"),
    )


def explode_words_with_end_markers(
    texts: DataFrame, by: Sequence[str] = (), drop_empty: bool = False
) -> DataFrame:
    """Explode ``sentence_parts`` into one row per ``word``, with a null word marking the end of each part.

    The marker's position ``at`` equals the part's length, so one pass can count both words and sentences.
    """
    words_with_marker = array_append("words", lit(None).cast("string"))
    parts = sentence_parts(texts, by, drop_empty)
    return parts.select(
        *by,
        "is_new_book",
        "part_no",
        posexplode_outer(words_with_marker).alias("at", "word"),
    )


def _merge_sentence_parts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the partial counts of each sentence that spans passages into a single row."""
    counts = checkpoint(counts)
    start_flag = expr("part_no & 1")
    parts = with_prefix_sums(
        counts.filter("part_no IS NOT NULL"), ["part_no"], {"before": start_flag}
    )
    sum_cols = [
        name for name in counts.columns if name not in (*by, "part_no", "num_sentences")
    ]
    merged = parts.groupBy(*by, (col("before") + start_flag).alias("part_no")).agg(
        lit(1).alias("num_sentences"), *(F.sum(name).alias(name) for name in sum_cols)
    )
    return counts.filter("part_no IS NULL").unionByName(merged)


def _aggregate_by_length(
    counts: DataFrame, texts: DataFrame, by: Sequence[str], drop_empty: bool
) -> DataFrame:
    """Aggregate counts to one row per group and ``num_words``, which is null for non-sentence rows."""
    if is_passage_table(texts):
        counts = _merge_sentence_parts(counts, by)
    if drop_empty:
        counts = counts.withColumn("num_words", nullifzero("num_words"))
    sum_cols = [
        name for name in counts.columns if name not in (*by, "part_no", "num_words")
    ]
    return counts.groupBy(*by, "num_words").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _aggregate_sentence_counts(
    texts: DataFrame, by: Sequence[str], drop_empty: bool
) -> DataFrame:
    parts = sentence_parts(texts, by, drop_empty)
    counts = parts.groupBy(*by, "part_no", array_size("words").alias("num_words")).agg(
        count("*").alias("num_sentences"), count_if("is_new_book").alias("num_books")
    )
    return _aggregate_by_length(counts, texts, by, drop_empty)


def sentence_length_counts(
    texts: DataFrame, by: Sequence[str] = (), drop_empty: bool = False
) -> DataFrame:
    """Return ``num_sentences`` for each observed sentence length ``num_words``."""
    return (
        _aggregate_sentence_counts(texts, by, drop_empty)
        .filter("num_words IS NOT NULL")
        .drop("num_books")
    )


def _summarise_length_counts(
    counts: DataFrame, by: Sequence[str], extra_sum_cols: Sequence[str] = ()
) -> DataFrame:
    def sum_or_zero(column: Column | str) -> Column:
        return zeroifnull(F.sum(column))

    totals = counts.groupBy(*by).agg(
        sum_or_zero("num_books").alias("num_books"),
        sum_or_zero(expr("if(num_words IS NULL, 0, num_sentences)")).alias(
            "num_sentences"
        ),
        sum_or_zero(expr("num_words * num_sentences")).alias("num_words"),
        *(sum_or_zero(name).alias(name) for name in extra_sum_cols),
        length_counts("num_words", "num_sentences").alias("lengths"),
    )
    median = length_at_rank("lengths", expr("(num_sentences + 1) div 2"))
    return totals.withColumns(
        {
            "mean_words_per_sentence": try_divide("num_words", "num_sentences"),
            "median_words_per_sentence": median.cast("double"),
        }
    ).drop("lengths")


def sentence_statistics(
    texts: DataFrame, by: Sequence[str] = (), drop_empty: bool = False
) -> DataFrame:
    """Compute ``corpus_statistics`` without the distinct word count, which avoids shuffling words."""
    return _summarise_length_counts(
        _aggregate_sentence_counts(texts, by, drop_empty), by
    )


def corpus_statistics(
    texts: DataFrame, by: Sequence[str] = (), drop_empty: bool = False
) -> DataFrame:
    """Compute the six corpus statistics in one pass, for the whole table or for each group of books.

    They are ``num_books``, ``num_sentences``, ``num_words``, ``num_unique_words``, and the mean and
    median words per sentence. The median is not interpolated: it is the lower of two middle values.
    """
    counts = _aggregate_word_and_sentence_counts(texts, by, drop_empty)
    return statistics_from_counts(counts, texts, by, drop_empty)


def statistics_and_book_lengths(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``corpus_statistics`` and each book's ``split_count`` (as ``num_words``) in one pass."""
    counts = checkpoint(
        _aggregate_word_and_sentence_counts(passages, sentences_by=["book_id"])
    )
    # Each period splits a whitespace-delimited word in two, so subtract one word per sentence after the first.
    sentence_starts_expr = "num_sentences * coalesce(part_no & 1, 1)"
    length = expr(
        f"sum(num_sentences * num_words - {sentence_starts_expr}) + 1 AS num_words"
    )
    lengths = counts.filter("book_id IS NOT NULL").groupBy("book_id").agg(length)
    return statistics_from_counts(counts.drop("book_id"), passages), lengths


def statistics_from_counts(
    counts: DataFrame,
    texts: DataFrame,
    by: Sequence[str] = (),
    drop_empty: bool = False,
) -> DataFrame:
    """Compute the six corpus statistics from pre-aggregated counts of the texts' ``sentence_parts``.

    ``counts`` holds ``num_sentences``, ``num_books`` and ``num_unique_words`` by ``part_no`` and ``num_words``.
    """
    return _summarise_length_counts(
        _aggregate_by_length(counts, texts, by, drop_empty), by, ["num_unique_words"]
    )


def _aggregate_word_and_sentence_counts(
    texts: DataFrame,
    by: Sequence[str] = (),
    drop_empty: bool = False,
    sentences_by: Sequence[str] = (),
) -> DataFrame:
    """Count distinct words per group, and sentences and books additionally grouped by ``sentences_by``."""
    exploded = explode_words_with_end_markers(
        texts, [*by, *sentences_by], drop_empty
    ).withColumnRenamed("at", "num_words")
    is_end = col("word").isNull()
    sentence_cols = [*sentences_by, "part_no", "num_words"]
    counts = exploded.groupBy(
        *by, "word", *(when(is_end, col(name)).alias(name) for name in sentence_cols)
    ).agg(
        count_if(is_end).alias("num_sentences"),
        count_if(is_end & col("is_new_book")).alias("num_books"),
    )
    return counts.groupBy(*by, *sentence_cols).agg(
        F.sum("num_sentences").alias("num_sentences"),
        F.sum("num_books").alias("num_books"),
        count("word").alias("num_unique_words"),
    )


def count_books(texts: DataFrame) -> DataFrame:
    """Compute only ``num_books``, without reading any text."""
    books = texts.filter("opens_book") if is_passage_table(texts) else texts
    return books.agg(count("*").alias("num_books"))


def count_unique_words(texts: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Compute only ``num_unique_words``, counting distinct words exactly as written."""
    words = sentence_parts(texts, drop_empty=drop_empty).select(
        explode_outer("words").alias("word")
    )
    return words.agg(count_distinct("word").alias("num_unique_words"))


def sentence_length_distribution(texts: DataFrame) -> DataFrame:
    """Return ``sentence_length_counts`` with the ``cumulative_share`` of sentences up to each length."""
    counts = checkpoint(sentence_length_counts(texts))
    total = counts.agg(F.sum("num_sentences")).first()[0]
    counts = with_prefix_sums(counts, ["num_words"], {"shorter": col("num_sentences")})
    share = expr("shorter + num_sentences") / lit(total).cast("long")
    return counts.select(
        col("num_words").cast("int"), "num_sentences", share.alias("cumulative_share")
    )
