"""Lexicon-based sentiment analysis, using word weights that are supplied or learned from rated passages.

A sentence's score is the sum of its tokens' weights, with the sign reversed directly after a
negator. Scores of 0 or more are labelled ``positive`` and lower scores ``negative``.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    lower,
    struct,
    when,
)

from bindery.functions.text import trim_text
from bindery.functions.tokens import extract_first_raw_sentence
from bindery.nlp.tokenization import detect_sentences, tokenize_in_context
from bindery.operators.blocks import line_key
from bindery.operators.books import assign_book_ids
from bindery.operators.joins import SkewAwareLookup
from bindery.operators.lines import split_on_delimiter
from bindery.sources.workspace import with_row_key

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
NEGATORS = ("not", "no", "never")


def follows_negator() -> Column:
    """Check whether the ``previous`` token is a negator (case-insensitive)."""
    return lower(coalesce("previous", lit(""))).isin(*NEGATORS)


def polarity_label(score: Column) -> Column:
    """Map a score to its sentiment label, or to ``neutral`` if it is null."""
    return when(score >= 0, POSITIVE).when(score < 0, NEGATIVE).otherwise(NEUTRAL)


class SentimentScorer:
    """Scores texts with a raw ``word, weight`` lexicon. Duplicate words keep their maximum weight.

    In all methods, ``key`` lists non-null columns that uniquely identify each input row.
    """

    def __init__(self, polarity_words: DataFrame):
        valid_entries = polarity_words.dropna(subset=["word", "weight"])
        weights = valid_entries.groupBy(lower("word").alias("word")).agg(
            F.max("weight").alias("weight")
        )
        self._weights = SkewAwareLookup(weights, "word")

    def save(self, path: str) -> None:
        """Write the weights as a new Parquet table."""
        self._weights.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scorer from a Parquet table of ``word, weight``."""
        return cls(spark.read.parquet(path))

    def score(self, sentences: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return the total ``score`` of each group's sentences, or null if they have no tokens."""
        tokens = self._weigh(
            tokenize_in_context(sentences.select(*group_cols, "sentence"))
        )
        return tokens.groupBy(*group_cols).agg(F.sum("_weight").alias("score"))

    def analyze(self, texts: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return one row per sentence with the key, ``sent_idx``, ``score`` and ``sentiment``."""
        scores = self.score(
            detect_sentences(texts.select(*key, "text")), [*key, "sent_idx"]
        )
        return scores.withColumn("sentiment", polarity_label(col("score")))

    def first_labels(self, texts: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the key and the ``sentiment`` of each text's first sentence (``neutral`` if it has none)."""
        scores = self.score(texts.select(*key, _first_sentence()), key)
        return scores.select(*key, polarity_label(col("score")).alias("sentiment"))

    def first_sentiment(self, texts: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Add the label from ``first_labels`` to every row. Omitting ``key`` triggers a checkpoint."""
        if not key:
            return self.first_sentiment(with_row_key(texts, "_row"), ["_row"]).drop(
                "_row"
            )
        sentences = texts.drop("sentiment").select(
            *key, struct("*").alias("_whole"), _first_sentence()
        )
        # Store the original row on the first token only, so a single aggregation can recover it.
        tokens = tokenize_in_context(sentences).withColumn(
            "_whole", expr("if(token_idx > 0, NULL, _whole)")
        )
        original_row = first("_whole", ignorenulls=True).alias("_whole")
        label = polarity_label(F.sum("_weight")).alias("sentiment")
        return (
            self._weigh(tokens)
            .groupBy(*key)
            .agg(original_row, label)
            .select("_whole.*", "sentiment")
        )

    def _weigh(self, tokens: DataFrame) -> DataFrame:
        """Add the signed ``_weight``, keeping only each sentence's first row and rows with a non-zero weight."""
        weight = (
            when(col("_weight").isNull(), expr("if(token_idx IS NULL, NULL, 0)"))
            .when(follows_negator(), -col("_weight"))
            .otherwise(col("_weight"))
        )
        tokens = self._weights.attach(tokens, on=lower("token"), prefix="_")
        return tokens.filter("zeroifnull(token_idx) = 0 OR _weight != 0").withColumn(
            "_weight", weight
        )


def _first_sentence() -> Column:
    return trim_text(extract_first_raw_sentence("text"), "control").alias("sentence")


def book_sentiment(lines: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Count each book's fragments by label and compute the ``negative_share`` of non-neutral fragments."""
    fragments = split_on_delimiter(assign_book_ids(lines), keep_all_lines=True)
    labels = scorer.first_labels(fragments, ["book_id", *line_key(lines), "frag_idx"])
    label_counts = (
        expr(f"count(frag_idx) FILTER (WHERE sentiment = '{label}')").alias(
            f"num_{label}"
        )
        for label in (POSITIVE, NEGATIVE, NEUTRAL)
    )
    negative_share = expr("try_divide(num_negative, num_positive + num_negative)")
    return (
        labels.groupBy("book_id")
        .agg(*label_counts)
        .withColumn("negative_share", negative_share)
    )


def sentiment_arc(books: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Return the sentence count, negative count and mean score per book and position decile (``tenth``)."""
    sentences = scorer.analyze(books, ["book_id"])
    sentences = sentences.withColumn(
        "total", count("*").over(Window.partitionBy("book_id"))
    )
    return sentences.groupBy(
        "book_id", expr("int(10L * sent_idx div total)").alias("tenth")
    ).agg(
        count("*").alias("num_sentences"),
        count_if(col("sentiment") == NEGATIVE).alias("num_negative"),
        avg("score").alias("mean_score"),
    )
