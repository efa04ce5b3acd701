"""Sentiment analysis queries for sentences, fragments and books."""

from pyspark.sql import DataFrame, SparkSession

from bindery.nlp import sentiment, sentiment_training
from bindery.operators.lengths import with_word_count
from bindery.plans import evaluation
from bindery.queries.inputs import read_scorer
from bindery.queries.lines import split_on_delimiter
from bindery.sources.tables import read_table
from bindery.sources.workspace import scratch_folder, store


def _read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_texts", spread=True)


def _read_training_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    rated_passages = read_table(spark, data_dir, "rated_passages", spread=True)
    return sentiment_training.labelled_passages(rated_passages, held_out=False)


def analyze_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment score and label of each sentence in the books."""
    return read_scorer(spark, data_dir).analyze(
        _read_books(spark, data_dir), ["book_id"]
    )


def first_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book with its word count and the sentiment label of its first sentence."""
    books = with_word_count(_read_books(spark, data_dir))
    return read_scorer(spark, data_dir).first_sentiment(books, ["book_id"])


def sentiment_arc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each book's sentiment by decile of sentence position."""
    return sentiment.sentiment_arc(
        _read_books(spark, data_dir), read_scorer(spark, data_dir)
    )


def book_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fragment sentiment labels for each book in the raw corpus."""
    corpus = read_table(spark, data_dir, "corpus_lines")
    return sentiment.book_sentiment(corpus, read_scorer(spark, data_dir))


def train_sentiment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit feature weights to the rated passages, save them, and return the saved model."""
    model = sentiment_training.train_sentiment_model(
        _read_training_passages(spark, data_dir)
    )
    return store(model, output_dir or scratch_folder(spark, "sentiment-model"))


def evaluate_sentiment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return predictions for held-out passages, saving accuracy and the confusion matrix with them."""
    rated_passages = read_table(spark, data_dir, "rated_passages", spread=True)
    output_dir = output_dir or scratch_folder(spark, "sentiment-test")
    return evaluation.evaluate_sentiment_model(rated_passages, output_dir).predictions


def learned_corpus_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a polarity model, then use it to label every corpus fragment."""
    model = sentiment_training.learn_polarity_words(
        _read_training_passages(spark, data_dir)
    )
    scorer = sentiment.SentimentScorer(
        store(model, output_dir or scratch_folder(spark, "polarity-model"))
    )
    fragments = split_on_delimiter(spark, data_dir)
    return scorer.first_labels(
        fragments, ["file_id", "line_no", "frag_idx", "num_words"]
    )
