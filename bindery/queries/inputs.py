"""Shared helpers for loading query inputs and models from a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from bindery.nlp.annotation import Annotator
from bindery.nlp.morphology import Lexicon
from bindery.nlp.sentiment import SentimentScorer
from bindery.operators.lines import union_corpus
from bindery.operators.passages import clean_passages
from bindery.sources.tables import read_table

# The tables of raw lines, in reading order.
LINE_TABLES = ("corpus_lines", "added_lines")


def read_combined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus followed by the added lines."""
    return union_corpus(*(read_table(spark, data_dir, name) for name in LINE_TABLES))


def read_corpus_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and return its cleaned books as passages."""
    return clean_passages(read_table(spark, data_dir, "corpus_lines"))


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Build a lexicon from the spelling and lemma tables."""
    return Lexicon(
        read_table(spark, data_dir, "spelling_words"),
        read_table(spark, data_dir, "lemma_forms"),
    )


def read_annotation_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the word lists and tagged sentences, keyed by table name."""
    names = ("spelling_words", "lemma_forms", "tagged_sentences")
    return {
        name: read_table(spark, data_dir, name, spread=name == "tagged_sentences")
        for name in names
    }


def fit_annotator(spark: SparkSession, data_dir: str) -> Annotator:
    """Fit an annotator on the word lists and tagged sentences."""
    return Annotator.fit(**read_annotation_tables(spark, data_dir))


def read_scorer(spark: SparkSession, data_dir: str) -> SentimentScorer:
    """Build a sentiment scorer from the word weights in ``polarity_words``."""
    return SentimentScorer(read_table(spark, data_dir, "polarity_words"))
