"""Sentence splitting and tokenization. Each step replaces its input column and keeps all others."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lower,
    posexplode,
    posexplode_outer,
)

from bindery.functions.text import trim_text
from bindery.functions.tokens import extract_raw_sentences, tokens, extract_word_tokens


def detect_sentences(texts: DataFrame, column: str = "text") -> DataFrame:
    """Return one row per sentence with ``sent_idx`` and the trimmed ``sentence``, including closing punctuation."""
    exploded = texts.select(
        "*", posexplode(extract_raw_sentences(column)).alias("sent_idx", "sentence")
    )
    trimmed = exploded.drop(column).withColumn(
        "sentence", trim_text("sentence", "control")
    )
    # Only a text's last segment can be all control characters, so dropping it leaves no gap in sent_idx.
    return trimmed.filter(col("sentence") != "")


def tokenize(sentences: DataFrame) -> DataFrame:
    """Explode ``sentence`` into one row per token, with ``token_idx`` and ``token``."""
    token_cols = posexplode(tokens("sentence")).alias("token_idx", "token")
    return sentences.select("*", token_cols).drop("sentence")


def tokenize_in_context(sentences: DataFrame) -> DataFrame:
    """Tokenize sentences and add the ``previous`` and ``following`` tokens, null at sentence boundaries.

    A sentence with no tokens produces one row with null token columns.
    """
    trigrams_sql = """arrays_zip(
        _tokens,
        slice(array_prepend(_tokens, string(NULL)), 1, size(_tokens)),
        slice(_tokens, 2, size(_tokens)))"""
    passthrough_cols = [name for name in sentences.columns if name != "sentence"]
    tokenized = sentences.withColumn("_tokens", tokens("sentence"))
    tokenized = tokenized.select(
        *passthrough_cols,
        posexplode_outer(expr(trigrams_sql)).alias("token_idx", "_triple"),
    )
    return tokenized.select(
        *passthrough_cols,
        "token_idx",
        col("_triple._tokens").alias("token"),
        col("_triple.1").alias("previous"),
        col("_triple.2").alias("following"),
    )


def token_counts(tokenized: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``token``."""
    return tokenized.groupBy("token").agg(count("*").alias("occurrences"))


def lowercase_word_counts(texts: DataFrame, column: str = "text") -> DataFrame:
    """Count the ``occurrences`` of each lower-cased alphanumeric token (``word``)."""
    words = texts.select(explode(extract_word_tokens(column)).alias("token"))
    return words.groupBy(lower("token").alias("word")).agg(
        count("*").alias("occurrences")
    )
