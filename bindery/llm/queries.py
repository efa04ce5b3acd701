"""Queries that run each operator on a corpus directory's ``documents`` table and return auditable results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    sha2,
    trim,
)

from bindery.functions.text import normalize_whitespace
from bindery.llm.bpe import round_trip
from bindery.llm.exact_dedup import mark_exact_duplicates
from bindery.llm.jaccard_join import cluster_near_duplicates
from bindery.llm.language_id import fit_language_model, identify_languages
from bindery.llm.license_templates import TEMPLATES, Template
from bindery.llm.licenses import scan_licenses
from bindery.llm.line_dedup import remove_repeated_chunks
from bindery.llm.packing import pack_documents
from bindery.llm.quality import fit_quality_model, score_quality, measure_quality
from bindery.llm.substring_dedup import remove_repeated_passages
from bindery.llm.tables import settle
from bindery.llm.toxicity import fit_toxicity_model, score_toxicity
from bindery.sources.tables import read_table, table_path

# The licence report counts every occurrence of these phrases.
BASE_NOTICES = (
    Template("mit", "[under the mit license]"),
    Template("apache-2", "[apache license version 2]"),
    Template("cc-by-nc", "[cc by nc]"),
)


def default_tokenizer() -> str:
    """Return the URI of the end-of-word BPE vocabulary in the local ``TOKENIZER_DIR`` directory."""
    return "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip(_read_documents(spark, data_dir), default_tokenizer()).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the documents for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id", held_out, "score", expr("int(score >= 0.5) AS predicted"), "n_clauses"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and quality. Very short or mostly repeated texts are always rejected."""
    metrics = settle(
        measure_quality(_read_documents(spark, data_dir)).drop("text", "lang")
    )
    scored = score_quality(metrics, fit_quality_model(metrics))
    scored = scored.withColumn(
        "base_failed", expr("n_words < 50 OR 2 * n_repeat_words > n_words")
    )
    return scored.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept AND NOT base_failed AS kept",
        "quality",
        "array_join(objecting_rules, ',') AS objecting_rules",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, returning word counts and a digest of the remaining words."""
    rewritten = remove_repeated_passages(_read_documents(spark, data_dir), window=20)
    normalized_text = trim(normalize_whitespace(coalesce("text", lit(""))))
    return rewritten.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 85% similarity of 4-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir),
        shingle_words=4,
        threshold=0.85,
        count_links=True,
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and the positions of the three base phrases."""
    scanned = scan_licenses(_read_documents(spark, data_dir), BASE_NOTICES + TEMPLATES)
    base_matches = F.filter(
        "notices", lambda notice: notice["template"] < len(BASE_NOTICES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(notices.score), 0D) AS score",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, holding out a quarter of the documents for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    languages = array_join("languages.lang", ",").alias("languages")
    return predictions.select("doc_id", held_out, "lang_pred", "score", languages)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the latest document (largest id) as kept."""
    return mark_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each piece."""
    return pack_documents(
        _read_documents(spark, data_dir), default_tokenizer(), capacity=2048, end_id=0
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the blocks of lines that occur earlier in the corpus."""
    rewritten = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return rewritten.select("doc_id", "n_lines", "n_removed_lines", "text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")
