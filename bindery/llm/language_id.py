"""Language identification with support for multilingual documents.

Each language is modelled as a distribution of hashed byte n-grams. A document is split into short word spans,
each assumed to be monolingual. Expectation-maximisation estimates the language proportions, and a language is
selected only if it raises the likelihood by more than a penalty (following Lui, Lau and Baldwin, 2014).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from bindery.llm import arrays
from bindery.llm.batches import BATCH_BYTES, Columns, map_batches, with_computed_columns
from bindery.llm.mixtures import select_components
from bindery.llm.tables import columns_except, pack_other_columns, settle

UNDETERMINED = "und"

_NGRAM_BYTES = (2, 4)
# Number of n-gram hash buckets per language, reduced if the model would otherwise exceed 64 MiB.
_BUCKETS = 2**16
_MODEL_CELLS = 2**24
_SMOOTHING = 0.01
_SPAN_WORDS = 5
# Cap on one span's evidence against a language, in nats, since the span may be a name or a quotation.
_MAX_SPAN_EVIDENCE = 10.0
_LANGUAGE_PENALTY = 12.0


class LanguageModel(NamedTuple):
    """Language labels and the per-language log-probability of every n-gram bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of all rows with non-null ``text`` and ``lang``, including duplicates."""
    texts = labelled.selectExpr("string(lang) AS lang", "string(text) AS text").dropna()
    total_count = F.sum("uses").alias("uses")
    counts = map_batches(
        texts, _count_ngrams, "lang string, bucket int, uses long", 2 * BATCH_BYTES
    )
    counts = settle(counts.groupBy("lang", "bucket").agg(total_count))
    max_buckets = _MODEL_CELLS // max(counts.select("lang").distinct().count(), 1)
    num_buckets = min(_BUCKETS, 2 ** (max_buckets.bit_length() - 1))
    rebucketed = counts.groupBy(
        "lang", (col("bucket") % num_buckets).alias("bucket")
    ).agg(total_count)
    lang_counts = (
        rebucketed.groupBy("lang")
        .agg(collect_list(struct("bucket", "uses")))
        .toArrow()
        .sort_by("lang")
    )

    log_probabilities = np.empty((len(lang_counts), num_buckets), np.float32)
    for row, entries in zip(log_probabilities, lang_counts[1]):
        bucket_counts = np.bincount(*entries.values.flatten(), minlength=num_buckets)
        row[:] = np.log(
            (1 - _SMOOTHING) * bucket_counts / bucket_counts.sum()
            + _SMOOTHING / num_buckets
        )
    return LanguageModel(lang_counts["lang"].to_pylist(), log_probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to every row, based only on its text.

    ``languages`` lists each detected ``lang`` by descending ``share``, then by name, and ``lang_pred`` is the first.
    ``score`` is its share or, if it is the only one detected, its probability against the other languages. Texts
    with no letters, or all texts if the model has no languages, get ``und`` with score 0 and an empty list.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    # A batch holds one value per span and language, so use smaller batches when there are many languages.
    batch_bytes = 8 * BATCH_BYTES // max(len(model.languages), 8)
    return with_computed_columns(
        docs, partial(_identify_batch, broadcast_model), schema, batch_bytes
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that have a primary language scoring at least ``min_score``."""
    predictions = identify_languages(pack_other_columns(docs, "text"), model)
    filtered = predictions.filter(
        (F.size("languages") > 0) & (col("score") >= min_score)
    )
    return filtered.select("text", "others.*").select(*columns_except(docs))


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the hash bucket and source word index of every n-gram."""
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    )
    for size in _NGRAM_BYTES:
        fingerprints, ngram_offsets = arrays.window_fingerprints(
            data.astype(np.uint64), offsets, size
        )
        yield (fingerprints & np.uint64(_BUCKETS - 1)).view(
            np.int64
        ), arrays.parent_indices(ngram_offsets)


def _extract_normalized_words(texts: pa.Array) -> arrays.EncodedWords:
    """Return the words that contain a letter, lower-cased and stripped to letters and combining marks."""
    words = arrays.split_words(texts)
    has_letter = np.asarray(pc.match_substring_regex(words.vocabulary, r"\pL"))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", ""
    )
    normalized = normalized.dictionary_encode()
    codes = normalized.indices.to_numpy()[words.codes[has_letter[words.codes]]]
    return arrays.EncodedWords(
        normalized.dictionary, codes, arrays.lengths_to_offsets(words.total(has_letter))
    )


def _count_ngrams(batch: pa.RecordBatch) -> Columns:
    langs, buckets, counts = [], [], []
    for lang in batch["lang"].unique():
        words = _extract_normalized_words(
            batch["text"].filter(pc.equal(batch["lang"], lang))
        )
        word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        ngrams = _hash_ngrams(words.vocabulary)
        totals = sum(
            np.bincount(bucket_ids, word_counts[word_ids], _BUCKETS)
            for bucket_ids, word_ids in ngrams
        )
        nonzero_buckets = np.flatnonzero(totals)
        langs.append(pa.repeat(lang, len(nonzero_buckets)))
        buckets.append(nonzero_buckets)
        counts.append(totals[nonzero_buckets].astype(np.int64))
    return pa.concat_arrays(langs), np.concatenate(buckets), np.concatenate(counts)


def _identify_batch(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    model: LanguageModel = shared.value
    words = _extract_normalized_words(batch["text"])
    rows = np.flatnonzero(words.counts)
    results = [(UNDETERMINED, 0.0, [])] * len(batch)
    if len(rows) and model.languages:
        num_spans = -(-words.counts[rows] // _SPAN_WORDS)
        starts = np.repeat(
            words.bounds[rows], num_spans
        ) + _SPAN_WORDS * arrays.concat_ranges(0, num_spans)
        likelihoods = _span_likelihoods(model, words, starts)
        shares, scores = select_components(likelihoods, num_spans, _LANGUAGE_PENALTY)
        for row, doc_shares, score in zip(rows, shares.T.tolist(), scores.tolist()):
            ranked = sorted(
                zip(model.languages, doc_shares), key=lambda entry: -entry[1]
            )
            results[row] = (
                ranked[0][0],
                score,
                [(lang, share) for lang, share in ranked if share],
            )
    return list(zip(*results))


def _span_likelihoods(
    model: LanguageModel, words: arrays.EncodedWords, span_starts: np.ndarray
) -> np.ndarray:
    """Return a language-by-span matrix of likelihoods, relative to each span's most likely language."""
    num_buckets = model.log_probabilities.shape[1]
    ngrams = [
        (buckets & (num_buckets - 1), word_ids)
        for buckets, word_ids in _hash_ngrams(words.vocabulary)
    ]
    log_likelihoods = []
    for log_probs in model.log_probabilities:
        per_word = sum(
            np.bincount(word_ids, log_probs[buckets], len(words.vocabulary))
            for buckets, word_ids in ngrams
        )
        log_likelihoods.append(np.add.reduceat(per_word[words.codes], span_starts))
    # The n-grams overlap, so divide by the number of times each byte was counted.
    log_likelihoods = np.array(log_likelihoods) / sum(_NGRAM_BYTES)
    return np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -_MAX_SPAN_EVIDENCE)
    )
