"""Toxicity scoring with a weighted clause grammar.

The grammar works without training, using a small English lexicon. Fitting on labelled documents extends the
lexicon with insults in the corpus's languages and calibrates how much evidence makes a document toxic.
"""

import math
import re
from collections.abc import Mapping, Set
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    expr,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from bindery.llm import arrays
from bindery.llm.batches import Columns, map_batches, with_computed_columns
from bindery.llm.clause_grammar import Grammar, TokenKind
from bindery.llm.tables import select_texts_with_id, settle
from bindery.sources.workspace import working_copy

MAX_TRAINING_ROWS = 200_000

# The built-in words for each token kind.
_BUILT_IN_WORDS = {
    TokenKind.INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile loser moron morons scum stupid",
    TokenKind.VIOLENCE: "beat destroy hurt kill murder punch shoot stab strangle",
    TokenKind.INTENT: "will shall gonna going should i'll we'll go",
    TokenKind.PERSON: "you you're yourself he he's him she she's her they they're them",
    TokenKind.NEGATION: "not never nobody isn't aren't wasn't don't doesn't didn't won't wouldn't",
    TokenKind.REPORT: "said says wrote writes called calls claimed shouted reported quoted",
    TokenKind.QUOTE: '" “ ” « »',
    TokenKind.CLAUSE_END: ". ! ? ; but",
}
LEXICON = {
    word: (kind, 1.0)
    for kind, words in _BUILT_IN_WORDS.items()
    for word in words.split()
}
LEXICON["\n"] = (TokenKind.LINE_END, 1.0)

_TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)*|[.!?;"“”«»\n]""")
_DEFAULT_LEXICON_ENTRY = (TokenKind.OTHER, 1.0)
# Priors: the number of distinct insults in a corpus, and the probability that a document with one is toxic.
_EXPECTED_INSULTS = 50
_TOXIC_SHARE_OF_INSULTS = 0.95
_MIN_STRENGTH = 0.25
_HIGH_CONFIDENCE_STRENGTH = 0.999
_DEDUP_SHINGLE_WORDS = 5
_DEDUP_NUM_MINHASHES = 4


class ToxicityModel(NamedTuple):
    """A lexicon of token kinds and strengths, and a logistic model mapping ``log(1 + evidence)`` to a score."""

    lexicon: Mapping[str, tuple[TokenKind, float]] = LEXICON
    intercept: float = -4.0
    slope: float = 6.5


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add the number of matched clauses (``n_clauses``), their total ``evidence`` and a ``score`` from 0 to 1.

    Each row is scored from its text alone. Null or empty text has no evidence and gets the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, Grammar()))
    return with_computed_columns(
        docs, partial(_score, shared), "n_clauses long, evidence double, score double"
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Learn insults and calibrate scores from ``labels``, a table of ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_training_rows`` labelled ids are sampled by hash. Null labels are ignored, and an id with
    conflicting labels is treated as toxic. The built-in model is returned unless both classes are present.
    """
    labels = labels.dropna(subset=["doc_id", "toxic"])
    labels = labels.groupBy("doc_id").agg(expr("max(int(toxic)) > 0 AS toxic"))
    labels = settle(
        labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    )
    sample = working_copy(
        select_texts_with_id(docs).join(broadcast(labels), "doc_id"), "labelled"
    )
    weights = settle(_downweight_near_duplicates(sample))
    if weights.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    examples = sample.drop("toxic").join(broadcast(weights), "doc_id")
    # Calibrate on a holdout set, since learned words look more predictive on their own training data.
    is_holdout = pmod(xxhash64("doc_id"), lit(4)) == 0
    base_model = ToxicityModel(_learn_insults(examples.filter(~is_holdout)) | LEXICON)
    return _calibrate(base_model, examples.filter(is_holdout))._replace(
        lexicon=_learn_insults(examples) | LEXICON
    )


def _tokens(text: str | None) -> list[str]:
    return _TOKEN_PATTERN.findall((text or "").lower().replace("’", "'"))


def _score(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    (lexicon, intercept, slope), grammar = shared.value
    triggers = {
        word
        for word, (kind, _) in lexicon.items()
        if kind in (TokenKind.INSULT, TokenKind.VIOLENCE)
    }
    results = []
    for tokens in map(_tokens, batch["text"].to_pylist()):
        classified = (
            ()
            if triggers.isdisjoint(tokens)
            else (lexicon.get(token, _DEFAULT_LEXICON_ENTRY) for token in tokens)
        )
        clause_weights = list(grammar.matched_clauses(classified))
        evidence = math.fsum(clause_weights)
        score = 1 / (1 + math.exp(-intercept - slope * math.log1p(evidence)))
        results.append((len(clause_weights), evidence, score))
    return list(zip(*results))


def _downweight_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return ``doc_id, toxic, weight`` for examples with words. Near-duplicates share a total weight of 1.

    Otherwise every rare word in a heavily duplicated toxic document would look like an insult.
    """
    minhashes = settle(
        map_batches(
            examples, _compute_minhashes, "doc_id long, toxic boolean, key long"
        )
    )
    with_counts = minhashes.join(broadcast(minhashes.groupBy("key").count()), "key")
    return with_counts.groupBy("doc_id", "toxic").agg(
        (1 / F.max("count")).alias("weight")
    )


def _compute_minhashes(batch: pa.RecordBatch) -> Columns:
    shingles, offsets = arrays.split_words(batch["text"]).shingles(_DEDUP_SHINGLE_WORDS)
    rows = np.flatnonzero(np.diff(offsets))
    minhashes = []
    for _ in range(_DEDUP_NUM_MINHASHES):
        shingles = arrays.mix_hashes(shingles)
        minhashes.append(np.minimum.reduceat(shingles.view(np.int64), offsets[rows]))
    rows = np.tile(rows, _DEDUP_NUM_MINHASHES)
    return (
        batch["doc_id"].take(rows),
        batch["toxic"].take(rows),
        np.concatenate(minhashes),
    )


def _learn_insults(examples: DataFrame) -> dict[str, tuple[TokenKind, float]]:
    """Return lexicon entries for likely insults, using the posterior probability as each word's strength.

    Assumes that documents with an insult are nearly all toxic, while those with any other word are toxic at
    the base rate. A toxic document with a high-confidence insult is not evidence against its other words.
    """
    doc_freqs = settle(_weighted_doc_frequencies(examples, unless=frozenset()))
    num_words, toxic_weight, clean_weight = doc_freqs.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    base_rate = toxic_weight / (toxic_weight + clean_weight) if toxic_weight else 1
    if base_rate >= _TOXIC_SHARE_OF_INSULTS:
        return {}
    log_odds = (
        math.log(min(_EXPECTED_INSULTS / num_words, 0.01))
        + col("toxic") * math.log(_TOXIC_SHARE_OF_INSULTS / base_rate)
        + col("clean") * math.log((1 - _TOXIC_SHARE_OF_INSULTS) / (1 - base_rate))
    )
    strength = F.round(1 / (1 + exp(-log_odds)), 6)

    def collect_insults(
        counts: DataFrame, min_strength: float
    ) -> dict[str, tuple[TokenKind, float]]:
        rows = (
            counts.filter(strength >= min_strength).select("word", strength).collect()
        )
        return {word: (TokenKind.INSULT, value) for word, value in rows}

    high_confidence = collect_insults(doc_freqs, _HIGH_CONFIDENCE_STRENGTH)
    residual = _weighted_doc_frequencies(
        examples.filter("toxic"), unless=frozenset(high_confidence)
    ).drop("clean")
    return (
        collect_insults(residual.join(doc_freqs.drop("toxic"), "word"), _MIN_STRENGTH)
        | high_confidence
    )


def _weighted_doc_frequencies(examples: DataFrame, unless: Set[str]) -> DataFrame:
    """Sum ``toxic`` and ``clean`` document weights per word, skipping documents with any word in ``unless``."""
    counts = map_batches(
        examples,
        partial(_count_words, unless),
        "word string, toxic double, clean double",
    )
    return counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_words(unless: Set[str], batch: pa.RecordBatch) -> Columns:
    token_sets = (set(_tokens(text)) for text in batch["text"].to_pylist())
    distinct = pa.array(
        (tokens if unless.isdisjoint(tokens) else () for tokens in token_sets),
        pa.list_(pa.string()),
    )
    words = distinct.flatten().dictionary_encode()
    rows = arrays.parent_indices(distinct.offsets.to_numpy())
    weights = np.asarray(batch["weight"])[rows]
    is_toxic = np.asarray(batch["toxic"])[rows]
    return words.dictionary, *(
        np.bincount(words.indices, weights * mask) for mask in (is_toxic, ~is_toxic)
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression to an evidence histogram, regularised towards the current coefficients."""
    evidence_bin = F.round(log1p("evidence"), 2)
    histogram = (
        score_toxicity(examples, model)
        .groupBy(evidence_bin, "toxic")
        .agg(F.sum("weight"))
        .collect()
    )
    bins, is_toxic, weights = np.array(sorted(histogram), float).reshape(-1, 3).T
    features = np.column_stack([np.ones_like(bins), bins])
    coefficients = prior = np.array([model.intercept, model.slope])
    step = np.inf
    # Each step maximises a quadratic lower bound (Jaakkola and Jordan, 2000), so it cannot overshoot.
    while np.abs(step).max() > 1e-7:
        log_odds = np.maximum(np.abs(features @ coefficients), 1e-9)
        curvature = features.T * (
            weights * np.tanh(log_odds / 2) / (2 * log_odds)
        ) @ features + np.eye(2)
        step = (
            np.linalg.solve(
                curvature, features.T @ (weights * (is_toxic - 0.5)) + prior
            )
            - coefficients
        )
        coefficients = coefficients + step
    return ToxicityModel(model.lexicon, *coefficients.round(4).tolist())
