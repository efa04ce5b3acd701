"""Score document quality by weak supervision: rules vote or abstain, and are weighted by their agreement.

No labels are used. Each rule is assumed to be correct with a fixed probability when it votes, and
expectation-maximisation estimates those accuracies (Dawid and Skene, 1979). Fitting needs only the document
count per vote pattern, a table whose size depends on the rules rather than on the corpus.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, lit, when

from bindery.llm import arrays
from bindery.llm.batches import Columns, with_computed_columns


class Rule(NamedTuple):
    """A labelling rule that votes "bad" or "good" by SQL conditions on the metrics, and otherwise abstains."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return a column that is -1 for bad, 1 for good and 0 to abstain."""
        return expr(f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END")


RULES = (
    Rule("length", bad="n_words < 25"),
    Rule(
        "plain_words",
        bad="n_plain_words <= 0.6 * n_words",
        good="n_plain_words >= 0.85 * n_words",
    ),
    Rule(
        "short_words",
        bad="n_short_words <= 0.05 * n_words",
        good="n_short_words >= 0.2 * n_words",
    ),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule("symbols", bad="n_symbols > 0.2 * n_words"),
    Rule("letters", bad="n_letterless_words > 0.25 * n_words"),
    Rule("shouting", bad="n_upper_words > 0.4 * n_words"),
    Rule(
        "sentences",
        bad="n_words NOT BETWEEN 2 * n_sentence_ends AND 150 * n_sentence_ends",
        good="n_words BETWEEN 5 * n_sentence_ends + 1 AND 40 * n_sentence_ends",
    ),
    Rule("stutter", bad="n_doubled_words > 0.2 * n_words"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.4 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
    "n_plain_words",
    "n_short_words",
    "n_upper_words",
    "n_letterless_words",
    "n_sentence_ends",
)

_SYMBOLS = b"#*$%&|<>"
_PHRASE_WORDS = 3
_SHORT_WORD_CHARS = 3
_PLAIN_WORD = r"""^[("'“‘«¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*[)"'”’»]?[.,;:!?]?[)"'”’»]?$"""
_SENTENCE_END = r"""[.!?。][)"'”’»]*$"""
# The prior on each rule's accuracy, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10


class QualityModel(NamedTuple):
    """A fitted label model: the fraction of good documents and each rule's accuracy when it votes."""

    rules: Sequence[Rule]
    accuracies: Sequence[float]
    share_good: float

    def posterior(self) -> Column:
        """Return the probability that a document is good, given the rules' votes on its metrics."""
        weighted_votes = (
            rule.vote() * _logit(accuracy)
            for rule, accuracy in zip(self.rules, self.accuracies)
        )
        return 1 / (1 + exp(-sum(weighted_votes, lit(_logit(self.share_good)))))


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the ``MEASURES`` columns, computed independently per row. All are 0 for a null or blank text.

    Words are split on ASCII whitespace. Lines are split on line feeds and counted if they contain a word; a
    duplicate line equals an earlier one. Repeat words belong to a trigram that occurs more than once in the
    text, and a doubled word equals the previous word. Plain words are spelled and punctuated as in prose.
    """
    return with_computed_columns(
        docs, _measure_batch, ", ".join(f"{name} long" for name in MEASURES)
    )


def fit_quality_model(
    metrics: DataFrame, rules: Sequence[Rule] = RULES
) -> QualityModel:
    """Estimate the rules' accuracies from their votes on all rows, including duplicates."""
    patterns = metrics.groupBy(*(rule.vote() for rule in rules)).count().collect()
    table = np.array(sorted(patterns), float).reshape(-1, len(rules) + 1)
    votes, counts = table[:, :-1], table[:, -1]
    accuracies = np.full(len(rules), _PRIOR_ACCURACY)
    share_good = 0.5
    max_delta = math.inf
    while max_delta > 1e-9:
        log_odds = _logit(share_good) + votes @ np.log(accuracies / (1 - accuracies))
        expected_good = counts / (1 + np.exp(-log_odds))
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        updated = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        # Clamp at chance level: a rule may get zero weight, but its votes are never inverted.
        updated = np.maximum(updated, 0.5)
        max_delta = np.abs(updated - accuracies).max()
        accuracies = updated
        share_good = float((expected_good.sum() + 1) / (counts.sum() + 2))
    return QualityModel(rules, accuracies.tolist(), share_good)


def score_quality(
    metrics: DataFrame, model: QualityModel, min_quality: float = 0.5
) -> DataFrame:
    """Add the posterior ``quality``, the ``objecting_rules`` that voted "bad", and a ``kept`` flag."""
    failed_rules = array_compact(
        array(*(when(rule.vote() < 0, rule.name) for rule in model.rules))
    )
    scored = metrics.withColumns(
        {"quality": model.posterior(), "objecting_rules": failed_rules}
    )
    return scored.withColumn("kept", col("quality") >= min_quality)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _measure_batch(batch: pa.RecordBatch) -> Columns:
    words = arrays.split_words(batch["text"])
    data, offsets = arrays.flatten_bytes(words.vocabulary)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_plain = np.asarray(pc.match_substring_regex(words.vocabulary, _PLAIN_WORD))
    # Composite keys that are equal only for the same word in the same document.
    doc_word_keys = arrays.parent_indices(words.bounds) << 32 | words.codes
    n_lines, n_dup_lines = zip(
        *map(_count_lines, batch["text"].fill_null("").cast(pa.binary()).to_pylist())
    )
    return (
        words.counts,
        words.total(word_lengths),
        words.total(arrays.list_sums(np.isin(data, list(_SYMBOLS)), offsets)),
        n_lines,
        n_dup_lines,
        _count_repeat_words(doc_word_keys, words.bounds),
        arrays.list_sums(np.diff(doc_word_keys, prepend=-1) == 0, words.bounds),
        words.total(is_plain),
        words.total(is_plain & (word_lengths <= _SHORT_WORD_CHARS)),
        words.total(pc.utf8_is_upper(words.vocabulary)),
        words.total(pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))),
        words.total(pc.match_substring_regex(words.vocabulary, _SENTENCE_END)),
    )


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count_repeat_words(doc_word_keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    hashes = arrays.mix_hashes(arrays.mix_hashes(doc_word_keys + 1))
    phrases, phrase_offsets = arrays.window_fingerprints(hashes, offsets, _PHRASE_WORDS)
    starts = arrays.concat_ranges(offsets[:-1], np.diff(phrase_offsets))[
        arrays.occurrence_counts(phrases) > 1
    ]
    return arrays.list_sums(
        arrays.span_coverage_mask(starts, starts + _PHRASE_WORDS, len(doc_word_keys)),
        offsets,
    )
