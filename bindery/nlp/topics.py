"""Topic modelling with probabilistic latent semantic analysis (Hofmann, 1999), fitted by EM.

The model is a table with one row per term, so the vocabulary has no size limit. Each iteration joins
it to the books' term counts, infers each book's topic weights within its partition using NumPy,
and aggregates the expected term counts per topic into the next model.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, posexplode

from bindery.operators.joins import SkewAwareLookup
from bindery.sources.workspace import checkpoint

# Initialize each topic from about this many books, plus the corpus scaled to this fraction of their size.
INIT_BOOKS = 30
INIT_BACKGROUND_WEIGHT = 0.3
# Maximum relative noise applied to the initial term counts to break symmetry between topics.
INIT_NOISE = 0.5
# Updates of a book's topic weights per EM iteration. They need no shuffle and speed up convergence.
TOPIC_WEIGHT_ITERATIONS = 10
# Pseudocount added to every term in every topic to avoid zero probabilities.
TERM_SMOOTHING = 0.01

Batches = Iterator[pa.RecordBatch]


class TopicModel(NamedTuple):
    """A fitted model as two tables: ``term, topic, weight`` and ``book_id, topic, weight``.

    Each topic's term weights sum to 1, and so do each book's topic weights.
    """

    terms: DataFrame
    books: DataFrame


def filter_by_doc_frequency(term_counts: DataFrame, min_books: int) -> DataFrame:
    """Keep the counts of terms that appear in at least ``min_books`` books."""
    term_counts = checkpoint(term_counts)
    terms = term_counts.groupBy("term").agg(count("*").alias("books"))
    terms = terms.withColumn("is_shared", col("books") >= min_books)
    return (
        SkewAwareLookup(terms, "term", frequency="books")
        .attach(term_counts)
        .filter("is_shared")
        .drop("is_shared")
    )


def fit_topics(
    term_counts: DataFrame,
    num_topics: int = 10,
    tolerance: float = 0.005,
    seed: int = 0,
) -> TopicModel:
    """Fit a topic model to ``book_id, term, occurrences``, initializing each topic from a few random books.

    Iterates until the mean log-likelihood per occurrence improves by less than ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    topics = [f"topic_{topic_idx}" for topic_idx in range(num_topics)]
    topic_schema = ", ".join(f"{topic} double" for topic in topics)
    compute_expected_counts, infer_book_topics = _make_expectation_steps(topics)
    counts = checkpoint(
        _partition_by_book(term_counts.select("book_id", "term", "occurrences"))
    )

    model = _TermProbabilities(_init_expected_counts(counts, topics, seed), topics)
    expected_counts_schema = (
        f"term string, books long, uses double, fit double, {topic_schema}"
    )
    log_likelihood, improvement = -math.inf, math.inf
    while improvement >= tolerance:
        model = _TermProbabilities(
            model.attach(counts).mapInArrow(
                compute_expected_counts, expected_counts_schema
            ),
            topics,
        )
        log_likelihood, improvement = (
            model.earlier_fit,
            model.earlier_fit - log_likelihood,
        )
    book_topics = model.attach(counts).mapInArrow(
        infer_book_topics, f"book_id long, {topic_schema}"
    )

    weights = posexplode(array(*topics)).alias("topic", "weight")
    return TopicModel(
        model.table().select("term", weights), book_topics.select("book_id", weights)
    )


def _partition_by_book(df: DataFrame) -> DataFrame:
    return df.repartition("book_id").sortWithinPartitions("book_id", "term")


def _init_expected_counts(counts: DataFrame, topics: list[str], seed: int) -> DataFrame:
    """Initialize each topic's expected counts from one hash bucket of books, plus a small corpus background.

    Assigning every book to a topic would make the topics more similar, and slower to diverge, as the
    corpus grows.
    """
    num_buckets = max(
        counts.select("book_id").distinct().count() // INIT_BOOKS, len(topics)
    )
    bucket = f"pmod(xxhash64({seed}, book_id), {num_buckets})"
    expected_counts = (
        f"""occurrences * (int({bucket} = {topic_idx}) + {INIT_BACKGROUND_WEIGHT / num_buckets}D)
            * (1 + {INIT_NOISE}D * xxhash64({seed}, {topic_idx}, term) / {2**63}D) AS {topic}"""
        for topic_idx, topic in enumerate(topics)
    )
    return counts.selectExpr(
        "term", "1L AS books", "occurrences AS uses", "0D AS fit", *expected_counts
    )


class _TermProbabilities:
    """The M-step: normalizes each topic's expected counts into term probabilities.

    ``earlier_fit`` is the mean log-likelihood under the model that produced the expected counts.
    """

    def __init__(self, expected_counts: DataFrame, topics: list[str]):
        stat_sums = (F.sum(name).alias(name) for name in ("books", "uses", "fit"))
        topic_sums = (
            expr(f"sum({topic}) + {TERM_SMOOTHING}D AS {topic}") for topic in topics
        )
        self._credits = SkewAwareLookup(
            expected_counts.groupBy("term").agg(*stat_sums, *topic_sums),
            "term",
            frequency="books",
        )
        occurrences, log_likelihood, *totals = (
            self._credits.table.groupBy().sum("uses", "fit", *topics).first()
        )
        self.earlier_fit = log_likelihood / occurrences if occurrences else 0.0
        self._shares = [
            f"{topic} / {total or 1}D AS {topic}"
            for topic, total in zip(topics, totals)
        ]

    def table(self) -> DataFrame:
        """Return one row per term, with a probability column per topic."""
        return self._credits.table.selectExpr("term", *self._shares)

    def attach(self, counts: DataFrame) -> DataFrame:
        """Join the probability columns to term counts sorted by book, preserving that order."""
        joined = self._credits.attach(counts).selectExpr(*counts.columns, *self._shares)
        # A broadcast join preserves the partitioning by book; a shuffle join does not.
        return joined if self._credits.is_small else _partition_by_book(joined)


def _make_expectation_steps(
    topics: list[str],
) -> tuple[Callable[[Batches], Batches], ...]:
    """Build the two ``mapInArrow`` functions as closures, so executors do not need this package installed."""

    def rebatch_by_book(batches: Batches) -> Iterator[pa.Table]:
        """Realign batches sorted by book so that no book is split across batches."""
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            book_ids = table["book_id"].to_numpy()
            last_book_start = int(np.argmax(book_ids == book_ids[-1]))
            if last_book_start:
                yield table.slice(0, last_book_start)
            pending = table.slice(last_book_start).to_batches()
        if pending:
            yield pa.Table.from_batches(pending)

    def run_e_step(table: pa.Table) -> tuple[np.ndarray, ...]:
        """Return book IDs, their topic weights, and each row's expected topic counts and log-likelihood."""
        book_ids = table["book_id"].to_numpy()
        occurrences = table["occurrences"].to_numpy()
        starts = np.flatnonzero(np.r_[True, book_ids[1:] != book_ids[:-1]])
        sizes = np.diff(np.r_[starts, len(book_ids)])
        probabilities = np.stack([table[topic].to_numpy() for topic in topics])
        topic_weights = np.full((len(topics), len(starts)), 1 / len(topics))
        for _ in range(TOPIC_WEIGHT_ITERATIONS):
            expected_counts = np.repeat(topic_weights, sizes, axis=1)
            expected_counts *= probabilities
            likelihood = expected_counts.sum(axis=0)
            expected_counts *= occurrences / likelihood
            topic_weights = np.add.reduceat(expected_counts, starts, axis=1)
            topic_weights /= topic_weights.sum(axis=0)
        return (
            book_ids[starts],
            topic_weights,
            expected_counts,
            occurrences * np.log(likelihood),
        )

    def compute_expected_counts(batches: Batches) -> Batches:
        for table in rebatch_by_book(batches):
            terms = table["term"].combine_chunks().dictionary_encode()
            term_indices = terms.indices.to_numpy()
            _, _, expected_counts, log_likelihood = run_e_step(table)
            sums = (
                np.bincount(term_indices, weights=values)
                for values in (table["occurrences"], log_likelihood, *expected_counts)
            )
            names = ["term", "books", "uses", "fit", *topics]
            yield pa.record_batch(
                [terms.dictionary, np.bincount(term_indices), *sums], names
            )

    def infer_book_topics(batches: Batches) -> Batches:
        for table in rebatch_by_book(batches):
            book_ids, topic_weights, _, _ = run_e_step(table)
            yield pa.record_batch([book_ids, *topic_weights], ["book_id", *topics])

    return compute_expected_counts, infer_book_topics
