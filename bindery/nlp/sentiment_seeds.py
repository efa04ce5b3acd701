"""Sentiment lexicon induction from an unlabelled corpus and a few seed words.

Words of the same polarity tend to co-occur in sentences (Turney, "Thumbs Up or Thumbs Down?", 2002). A word's
weight is therefore the mean polarity of the rest of its sentences, normalized by that of the seeds' contexts.
The first iteration uses only the seeds, and each later one uses the previous weights. Sums use integers, so
the result does not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    signum,
    when,
    zeroifnull,
)

from bindery.functions.tokens import starts_with_letter
from bindery.nlp.sentiment import NEGATORS, follows_negator
from bindery.nlp.tokenization import detect_sentences, tokenize_in_context
from bindery.operators.joins import SkewAwareLookup
from bindery.operators.placement import build_partitioner
from bindery.sources.workspace import checkpoint

POSITIVE_SEEDS = ("good", "happy")
NEGATIVE_SEEDS = ("bad", "sad")
SEED_WEIGHT = 1_000

# Pseudocount of neutral sentences added to each word for smoothing.
_NEUTRAL_PRIOR_COUNT = 20
# Subtracted from each weight's magnitude, since names and topic words pick up their books' overall polarity.
_BACKGROUND = 0.1


def learn_polarity_from_seeds(
    texts: DataFrame,
    key: Sequence[str],
    positive_seeds: Sequence[str] = POSITIVE_SEEDS,
    negative_seeds: Sequence[str] = NEGATIVE_SEEDS,
    num_iterations: int = 3,
) -> DataFrame:
    """Learn a ``word, weight`` lexicon for ``SentimentScorer``. ``key`` uniquely identifies rows of ``texts``.

    ``num_iterations`` limits how far polarity propagates from the seeds. Large values cause topic drift.
    """
    seeds = {word.lower(): SEED_WEIGHT for word in positive_seeds} | {
        word.lower(): -SEED_WEIGHT for word in negative_seeds
    }
    if not seeds:
        raise ValueError("There must be at least one seed word")
    seed_weights = map_from_arrays(lit(list(seeds)), lit(list(seeds.values())))
    weights = texts.sparkSession.range(1, numPartitions=1).select(
        explode(seed_weights).alias("word", "weight")
    )

    # Repartition the texts once for all iterations to avoid shuffling the much larger token table.
    partitioner = build_partitioner(texts, key)
    partitioned = (
        partitioner(texts.select(*key, "text")).sortWithinPartitions(*key).persist()
    )
    tokens = tokenize_in_context(detect_sentences(partitioned))
    tokens = tokens.withColumns(
        {"word": lower("token"), "sign": when(follows_negator(), -1).otherwise(1)}
    )
    tokens = tokens.filter(starts_with_letter("word") & ~col("word").isin(*NEGATORS))
    try:
        for _ in range(num_iterations):
            weighted_tokens = SkewAwareLookup(weights, "word").attach_each(
                tokens, {"": col("word")}, partitioner
            )
            context_stats = _aggregate_context_polarity(
                weighted_tokens, [*key, "sent_idx"]
            )
            weights = _weights(
                checkpoint(context_stats.withColumn("seed", seed_weights[col("word")]))
            )
    finally:
        partitioned.unpersist()
    return weights


def _aggregate_context_polarity(
    tokens: DataFrame, sentence_key: Sequence[str]
) -> DataFrame:
    """Count each word's ``uses`` and sum its context polarity (``mood``), with and without negation signs."""
    tokens = tokens.withColumn("own", expr("sign * zeroifnull(weight)"))
    tokens = tokens.withColumn(
        "total", F.sum("own").over(Window.partitionBy(*sentence_key))
    )
    context_polarity = (
        f"bigint({SEED_WEIGHT} * tanh((total - own) / {SEED_WEIGHT})) AS mood"
    )
    occurrences = tokens.selectExpr("word", "sign", context_polarity)
    agg_exprs = (
        "count(*) uses",
        "sum(sign) signs",
        "sum(mood) mood",
        "sum(sign * mood) signed_mood",
    )
    return occurrences.groupBy("word").agg(*map(expr, agg_exprs))


def _weights(context_stats: DataFrame) -> DataFrame:
    def sum_with_seed_sign(value: Column) -> Column:
        return zeroifnull(F.sum(value * signum("seed").cast("int")))

    mean_polarity, seed_polarity, seed_signs, seed_occurrences = context_stats.agg(
        expr("zeroifnull(sum(mood) / sum(uses))"),
        sum_with_seed_sign(col("signed_mood")),
        sum_with_seed_sign(col("signs")),
        expr("sum(uses) FILTER (WHERE seed IS NOT NULL)"),
    ).first()
    mean_seed_polarity = (seed_polarity - mean_polarity * seed_signs) / (
        seed_occurrences or 1
    )
    # The seeds provide no signal unless they co-occur with words of the same polarity.
    scale = 1 / mean_seed_polarity if mean_seed_polarity > 0 else 0.0
    relative_polarity = (
        (col("signed_mood") - mean_polarity * col("signs"))
        / (col("uses") + _NEUTRAL_PRIOR_COUNT)
        * scale
    )
    magnitude = least(greatest(F.abs(relative_polarity) - _BACKGROUND, lit(0)), lit(1))
    weight = coalesce(
        "seed", (SEED_WEIGHT * signum(relative_polarity) * magnitude).cast("long")
    )
    return context_stats.select("word", weight.alias("weight")).filter("weight != 0")
