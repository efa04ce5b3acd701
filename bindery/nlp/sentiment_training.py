"""Sentiment model training on rated passages, using naive Bayes with word-presence features.

See Pang, Lee and Vaithyanathan, "Thumbs up? Sentiment Classification using Machine Learning
Techniques" (2002). Weights are log ratios stored as integer millionths, so sums are exact in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    when,
    zeroifnull,
)

from bindery.nlp.sentiment import (
    NEGATIVE,
    NEGATORS,
    POSITIVE,
    SentimentScorer,
    follows_negator,
    polarity_label,
)
from bindery.nlp.tokenization import detect_sentences, tokenize_in_context
from bindery.sources.workspace import checkpoint

NEGATION_PREFIX = "not_"
WEIGHT_SCALE = 1_000_000


def labelled_passages(rated_passages: DataFrame, held_out: bool) -> DataFrame:
    """Return deduplicated held-out or training passages that have text and a positive or negative label."""
    valid_passages = rated_passages.filter(
        col("text").isNotNull() & col("label").isin(POSITIVE, NEGATIVE)
    )
    valid_passages = valid_passages.filter(coalesce("held_out", lit(False)) == held_out)
    return valid_passages.select("passage_id", "text", "label").dropDuplicates(
        ["passage_id"]
    )


def train_sentiment_model(passages: DataFrame, min_passages: int = 2) -> DataFrame:
    """Compute passage counts by label and a Laplace-smoothed ``weight`` for each ``feature``.

    A feature is a lower-cased token, prefixed with ``not_`` directly after a negator.
    """
    label_counts = [
        count_if(col("label") == label).alias(f"num_{label}")
        for label in (POSITIVE, NEGATIVE)
    ]
    total_positive, total_negative = passages.agg(*label_counts).first()

    tokens = tokenize_in_context(detect_sentences(passages))
    feature = concat(
        when(follows_negator(), NEGATION_PREFIX).otherwise(""), lower("token")
    )
    passage_features = tokens.select(
        "passage_id", "label", feature.alias("feature")
    ).distinct()
    counts = passage_features.groupBy("feature").agg(*label_counts)
    counts = counts.filter(expr("num_positive + num_negative") >= min_passages)
    likelihood_ratio = f"((num_positive + 1) / {total_positive + 2}) / ((num_negative + 1) / {total_negative + 2})"
    return counts.withColumn(
        "weight", expr(f"bigint(round({WEIGHT_SCALE} * ln({likelihood_ratio})))")
    )


def learn_polarity_words(passages: DataFrame) -> DataFrame:
    """Learn a ``word, weight`` lexicon for ``SentimentScorer``, suited to texts as short as one sentence.

    Negated occurrences count towards the opposite label, and weights that are small relative to their
    standard error shrink towards zero. This stops topic words from outweighing a single informative word.
    """
    features = checkpoint(train_sentiment_model(passages, min_passages=1))
    totals = features.groupBy().sum("num_positive", "num_negative").first()
    total_positive, total_negative = (total or 1 for total in totals)
    # Balance the classes to the same number of observations, so neutral words get zero weight.
    balanced_positive = col("num_positive") * (
        (total_positive + total_negative) / (2 * total_positive)
    )
    balanced_negative = col("num_negative") * (
        (total_positive + total_negative) / (2 * total_negative)
    )
    is_negated = col("feature").startswith(NEGATION_PREFIX)
    words = features.groupBy(
        regexp_replace("feature", f"^{NEGATION_PREFIX}", "").alias("word")
    ).agg(
        (
            F.sum(when(is_negated, balanced_negative).otherwise(balanced_positive)) + 1
        ).alias("pro"),
        (
            F.sum(when(is_negated, balanced_positive).otherwise(balanced_negative)) + 1
        ).alias("con"),
    )
    # Negators already flip the next word's sign, so exclude them to avoid double counting.
    words = words.filter(~col("word").isin(*NEGATORS))
    words = words.selectExpr(
        "word", "ln(pro / con) AS odds", "1 / pro + 1 / con AS variance"
    )
    shrunk_log_odds = "odds * pow(odds, 2) / (pow(odds, 2) + variance)"
    return words.selectExpr(
        "word", f"bigint(round({WEIGHT_SCALE} * {shrunk_log_odds})) AS weight"
    )


def predict_passages(passages: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Replace each passage's ``text`` with the label ``predicted`` from all of its sentences."""
    scores = scorer.score(detect_sentences(passages), ["passage_id"])
    scored = passages.drop("text").join(scores, "passage_id", "left")
    return scored.withColumn("predicted", polarity_label(zeroifnull("score"))).drop(
        "score"
    )
