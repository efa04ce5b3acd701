"""Tests for sentiment scoring with word weights and for learning weights from rated passages."""

from pyspark.sql.functions import col, expr

from bindery.nlp.sentiment import NEGATORS, SentimentScorer
from bindery.nlp.sentiment_seeds import learn_polarity_from_seeds
from bindery.nlp.sentiment_training import (
    labelled_passages,
    learn_polarity_words,
    train_sentiment_model,
)
from bindery.plans.evaluation import evaluate_sentiment_model
from bindery.queries import inputs, lines, sentiment
from bindery.sources.tables import read_table
from tests import brute_force
from tests.helpers import create_df, collect_rows, table

SWAPPED_LABEL = "decode(label, 'positive', 'negative', 'negative', 'positive', label)"


def first_labels(spark, scorer, texts):
    labelled = scorer.first_sentiment(
        create_df(spark, "id int, text string", enumerate(texts)), ["id"]
    )
    return {text: label for _, text, label in collect_rows(labelled)}


def test_label_uses_only_first_sentence_and_negation_affects_only_next_token(spark):
    scorer = SentimentScorer(table(spark, "polarity_words", [("good", 2), ("bad", -1)]))
    expected = {
        "Bad. Good. Good.": "negative",
        "NOT good": "negative",
        "not so good": "positive",
        "never bad": "positive",
        "unlisted": "positive",
        " \x1a": "neutral",
        None: "neutral",
    }
    assert first_labels(spark, scorer, expected) == expected


def test_always_negated_word_is_learned_with_opposite_sign(spark):
    rated = [
        ("a good one", "positive"),
        ("a not dull one", "positive"),
        ("a bad one", "negative"),
    ] * 4
    passages = table(
        spark,
        "rated_passages",
        [(passage_id, *row) for passage_id, row in enumerate(rated)],
    )
    expected = {
        "good": "positive",
        "not good": "negative",
        "bad": "negative",
        "dull": "negative",
    }
    assert (
        first_labels(spark, SentimentScorer(learn_polarity_words(passages)), expected)
        == expected
    )


def test_swapping_labels_negates_every_weight(spark, small_dir):
    passages = labelled_passages(
        read_table(spark, small_dir, "rated_passages"), held_out=False
    )
    weights = train_sentiment_model(passages).select("feature", "weight")
    swapped = train_sentiment_model(passages.withColumn("label", expr(SWAPPED_LABEL)))
    assert collect_rows(weights) == collect_rows(
        swapped.select("feature", -col("weight"))
    )


def baseline_accuracy(rated):
    """Return the accuracy of classifying held-out passages by the sign of their summed distinct feature weights."""
    weights = dict(
        collect_rows(
            train_sentiment_model(labelled_passages(rated, False)).select(
                "feature", "weight"
            )
        )
    )
    is_correct = []
    for _, text, label in collect_rows(labelled_passages(rated, held_out=True)):
        features = set()
        for sentence in brute_force.sentences(text):
            words = [token.lower() for token in brute_force.tokens(sentence)]
            features |= {
                "not_" * (prev_word in NEGATORS) + word
                for prev_word, word in zip(["", *words], words)
            }
        is_correct.append(
            (sum(weights.get(feature, 0) for feature in features) >= 0)
            == (label == "positive")
        )
    return sum(is_correct) / len(is_correct)


def test_held_out_accuracy_is_high_without_label_leakage(spark, medium_dir, tmp_path):
    rated = read_table(spark, medium_dir, "rated_passages")
    result = evaluate_sentiment_model(rated, str(tmp_path))
    [(num_tested, accuracy)] = collect_rows(result.accuracy)
    assert accuracy >= max(0.8, baseline_accuracy(rated) - 0.02 - num_tested**-0.5)
    assert (
        num_tested
        == sum(row[-1] for row in collect_rows(result.confusion))
        == result.predictions.count()
    )
    swapped = rated.withColumn("label", expr(f"if(held_out, {SWAPPED_LABEL}, label)"))
    swapped_result = evaluate_sentiment_model(swapped, str(tmp_path))
    assert collect_rows(swapped_result.predictions.drop("label")) == collect_rows(
        result.predictions.drop("label")
    )


def test_every_held_out_passage_gets_one_prediction(spark, strained, odd_dir):
    held_out = labelled_passages(
        read_table(spark, odd_dir, "rated_passages"), held_out=True
    )
    predictions = sentiment.evaluate_sentiment_model(spark, odd_dir)
    assert collect_rows(predictions.drop("predicted")) == collect_rows(
        held_out.drop("text").distinct()
    )
    assert {row[-1] for row in collect_rows(predictions)} <= {"positive", "negative"}


def test_learned_labels_mostly_agree_with_lexicon(spark, medium_dir):
    key_cols = ["file_id", "line_no", "frag_idx"]
    fragments = lines.split_on_delimiter(spark, medium_dir)
    learned_labels = {
        row[:3]: row[-1]
        for row in collect_rows(sentiment.learned_corpus_sentiment(spark, medium_dir))
    }
    is_neutral = {
        row[:3]: not brute_force.sentences(row[3]) for row in collect_rows(fragments)
    }
    assert {
        key: label == "neutral" for key, label in learned_labels.items()
    } == is_neutral
    lexicon_scores = inputs.read_scorer(spark, medium_dir).analyze(fragments, key_cols)
    nonzero_rows = collect_rows(lexicon_scores.filter("sent_idx = 0 AND score != 0"))
    assert sum(learned_labels[row[:3]] == row[-1] for row in nonzero_rows) > 0.75 * len(
        nonzero_rows
    )


def test_weights_from_seeds_mostly_agree_with_lexicon_regardless_of_partitioning(
    spark, medium_dir
):
    key_cols = ["file_id", "line_no", "frag_idx"]
    fragments = lines.split_on_delimiter(spark, medium_dir)
    weights = learn_polarity_from_seeds(fragments, key_cols)
    assert collect_rows(weights) == collect_rows(
        learn_polarity_from_seeds(fragments.repartition(3), key_cols[::-1])
    )
    learned_labels = {
        row[:3]: row[-1]
        for row in collect_rows(
            SentimentScorer(weights).first_labels(fragments, key_cols)
        )
    }
    lexicon_scores = inputs.read_scorer(spark, medium_dir).analyze(fragments, key_cols)
    nonzero_rows = collect_rows(lexicon_scores.filter("sent_idx = 0 AND score != 0"))
    assert sum(learned_labels[row[:3]] == row[-1] for row in nonzero_rows) > 0.77 * len(
        nonzero_rows
    )
