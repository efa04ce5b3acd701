"""Jobs that train a model, evaluate it on held-out rows and store the results."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, zeroifnull

from bindery.nlp.sentiment import SentimentScorer
from bindery.nlp.sentiment_training import (
    labelled_passages,
    learn_polarity_words,
    predict_passages,
)
from bindery.nlp.tagging import PosTagger, tagged_examples
from bindery.sources.filesystem import next_run_folder
from bindery.sources.workspace import store


class Evaluation(NamedTuple):
    """The output tables of an evaluation, each stored in a subfolder named after its field."""

    predictions: DataFrame
    confusion: DataFrame
    accuracy: DataFrame


def evaluate_sentiment_model(rated_passages: DataFrame, output_dir: str) -> Evaluation:
    """Learn word weights from the training passages and evaluate them on the held-out passages."""
    scorer = SentimentScorer(
        learn_polarity_words(labelled_passages(rated_passages, held_out=False))
    )
    predictions = predict_passages(
        labelled_passages(rated_passages, held_out=True), scorer
    )
    return _store_evaluation(predictions, "label", [], output_dir)


def evaluate_pos_tagger(tagged_sentences: DataFrame, output_dir: str) -> Evaluation:
    """Fit a tagger on the training sentences and evaluate it on the held-out sentences.

    Accuracy is reported separately for words that were ``seen`` in training and those that were not.
    """
    is_held_out = coalesce("held_out", lit(False))
    tagger = PosTagger.fit(tagged_sentences.filter(~is_held_out))
    examples = tagged_examples(tagged_sentences.filter(is_held_out)).withColumnRenamed(
        "tag", "given"
    )
    predictions = tagger.tag(examples).selectExpr(
        "sentence_id",
        "token_idx",
        "token AS word",
        "given AS tag",
        "is_seen AS seen",
        "tag AS predicted",
    )
    return _store_evaluation(predictions, "tag", ["seen"], output_dir)


def _store_evaluation(
    predictions: DataFrame, label_col: str, by: list[str], output_dir: str
) -> Evaluation:
    run_dir = next_run_folder(predictions.sparkSession, output_dir)
    predictions = store(predictions, f"{run_dir}/predictions")
    confusion = store(
        predictions.groupBy(*by, label_col, "predicted").count(), f"{run_dir}/confusion"
    )
    accuracy = confusion.groupBy(*by).agg(
        zeroifnull(F.sum("count")).alias("num_tested"),
        expr(f"sum(if({label_col} = predicted, count, 0)) / sum(count)").alias(
            "accuracy"
        ),
    )
    return Evaluation(predictions, confusion, store(accuracy, f"{run_dir}/accuracy"))
