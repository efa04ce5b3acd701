"""Tests for quality rule accuracy estimation and the resulting predictions."""

import random

import pytest

from bindery.llm import queries
from bindery.llm.quality import Rule, fit_quality_model, score_quality, measure_quality
from tests.helpers import create_df, collect_rows, read_stored_rows
from tests.llm.documents import create_documents_df, generate_text


def test_recovers_known_rule_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def simulate_votes(label):
        return [
            (label if rng.random() < accuracy else -label) * (rng.random() < 0.7)
            for accuracy in accuracies
        ]

    vote_rows = [
        simulate_votes(1 if rng.random() < 0.75 else -1) for _ in range(20_000)
    ]
    rules = [Rule(name, bad=f"{name} < 0", good=f"{name} > 0") for name in "abcde"]
    model = fit_quality_model(
        create_df(spark, "a int, b int, c int, d int, e int", vote_rows), rules
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.share_good == pytest.approx(0.75, abs=0.02)


def test_rejects_low_quality_text_but_keeps_good_text_failing_one_rule(spark):
    rng = random.Random(1)
    good_texts = [generate_text(rng, 200) for _ in range(60)] + [
        generate_text(rng, 200) + "\nto" * 12
    ]
    words = generate_text(rng, 200).split()
    # These low-quality examples are synthetic.
    bad_texts = [
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(map(str, range(99))),
        None,
    ]
    metrics_df = measure_quality(create_documents_df(spark, good_texts + bad_texts))
    scored_rows = (
        score_quality(metrics_df, fit_quality_model(metrics_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored_rows] == [True] * len(good_texts) + [
        False
    ] * len(bad_texts)
    assert scored_rows[len(good_texts) - 1].objecting_rules == ["repeated_lines"]


def test_unsupervised_predictions_match_ground_truth_labels(spark, medium_dir):
    predictions = dict(
        collect_rows(
            queries.quality_rules(spark, medium_dir)
            .filter("n_words >= 50")
            .select("doc_id", "kept")
        )
    )
    is_correct = [
        predictions[doc_id] == bool(label)
        for doc_id, label, _ in read_stored_rows(medium_dir, "labels")
        if doc_id in predictions
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)
