"""Test clause-based toxicity scoring and supervised training. All abusive sentences are synthetic test data."""

import random

from bindery.llm import queries
from bindery.llm.toxicity import (
    LEXICON,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.helpers import create_df, collect_rows, read_stored_rows
from tests.llm.documents import create_documents_df, mutate_text, generate_text


def score_texts(spark, texts, model=ToxicityModel()):
    return dict(
        collect_rows(
            score_toxicity(create_documents_df(spark, list(texts)), model).select(
                "text", "score"
            )
        )
    )


def test_scoring_uses_clause_context(spark):
    is_toxic = {
        "You are an idiot.": True,
        "What a moron": True,
        "I will hurt you": True,
        "You are not an idiot.": False,
        "I won’t hurt you": False,
        "I will never hurt you": False,
        "She said that he is an idiot.": False,
        'The note read "you idiot".': False,
        "This will kill the process.": False,
        "The fall could hurt you.": False,
        "It is not late. You idiot!": True,
        "She said nothing, but you are an idiot": True,
        'An open " quote\nyou idiot': True,
        "An idiotproof design": False,
        "": False,
        None: False,
    }
    scores = score_texts(spark, is_toxic)
    assert {text: score >= 0.5 for text, score in scores.items()} == is_toxic
    assert (
        scores["I will hurt you"] > scores["You are an idiot."] > scores["What a moron"]
    )


def test_learns_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)
    clean = [generate_text(rng, 80) for _ in range(300)]
    base_text = f"{generate_text(rng, 100)} harmless {generate_text(rng, 100)} zorbag"
    toxic = [
        f"{generate_text(rng, 40)} {('zorbag', 'Fnurk')[n % 2]} {generate_text(rng, 40)}"
        for n in range(30)
    ]
    toxic += [mutate_text(rng, base_text, 1) for _ in range(100)]
    docs = create_documents_df(spark, clean + toxic)
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", f"int(doc_id >= {len(clean)}) AS toxic")
    )
    assert model.lexicon.keys() - LEXICON.keys() == {"zorbag", "fnurk"}
    scores = score_texts(spark, ["ka fnurk", "not fnurk", "ka harmless"], model)
    assert scores["ka fnurk"] > 0.5 > scores["not fnurk"] > scores["ka harmless"]


def test_single_class_labels_yield_default_model(spark):
    labels = create_df(
        spark, "doc_id long, toxic int", [(0, 1), (1, None), (None, 0), (7, 0)]
    )
    assert (
        fit_toxicity_model(create_documents_df(spark, ["a", "b"]), labels)
        == ToxicityModel()
    )


def test_held_out_accuracy(spark, medium_dir):
    predicted = dict(
        collect_rows(
            queries.toxicity(spark, medium_dir)
            .filter("held_out")
            .select("doc_id", "predicted")
        )
    )
    is_correct = [
        predicted[n] == toxic
        for n, _, toxic in read_stored_rows(medium_dir, "labels")
        if n in predicted
    ]
    assert sum(is_correct) > 0.94 * len(is_correct)
