"""Tests for part-of-speech tagger training and accuracy on held-out sentences."""

import random
from collections import Counter

from pyspark.sql.functions import expr
from bindery.nlp.tokenization import tokenize_in_context
from bindery.plans.evaluation import evaluate_pos_tagger
from bindery.queries import language, lines
from bindery.sources.tables import read_table
from tests.helpers import (
    create_df,
    collect_rows,
    read_stored_rows,
    table,
    normalize_rows,
)


def predict_tags(spark, tagger, sentences):
    tokens = tokenize_in_context(
        create_df(spark, "id int, sentence string", enumerate(sentences))
    )
    tagged = sorted(collect_rows(tagger.tag(tokens).select("id", "token_idx", "tag")))
    return [
        " ".join(row[2] for row in tagged if row[0] == sentence_id)
        for sentence_id in range(len(sentences))
    ]


def tag_counts(data_dir, split_filter=lambda held_out: True):
    counts = {}
    for _, tokens, held_out in read_stored_rows(data_dir, "tagged_sentences"):
        for token in tokens or []:
            if split_filter(held_out) and token and None not in token.values():
                counts.setdefault(token["word"].lower(), Counter())[token["tag"]] += 1
    return counts


def test_held_out_accuracy_beats_most_frequent_tag_baseline(
    spark, medium_dir, tmp_path
):
    result = evaluate_pos_tagger(
        read_table(spark, medium_dir, "tagged_sentences"), str(tmp_path)
    )
    train_counts = tag_counts(medium_dir, lambda held_out: not held_out)
    baseline_tags = {
        word: max(sorted(counts), key=counts.get)
        for word, counts in train_counts.items()
    }
    predictions = result.predictions.collect()
    assert all(row.seen == (row.word.lower() in train_counts) for row in predictions)
    num_correct = sum(row.predicted == row.tag for row in predictions)
    assert num_correct > sum(
        baseline_tags.get(row.word.lower(), "NN") == row.tag for row in predictions
    )
    accuracy = {seen: share for seen, _, share in collect_rows(result.accuracy)}
    assert accuracy[True] > 0.95
    assert accuracy[False] > 0.85


def test_held_out_tags_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    sentences = read_table(spark, odd_dir, "tagged_sentences")
    mask_expr = "transform(tokens, t -> struct(t.word AS word, if(t.tag IS NULL, NULL, 'X') AS tag))"
    variants = (
        sentences,
        sentences.withColumn("tokens", expr(f"if(held_out, {mask_expr}, tokens)")),
    )
    original, masked = (
        collect_rows(evaluate_pos_tagger(df, str(tmp_path)).predictions.drop("tag"))
        for df in variants
    )
    assert original == masked != []


def test_unambiguous_words_get_dominant_tag_and_counts_match_book_profiles(
    spark, corpus_dir
):
    tagged = collect_rows(language.pos_tag(spark, corpus_dir))
    dominant_tags = {
        word: max(counts, key=counts.get)
        for word, counts in tag_counts(corpus_dir).items()
        if counts.total() >= 20 and 10 * max(counts.values()) >= 9 * counts.total()
    }
    assert dominant_tags
    assert all(
        tag and tag == dominant_tags.get(token.lower(), tag)
        for *_, token, tag in tagged
    )

    book_id_by_line = {
        row[:2]: row[3]
        for row in collect_rows(lines.assign_book_ids(spark, corpus_dir))
    }
    counts = Counter((book_id_by_line[row[:2]], row[-1]) for row in tagged)
    totals = Counter(book_id_by_line[row[:2]] for row in tagged)
    expected = [
        (book_id, tag, n, totals[book_id], n / totals[book_id])
        for (book_id, tag), n in counts.items()
    ]
    assert collect_rows(language.book_pos_profile(spark, corpus_dir)) == normalize_rows(
        expected
    )


def high_cardinality_sentences(spark):
    return spark.range(300).selectExpr(
        "id % 7 AS book_id", "'the word' || id AS sentence"
    )
