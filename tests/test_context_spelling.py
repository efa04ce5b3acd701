"""Test context-aware spelling correction. All misspellings are intentional test data."""

import random

from bindery.nlp import context_spelling
from bindery.nlp.context_spelling import context_spell_correct
from bindery.queries import language, language_sql
from bindery.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    create_df,
    collect_rows,
    read_stored_rows,
    table,
)


def get_corrections(spark, sentences, dictionary):
    """Map ``(sentence index, token_idx)`` to ``(corrected, error_kind)`` for each corrected token."""
    sentences_df = create_df(spark, "id int, sentence string", enumerate(sentences))
    corrected = context_spell_correct(sentences_df, dictionary)
    changed = corrected.filter("corrected != token").select(
        "id", "token_idx", "corrected", "error_kind"
    )
    return {row[:2]: row[2:] for row in collect_rows(changed)}


def test_corrections_use_context_and_preserve_proper_nouns(spark):
    background = [
        "the black cat purred",
        "my new car stalled",
        "she came from home",
    ] * 400
    background += ["sign this form today"] * 30
    dictionary = table(
        spark, "spelling_words", [(word, 1) for word in " ".join(background).split()]
    )
    sentences = [
        "the black caz purred",
        "my new caz stalled",
        "she came form home",
        "Teh black cat purred",
        "the black Cas purred",
        *["then cal smiled"] * 6,
        "the black CAQ purred",
        "CAX stalled",
        "Cam stalled",
        "she saw Cam",
    ]
    assert get_corrections(spark, sentences + background, dictionary) == {
        (0, 2): ("cat", "non_word"),
        (1, 2): ("car", "non_word"),
        (2, 2): ("from", "real_word"),
        (3, 0): ("The", "non_word"),
    }


def test_corrects_most_injected_typos(spark, medium_dir):
    rng = random.Random(9)
    vocab = {word for word, _ in read_stored_rows(medium_dir, "spelling_words")}
    sentences, originals = [], {}
    for sent_idx, (_, _, line) in enumerate(
        read_stored_rows(medium_dir, "corpus_lines")
    ):
        tokens = brute_force.tokens(line)
        index = rng.randrange(len(tokens) or 1)
        if (
            tokens
            and len(tokens[index]) > 3
            and tokens[index] in vocab
            and rng.random() < 0.1
        ):
            originals[sent_idx, index] = tokens[index]
            tokens[index] = rng.choice(sorted(brute_force.one_edit_away(tokens[index])))
        sentences.append(tokens)
    corrections = get_corrections(
        spark, map(" ".join, sentences), read_table(spark, medium_dir, "spelling_words")
    )
    true_positives = [
        pos
        for pos, word in originals.items()
        if pos in corrections and corrections[pos][0] == word
    ]
    assert len(true_positives) > 0.85 * len(originals)
    false_positives = [
        (n, index)
        for n, index in corrections.keys() - originals.keys()
        if sentences[n][index] in vocab
    ]
    assert len(false_positives) < 0.0001 * sum(map(len, sentences))


def test_corrects_some_real_word_errors_with_high_precision(spark, medium_dir):
    rng = random.Random(3)
    vocab = {word for word, _ in read_stored_rows(medium_dir, "spelling_words")}
    sentences = [
        brute_force.tokens(line)
        for _, _, line in read_stored_rows(medium_dir, "corpus_lines")
    ]
    originals = {}
    for sent_idx in rng.sample(range(len(sentences)), 1200):
        index, word = rng.choice([*enumerate(sentences[sent_idx])] or [(0, "")])
        if (
            len(word) > 3
            and word in vocab
            and (candidates := vocab & brute_force.one_edit_away(word) - {word})
        ):
            originals[sent_idx, index], sentences[sent_idx][index] = word, rng.choice(
                sorted(candidates)
            )
    corrections = get_corrections(
        spark, map(" ".join, sentences), read_table(spark, medium_dir, "spelling_words")
    )
    is_correct = [
        corrections[pos] == (word, "real_word")
        for pos, word in originals.items()
        if pos in corrections
    ]
    assert sum(is_correct) > 0.05 * len(originals)
    assert sum(is_correct) > 0.9 * len(is_correct)


def test_preserves_one_row_per_token(spark, strained, odd_dir):
    tokens = language.context_spell_correct(spark, odd_dir).drop(
        "corrected", "error_kind", "confidence"
    )
    all_tokens_sql = (
        f"SELECT * EXCLUDE (corrected) FROM ({language_sql.CORRECTED_TOKENS})"
    )
    assert_matches_sql(tokens, all_tokens_sql, odd_dir)


def test_empty_corpus_returns_no_tokens(spark, empty_dir):
    assert collect_rows(language.context_spell_correct(spark, empty_dir)) == []


def test_checkpoint_size_scales_with_bigrams_not_trigrams(spark, monkeypatch):
    row_counts = []
    checkpoint = context_spelling.checkpoint

    def checkpoint_spy(df):
        checkpointed = checkpoint(df)
        row_counts.append(checkpointed.count())
        return checkpointed

    monkeypatch.setattr(context_spelling, "checkpoint", checkpoint_spy)
    sentences = [
        "left0 caz right0",
        *(f"left{a} cat right{b}" for a in range(30) for b in range(30)),
    ]
    dictionary = table(spark, "spelling_words", [("cat", 1)])
    assert get_corrections(spark, sentences, dictionary) == {
        (0, 1): ("cat", "non_word")
    }
    assert max(row_counts) < 150
