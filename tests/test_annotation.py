"""Integration tests for the seven annotation layers."""

import re

import pyarrow.parquet as pq
from bindery.queries import inputs, language
from bindery.sources.tables import read_table
from tests import brute_force
from tests.helpers import plan_of, collect_rows, read_stored_rows, normalize_rows


def test_token_layers_are_aligned_and_match_brute_force(spark, corpus_dir):
    get_word_forms = brute_force.load_word_forms(corpus_dir)
    expected = [
        (book_id, sent_idx, token_idx, token, *get_word_forms(token))
        for book_id, text in read_stored_rows(corpus_dir, "book_texts")
        for sent_idx, sentence in enumerate(brute_force.sentences(text))
        for token_idx, token in enumerate(brute_force.tokens(sentence))
    ]
    annotated = collect_rows(language.annotate(spark, corpus_dir))
    assert normalize_rows(row[:-1] for row in annotated) == normalize_rows(expected)
    assert all(row[-1] for row in annotated)


def test_scans_and_shuffles_are_bounded_when_models_exceed_broadcast_limit(
    spark, strained, odd_dir
):
    books = read_table(spark, odd_dir, "book_texts")
    plan = plan_of(inputs.fit_annotator(spark, odd_dir).annotate(books, ["book_id"]))
    assert plan.count("FileScan") <= 3
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(book_id.*ENSURE_REQUIREMENTS", plan)
        )
        <= 1
    )


def test_reloaded_model_annotates_duplicate_rows_identically(spark, odd_dir):
    annotated = language.annotate_with_saved_model(spark, odd_dir).collect()
    assert normalize_rows(row[:4] for row in annotated) == normalize_rows(
        read_stored_rows(odd_dir, "rated_passages")
    )
    assert all(
        row.finished_sentence == "\n".join(brute_force.sentences(row.text))
        for row in annotated
    )
    assert len({(row.text, *row[4:]) for row in annotated}) == len(
        {row.text for row in annotated}
    )


def test_layers_are_written_with_zstd_compression(spark, odd_dir, tmp_path):
    language.annotate(spark, odd_dir, str(tmp_path / "layers"))
    file_metadata = map(pq.read_metadata, (tmp_path / "layers").glob("*.parquet"))
    row_groups = [
        group
        for metadata in file_metadata
        for group in metadata.to_dict()["row_groups"]
    ]
    assert {
        column["compression"] for group in row_groups for column in group["columns"]
    } == {"ZSTD"}
