"""Test jobs that build tables incrementally, including idempotency and failure recovery."""

import pytest
from pyspark.sql.functions import udf

from bindery.plans import resumable_annotation
from bindery.plans.deliveries import BookStore, VocabularyStore
from bindery.plans.resumable_annotation import ResumableAnnotation
from bindery.queries import incremental, inputs
from bindery.sources.tables import read_table
from bindery.sources.workspace import working_copy
from tests import brute_force
from tests.helpers import (
    create_lines_df,
    collect_rows,
    read_stored_rows,
    table,
    normalize_rows,
)


def test_book_store_merges_multiple_batches(spark, tmp_path):
    store = BookStore(spark, str(tmp_path))
    store.merge("blank", create_lines_df(spark, [""]))
    assert collect_rows(store.read()) == []
    store.merge("second", create_lines_df(spark, ["a", "isbn 1"]))
    assert collect_rows(store.read()) == [
        (0, "\na", 2, "extended"),
        (1, "isbn 1", 1, "added"),
    ]
    store.merge("nothing", create_lines_df(spark, []))
    store.merge("one-empty-line", create_lines_df(spark, [""]))
    assert store.merge("last", create_lines_df(spark, ["isbn 2"]))
    assert not store.merge("last", create_lines_df(spark, ["isbn 2"]))
    expected = [
        (0, "\na", 2, "kept"),
        (1, "isbn 1\n", 2, "kept"),
        (2, "isbn 2", 1, "added"),
    ]
    assert collect_rows(store.read()) == expected


def test_interrupted_or_repeated_merge_counts_words_exactly_once(spark, tmp_path):
    store = VocabularyStore(spark, str(tmp_path))
    store.merge("first", create_lines_df(spark, ["a b.a"]))
    store.merge("second", create_lines_df(spark, ["b c", "c"]))
    next(tmp_path.glob("*-second/_SUCCESS")).unlink()
    assert collect_rows(store.read()) == [("a", 2, 2, True), ("b", 1, 1, True)]
    for _ in range(2):
        VocabularyStore(spark, str(tmp_path)).merge(
            "second", create_lines_df(spark, ["b c", "c"])
        )
    assert collect_rows(store.read()) == [
        ("a", 2, 0, False),
        ("b", 2, 1, False),
        ("c", 2, 2, True),
    ]


def expected_summary(data_dir):
    get_word_forms = brute_force.load_word_forms(data_dir)
    sentences_by_file = {}
    for file_id, _, line in read_stored_rows(data_dir, "corpus_lines"):
        for fragment in brute_force.fragments(line):
            sentences_by_file.setdefault(file_id, []).extend(
                brute_force.sentences(fragment)
            )
    summary = []
    for file_id, sentences in sentences_by_file.items():
        tokens = [
            (token, *get_word_forms(token))
            for sentence in sentences
            for token in brute_force.tokens(sentence)
        ]
        num_corrected = sum(token != corrected for token, corrected, _, _ in tokens)
        distinct_counts = (len({token[index] for token in tokens}) for index in (2, 3))
        summary.append(
            (file_id, len(sentences), len(tokens), num_corrected, *distinct_counts)
        )
    return normalize_rows(row for row in summary if row[2])


def test_resumed_annotation_matches_uninterrupted_run(spark, small_dir):
    assert collect_rows(
        incremental.resume_annotation(spark, small_dir)
    ) == expected_summary(small_dir)


def test_uncommitted_tokens_are_ignored_after_crash(
    spark, odd_dir, tmp_path, monkeypatch
):
    corpus = read_table(spark, odd_dir, "corpus_lines")
    lexicon = inputs.read_lexicon(spark, odd_dir)

    def fail_write(*_):
        raise OSError("disk gone")

    failing_job = ResumableAnnotation(spark, str(tmp_path))
    monkeypatch.setattr(failing_job.finished_files, "write", fail_write)
    with pytest.raises(OSError, match="disk gone"):
        failing_job.run(corpus, lexicon)

    job = ResumableAnnotation(spark, str(tmp_path))
    assert job.tokens().isEmpty()
    assert job.run(corpus, lexicon, instalments=3, stop_after=1) == 1
    assert (
        0
        < job.finished_files.read().count()
        < corpus.select("file_id").distinct().count()
    )
    assert job.run(corpus, lexicon, instalments=1) == 1
    assert job.run(corpus, lexicon) == 0
    assert collect_rows(job.file_summary().drop("path")) == expected_summary(odd_dir)


def test_single_batch_scans_input_once(spark, odd_dir, tmp_path):
    lines_read = spark.sparkContext.accumulator(0)

    def count_line():
        lines_read.add(1)
        return True

    lines = spark.range(12).selectExpr(
        "id % 3 AS file_id", "id AS line_no", "'a line' AS line"
    )
    lines = lines.filter(udf(count_line, "boolean").asNondeterministic()())
    job = ResumableAnnotation(spark, str(tmp_path))
    assert job.run(lines, inputs.read_lexicon(spark, odd_dir), instalments=1) == 1
    assert job.tokens().count() == 24
    assert lines_read.value == 12


def test_single_batch_keeps_duplicate_lines_and_records_files_without_tokens(
    spark, odd_dir, tmp_path
):
    edge_case_rows = [
        (1, 1, "a b"),
        (1, 1, "a b"),
        (1, None, "c"),
        (2, 1, None),
        (3, 1, ""),
        (None, 1, "d"),
    ]
    lines = table(spark, "corpus_lines", edge_case_rows)
    lexicon = inputs.read_lexicon(spark, odd_dir)
    job = ResumableAnnotation(spark, str(tmp_path))
    assert job.run(create_lines_df(spark, []), lexicon, instalments=1) == 0
    assert job.run(lines, lexicon, instalments=1, stop_after=0) == 0
    assert job.run(lines, lexicon, instalments=1) == 1
    assert job.run(lines.filter("file_id IS NOT NULL"), lexicon, instalments=1) == 0
    assert collect_rows(job.finished_files.read().select("file_id")) == [
        (1,),
        (2,),
        (3,),
        (None,),
    ]
    assert collect_rows(job.file_summary().drop("path")) == [(1, 3, 5, 0, 3, 3)]


def test_working_copy_is_not_scanned_when_no_files_are_pending(
    spark, empty_dir, monkeypatch
):
    def create_unreadable_copy(lines, label):
        return (
            spark.range(1)
            .filter("raise_error('scanned') IS NULL")
            .to(working_copy(lines, label).schema)
        )

    monkeypatch.setattr(resumable_annotation, "working_copy", create_unreadable_copy)
    assert collect_rows(incremental.resume_annotation(spark, empty_dir)) == []
