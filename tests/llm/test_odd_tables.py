"""Tests for how each operator handles null IDs, duplicate rows, very long texts and column name conflicts."""

import random

import pytest
from pyspark.sql.functions import col, create_map, lit

from bindery.llm import bpe
from bindery.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from bindery.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from bindery.llm.language_id import fit_language_model, identify_languages
from bindery.llm.licenses import scan_licenses
from bindery.llm.line_dedup import remove_repeated_chunks
from bindery.llm.packing import pack_documents
from bindery.llm.quality import fit_quality_model, score_quality, measure_quality
from bindery.llm.queries import default_tokenizer
from bindery.llm.substring_dedup import remove_repeated_passages
from bindery.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.helpers import create_df, collect_rows
from tests.llm.documents import SCHEMA, generate_text

TEXT = generate_text(random.Random(1), 90)
LONG_TEXT = generate_text(random.Random(2), 300_000) + " " + "z" * 200_000
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (None, TEXT),
    (2, TEXT),
    (3, None),
    (None, None),
    (4, LONG_TEXT),
]
CONFLICTING_COLUMNS = (
    "attached _attached others range place content run bucket size digest id label token pool ids start "
    "length passages firsts n_words N_Tokens score quality kept toxic weight key _salt a.b"
).split()


@pytest.fixture
def docs(spark):
    base_df = create_df(spark, SCHEMA, ROWS).withColumn("lang", lit("aa"))
    return base_df.withColumns(
        {name: create_map(lit("own"), lit(name)) for name in CONFLICTING_COLUMNS}
    )


def judge(docs):
    metrics_df = measure_quality(docs)
    return score_quality(metrics_df, fit_quality_model(metrics_df))


def score(docs):
    return score_toxicity(
        docs, fit_toxicity_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    )


COLUMN_ADDING_OPERATORS = {
    "bpe": lambda docs: bpe.round_trip(docs, default_tokenizer()),
    "toxicity": score,
    "quality": judge,
    "licences": scan_licenses,
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "passages": remove_repeated_passages,
    "chunks": remove_repeated_chunks,
}


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS)
def test_output_columns_overwrite_name_conflicts_and_ignore_unrelated_columns(
    docs, name
):
    baseline_df = COLUMN_ADDING_OPERATORS[name](docs.select("doc_id", "text", "lang"))
    wide_df = COLUMN_ADDING_OPERATORS[name](docs)
    baseline_rows = collect_rows(baseline_df)
    assert len(baseline_rows) == len(ROWS)
    assert baseline_rows[0] == baseline_rows[1]
    assert collect_rows(wide_df.select(baseline_df.columns)) == baseline_rows
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMNS
        if column.lower() not in baseline_df.columns
    ]
    assert sorted(wide_df.columns) == sorted(baseline_df.columns + passthrough_columns)


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_chunks])
def test_preserves_text_of_same_id_duplicates_and_null_id_rows(docs, operator):
    deduped_rows = collect_rows(
        operator(docs.filter(col("text") == TEXT)).select("doc_id", "text")
    )
    assert deduped_rows == [(1, TEXT), (1, TEXT), (2, ""), (None, TEXT)]


def test_exact_dedup_keeps_one_row_per_duplicate_group(docs):
    marked_rows = collect_rows(mark_exact_duplicates(docs).drop("text_sha256"))
    assert marked_rows == [
        (1, 1, 4, False),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (None, 1, 4, False),
        (None, 3, 2, False),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_rows(deduped_df.select("doc_id", "text")) == [
        (1, TEXT),
        (3, None),
        (4, LONG_TEXT),
    ]


def test_near_dedup_is_keyed_by_doc_id(docs):
    cluster_rows = collect_rows(
        cluster_near_duplicates(docs, count_links=True).drop("n_shingles")
    )
    assert cluster_rows == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0)]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_rows(deduped_df.select("doc_id")) == [
        (1,),
        (1,),
        (3,),
        (4,),
        (None,),
        (None,),
    ]


def test_every_row_is_packed(docs):
    first_pieces_df = pack_documents(docs, default_tokenizer()).filter("piece = 0")
    assert collect_rows(first_pieces_df.select("doc_id")) == collect_rows(
        docs.select("doc_id")
    )
