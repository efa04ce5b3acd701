"""Test queries against DuckDB or the tokenizers library on sample, edge-case and empty datasets."""

import zlib

import numpy as np
import pytest

from bindery.llm import queries, queries_sql
from bindery.llm.__main__ import QUERIES, main
from tests.helpers import (
    assert_same_table,
    collect_rows,
    run_sql,
    read_stored_rows,
    normalize_rows,
)
from tests.llm import brute_force
from tests.llm.test_packing import assert_valid_packing


def read_texts(documents_dir):
    return {
        doc_id: text or ""
        for doc_id, text, *_ in read_stored_rows(documents_dir, "documents")
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.substring_dedup, queries_sql.DEDUPLICATED_WORDS),
        (queries.jaccard_join, queries_sql.NEAR_DUPLICATE_CLUSTERS),
        (queries.quality_rules, queries_sql.BASE_QUALITY_MEASURES),
        (queries.license_scan, queries_sql.BASE_LICENSE_POSITIONS),
    ],
    ids=["exact", "substrings", "jaccard", "quality", "licences"],
)
def test_query_matches_reference_sql(spark, documents_dir, query, sql):
    expected = run_sql(sql, documents_dir)
    assert_same_table(
        query(spark, documents_dir).select(expected.column_names).toArrow(), expected
    )


def test_jaccard_join_returns_components_and_link_counts(spark, documents_dir):
    expected = brute_force.similarity_components(read_texts(documents_dir), 4, 0.85)
    components = queries.jaccard_join(spark, documents_dir)
    assert components.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert collect_rows(components) == normalize_rows(expected)


def test_token_digests_match_tokenizers_library(
    spark, documents_dir, library_tokenizer
):
    expected = []
    for doc_id, text in read_texts(documents_dir).items():
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = np.array(ids, "<u4").tobytes(), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append((doc_id, len(ids), *map(brute_force.sha256, hash_inputs)))
    assert collect_rows(queries.bpe_round_trip(spark, documents_dir)) == normalize_rows(
        expected
    )


def test_every_token_is_packed_once(spark, documents_dir, library_tokenizer):
    segments = collect_rows(queries.sequence_packing(spark, documents_dir))
    assert_valid_packing(
        segments, read_texts(documents_dir).items(), library_tokenizer, 2048
    )


@pytest.mark.parametrize(
    ("query", "folds", "fold"), [(queries.toxicity, 5, 0), (queries.language_id, 4, 2)]
)
def test_classifiers_score_every_document_and_flag_held_out_fold(
    spark, documents_dir, query, folds, fold
):
    scored = collect_rows(
        query(spark, documents_dir).selectExpr(
            "doc_id", "held_out", "score BETWEEN 0 AND 1"
        )
    )
    texts_by_id = read_texts(documents_dir)
    assert scored == normalize_rows(
        (n, zlib.crc32(str(n).encode()) % folds == fold, True) for n in texts_by_id
    )


def test_line_dedup_counts_match_output_text(spark, documents_dir):
    texts = read_texts(documents_dir)
    results = collect_rows(queries.line_dedup(spark, documents_dir))
    assert len(results) == len(texts)
    for doc_id, n_lines, n_removed, text in results:
        assert n_lines - n_removed == (text.count("\n") + 1 if text else 0)
        assert n_removed or (text or "") == texts[doc_id]


def test_cli_exposes_all_queries_and_writes_output(spark, small_dir, tmp_path):
    assert len(QUERIES) == 10
    main(["license_scan", "--data", small_dir, "--output", str(tmp_path / "report")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "report"))) == collect_rows(
        queries.license_scan(spark, small_dir)
    )
