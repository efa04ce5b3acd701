"""End-to-end tests for the five pipeline stages, using documents with known expected results."""

import random

from pyspark.sql.functions import length, lit

import corpus_pipeline
from bindery.sources.workspace import store
from tests.helpers import collect_rows, read_stored_rows
from tests.llm.documents import create_documents_df, mutate_text, generate_text
from tests.llm.test_packing import assert_valid_packing


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, tmp_path, library_tokenizer
):
    rng = random.Random(0)
    clean = [generate_text(rng, 300) for _ in range(4)]
    passage = " ".join(clean[2].split()[50:110])
    unique_text = generate_text(rng, 200)
    dirty = [
        "12 34",
        None,
        clean[0].upper(),
        mutate_text(rng, clean[1], 3),
        passage,
        f"{unique_text} {passage}",
    ]
    texts = dict(enumerate(clean + dirty))
    extra_columns = {
        "lang": lit("aa"),
        "n_chars": length("text").cast("long"),
        "score": lit("own"),
    }
    docs = create_documents_df(spark, texts).withColumns(extra_columns)
    docs, expected_dtypes = docs.union(docs.filter("doc_id = 3")), docs.dtypes

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [(4, 5), (6,), (7,), (8,)], strict=True
    ):
        docs = store(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs.dtypes == expected_dtypes
        assert {row[0] for row in collect_rows(docs)} == set(texts)
    texts[9] = unique_text
    assert collect_rows(docs) == [
        (doc_id, text, "aa", len(text), "own") for doc_id, text in texts.items()
    ]
    assert_valid_packing(
        collect_rows(pack(spark, docs, str(tmp_path))),
        texts.items(),
        library_tokenizer,
        2048,
    )


def test_full_pipeline_packs_input_documents(spark, documents_dir):
    doc_ids = {row[0] for row in read_stored_rows(documents_dir, "documents")}
    packed_ids = [
        row[0]
        for row in collect_rows(
            corpus_pipeline.run(spark, documents_dir).filter("piece = 0")
        )
    ]
    assert len(set(packed_ids) & doc_ids) == len(packed_ids) >= len(doc_ids) / 3
