"""Tests for exact deduplication when duplicate groups span many range partitions."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from bindery.llm import exact_dedup
from bindery.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.helpers import configured, plan_of, collect_rows, normalize_rows
from tests.llm.documents import create_documents_df

COMMON_PREFIX = "the same first bytes, and many of them: "
TEXTS = [
    ("Hot", "hOT")[n % 2] if n % 3 == 0 else f"{COMMON_PREFIX}{n % 700}"
    for n in range(1500)
]


@pytest.fixture
def many_ranges(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 16}):
        yield


def assert_duplicate_groups(spark, keep):
    groups = {}
    for doc_id, text in enumerate(TEXTS):
        groups.setdefault(text.lower(), []).append(doc_id)
    select_id = min if keep == "smallest" else max
    expected = [
        (n, select_id(ids), len(ids), n == select_id(ids))
        for ids in groups.values()
        for n in ids
    ]
    docs = create_documents_df(spark, TEXTS)
    assert collect_rows(
        mark_exact_duplicates(docs, keep).drop("text_sha256")
    ) == normalize_rows(expected)
    assert collect_rows(drop_exact_duplicates(docs, keep)) == normalize_rows(
        (n, TEXTS[n]) for n, *_, is_kept in expected if is_kept
    )


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_merges_duplicate_groups_across_partition_boundaries(spark, many_ranges, keep):
    assert_duplicate_groups(spark, keep)


def test_hash_collisions_do_not_create_false_duplicates(
    spark, many_ranges, monkeypatch
):
    original_hash = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda value: original_hash(value) % 3)
    assert_duplicate_groups(spark, "smallest")


def test_hot_key_does_not_skew_range_partitions(spark, many_ranges):
    range_counts = collect_rows(
        exact_dedup._sort_within_ranges(create_documents_df(spark, TEXTS), "smallest")
        .groupBy("range")
        .count()
    )
    assert max(count for _, count in range_counts) < len(TEXTS) / 8


@pytest.mark.parametrize("operator", [mark_exact_duplicates, drop_exact_duplicates])
def test_plan_has_no_python_udfs(spark, operator, monkeypatch):
    monkeypatch.setattr(exact_dedup, "settle", lambda df: df)
    assert not re.search(
        "Python|Arrow|Pandas", plan_of(operator(create_documents_df(spark, TEXTS)))
    )
