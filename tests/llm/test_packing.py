"""Tests for the bin-packing local search and for packing documents into sequences."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bindery.llm.bins import best_fit_decreasing, pack_sizes
from bindery.llm.packing import assemble_sequences, pack_documents
from tests.helpers import collect_rows, normalize_rows
from tests.llm.documents import create_documents_df, edge_case_corpus


def assert_valid_packing(pieces, texts, library_tokenizer, capacity):
    """Assert that the pieces match the tokenized documents and are packed without gaps or overflow."""
    expected = []
    for doc_id, text in texts:
        ids = np.array(
            [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
    assert normalize_rows(piece[:5] for piece in pieces) == normalize_rows(expected)
    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[-1]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity


@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_is_no_worse_than_best_fit(sizes):
    bins = pack_sizes(sizes, 30)
    baseline_bins = best_fit_decreasing(sizes, 30)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= 30 for items in bins)
    assert len(bins) <= len(baseline_bins)
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in baseline_bins
    )


def count_excess_bins(sizes, capacity):
    """Return the number of bins above the total-size lower bound, for best fit and for local search."""
    packings = best_fit_decreasing(sizes, capacity), pack_sizes(sizes, capacity)
    return [len(bins) - math.ceil(sum(sizes) / capacity) for bins in packings]


def test_local_search_uses_fewer_bins_than_best_fit():
    assert count_excess_bins([4, 4, 3, 3, 3, 3], 10) == [1, 0]
    excess_before, excess_after = count_excess_bins(
        random.Random(0).choices(range(200, 1400), k=16_000), 2048
    )
    assert excess_before > 30 and excess_after <= 1
    # Without small items to fill gaps, local search does not reach the lower bound.
    excess_before, excess_after = count_excess_bins(
        random.Random(0).choices(range(400, 1000), k=3000), 2048
    )
    assert excess_after < excess_before / 2


@pytest.mark.parametrize("capacity", [1, 64])
def test_multi_pool_packing_is_valid_and_partition_independent(
    spark, tokenizer_path, library_tokenizer, capacity
):
    texts = dict(list(edge_case_corpus().items())[:30])
    docs = create_documents_df(spark, texts)
    baseline_rows, repartitioned_rows = (
        collect_rows(pack_documents(df, tokenizer_path, capacity, pool_pieces=20))
        for df in (docs, docs.repartition(3))
    )
    assert baseline_rows == repartitioned_rows
    assert_valid_packing(baseline_rows, texts.items(), library_tokenizer, capacity)


def test_assembled_sequences_contain_document_token_ids(
    spark, tokenizer_path, library_tokenizer
):
    pieces_df = pack_documents(
        create_documents_df(spark, ["a b c", "d", None]),
        tokenizer_path,
        7,
        end_id=9,
        with_ids=True,
    )
    [(_, doc_ids, lengths, ids)] = collect_rows(assemble_sequences(pieces_df))
    a, b, c, d = library_tokenizer.encode("a b c d").ids
    assert (doc_ids, lengths) == ([0, 1, 2], [4, 2, 1])
    assert np.frombuffer(ids, "<u4").tolist() == [a, b, c, 9, d, 9, 9]
