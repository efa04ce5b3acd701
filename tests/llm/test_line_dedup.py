"""Tests for splitting lines into overlapping chunks and deduplicating them."""

import itertools
import random

import pytest

from bindery.llm import line_dedup
from bindery.llm.line_dedup import chunk_spans, remove_repeated_chunks
from tests.helpers import collect_rows
from tests.llm.documents import create_documents_df

BLOCK = [f"shared line {number}" for number in range(40)]


@pytest.mark.parametrize("min_lines", [2, 3])
def test_chunk_boundaries_are_shift_invariant(min_lines):
    distinct_chunkings = set()
    for shift in range(12):
        lines = [f"own {shift} {n}" for n in range(shift)] + BLOCK + ["end"] * shift
        spans = [
            (start - shift, end - shift) for start, end in chunk_spans(lines, min_lines)
        ]
        assert min(end - start for start, end in spans) >= min_lines
        distinct_chunkings.add(
            tuple((start, end) for start, end in spans if start >= 0 and end <= 40)
        )
    [block_spans] = distinct_chunkings
    assert len(block_spans) > 3
    assert {pos for start, end in block_spans for pos in range(start, end)} == set(
        range(40)
    )


def test_deduplication_matches_sequential_reference(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices(["a", "b", "A", "b ", ""], k=rng.randrange(40)))
        for _ in range(80)
    ]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        lines, removed_positions = text.split("\n"), set()
        for start, end in itertools.combinations(range(len(lines) + 1), 2):
            block = tuple(lines[start:end])
            if block in seen and len(block) >= 2 and block[0] and block[-1]:
                removed_positions.update(range(start, end))
            seen.add(block)
        if removed_positions and not any(lines[: min(removed_positions)]):
            removed_positions.update(range(min(removed_positions)))
        for pos, line in enumerate(lines):
            if not line and pos - 1 in removed_positions:
                removed_positions.add(pos)
        expected[doc_id] = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed_positions
        )
    deduped_df = remove_repeated_chunks(
        create_documents_df(spark, texts).repartition(3)
    )
    assert dict(collect_rows(deduped_df.select("doc_id", "text"))) == expected


def test_removes_duplicate_block_but_keeps_unique_lines_and_isolated_duplicate_line(
    spark,
):
    unique_lines = [
        [f"own {doc_id} {number}" for number in range(doc_id + 3)]
        for doc_id in range(6)
    ]
    texts = ["\n".join(lines[:-1] + BLOCK + lines[-1:]) for lines in unique_lines] + [
        f"mine\n{BLOCK[5]}\nmine too"
    ]
    first_row, *deduped_rows, isolated_row = collect_rows(
        remove_repeated_chunks(create_documents_df(spark, texts))
    )
    assert (first_row[1], isolated_row[1]) == (texts[0], texts[-1])
    for doc_id, text, _, n_removed in deduped_rows:
        assert n_removed == len(BLOCK)
        assert [line for line in text.split("\n") if line not in BLOCK] == unique_lines[
            doc_id
        ]


@pytest.mark.parametrize("min_lines", [2, 3])
def test_fully_removes_short_duplicate_blocks_at_any_position(spark, min_lines):
    texts, expected = [], []
    for case, (length, num_before, num_after) in enumerate(
        itertools.product(range(1, 6), range(4), range(4))
    ):
        block = [f"shared {case} {number}" for number in range(length)]
        for copy_index in range(2):
            unique_lines = [
                f"own {case} {copy_index} {number}"
                for number in range(num_before + num_after)
            ]
            pos = num_after if copy_index else num_before
            texts.append("\n".join(unique_lines[:pos] + block + unique_lines[pos:]))
            expected.append(
                "\n".join(unique_lines)
                if copy_index and length >= min_lines
                else texts[-1]
            )
    deduped_df = remove_repeated_chunks(create_documents_df(spark, texts), min_lines)
    assert dict(collect_rows(deduped_df.select("doc_id", "text"))) == dict(
        enumerate(expected)
    )


def test_collapses_consecutive_identical_lines_to_first_occurrence(spark):
    texts = ["\n".join(["again"] * 30), "\n".join(["mine", *["again"] * 7, "mine too"])]
    deduped_df = remove_repeated_chunks(create_documents_df(spark, texts))
    assert collect_rows(deduped_df) == [
        (0, "again", 30, 29),
        (1, "mine\nmine too", 9, 7),
    ]


@pytest.mark.parametrize("gap", ["\n\n", "\n \t\n\n", "\r\n\r\n"])
def test_removes_duplicate_paragraphs_with_their_blank_lines(spark, gap):
    original = gap.join(["", *BLOCK, ""])
    texts = [
        original,
        original,
        gap.join(["", "mine", *BLOCK[3:5], "mine too", BLOCK[9], ""]),
        gap,
        gap,
    ]
    expected = [
        original,
        "",
        gap.join(["", "mine", "mine too", BLOCK[9], ""]),
        gap,
        gap,
    ]
    deduped_rows = collect_rows(
        remove_repeated_chunks(create_documents_df(spark, texts))
    )
    assert [text for _, text, *_ in deduped_rows] == expected
    for _, text, n_lines, n_removed in deduped_rows:
        assert n_lines - n_removed == (text.count("\n") + 1 if text else 0)


def test_only_duplicate_text_is_compared_or_joined(spark, monkeypatch):
    compared_chunks, joined_ids = [], []
    map_batches = line_dedup.map_batches
    with_document_value = line_dedup.with_document_value

    def spy_map_batches(*args):
        result_df = map_batches(*args)
        compared_chunks.extend(
            collect_rows(result_df.select("chunk"))
            if "chunk" in result_df.columns
            else []
        )
        return result_df

    def spy_with_document_value(docs, values):
        joined_ids.extend(collect_rows(docs.select("doc_id")))
        return with_document_value(docs, values)

    monkeypatch.setattr(line_dedup, "map_batches", spy_map_batches)
    monkeypatch.setattr(line_dedup, "with_document_value", spy_with_document_value)
    texts = [f"first {n}\nsecond {n}" for n in range(50)]
    deduped_df = remove_repeated_chunks(
        create_documents_df(spark, [*texts, f"{texts[7]}\nmine"])
    )
    assert dict(collect_rows(deduped_df.select("doc_id", "text"))) == dict(
        enumerate([*texts, "mine"])
    )
    assert (compared_chunks, joined_ids) == ([(texts[7],)] * 2, [(50,)])


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    def fake_hash_chunks(min_lines, batch):
        return batch["doc_id"], [[(0, 1)]] * len(batch)

    monkeypatch.setattr(line_dedup, "_hash_chunks", fake_hash_chunks)
    deduped_df = remove_repeated_chunks(
        create_documents_df(spark, ["a\nb", "c\nd", "c\nd"])
    )
    assert collect_rows(deduped_df) == [
        (0, "a\nb", 2, 0),
        (1, "c\nd", 2, 0),
        (2, "", 2, 2),
    ]
