"""Deduplicate repeated blocks of lines using overlapping chunks.

A chunk starts at every non-blank line and has the minimum length of a removable block. A duplicate block is
therefore fully covered by chunks contained in it, regardless of the surrounding text. With non-overlapping
chunks, matching short blocks and the edges of long ones would depend on their context.

Chunks are first grouped by hash. Only those that share a hash are compared byte for byte, and only documents
with a chunk to remove are rewritten, so text without duplicates is not shuffled.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    octet_length,
    replace,
    when,
    xxhash64,
)

from bindery.llm.batches import Columns, map_batches, with_computed_columns
from bindery.llm.tables import (
    columns_except,
    select_texts_with_id,
    settle,
    split_by_ids,
    with_document_value,
)

MIN_LINES = 2

_CHUNK_HASHES_SCHEMA = "doc_id long, chunks array<struct<start: int, hash: long>>"


def remove_repeated_chunks(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Remove duplicate chunks from ``text``, and add ``n_lines`` (original count) and ``n_removed_lines``.

    Lines are split on line feeds. A chunk is ``min_lines`` consecutive non-blank lines plus any blank lines
    between them. Its lines are removed if a byte-identical chunk occurs in a document with a smaller id, or
    starts earlier in the same document. Duplicate blocks of at least ``min_lines`` non-blank lines are thus
    removed entirely, while shorter blocks and the first occurrence of every non-blank line are kept. A null
    or empty text has no lines. Blank lines are kept or removed with the preceding non-blank line or, at the
    start of a text, the following one. The comparison shuffles each line of a duplicate block up to
    ``min_lines`` times.

    Duplicate rows are treated as one document and all get the same result. Rows with a null id are excluded
    from the comparison and left unchanged.
    """
    if min_lines < 2:
        raise ValueError(f"min_lines must be at least 2, but got {min_lines}")
    texts = select_texts_with_id(docs)
    duplicates = _verify_duplicates(
        texts, _find_candidate_duplicates(texts, min_lines), min_lines
    )
    affected, unaffected = split_by_ids(docs, duplicates)

    joined, starts_col = with_document_value(affected, duplicates)
    schema = "text string, n_lines long, n_removed_lines long"
    rewritten = with_computed_columns(
        joined, partial(_drop_chunks, min_lines), schema, starts=col(starts_col)
    ).drop(starts_col)
    text = col("text").cast("string")
    line_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
    n_lines = when(text != "", line_feeds + 1).otherwise(0)
    other_cols = columns_except(docs, "text", "n_lines", "n_removed_lines")
    return rewritten.union(unaffected.select(*other_cols, text, n_lines, lit(0)))


def _find_candidate_duplicates(texts: DataFrame, min_lines: int) -> DataFrame:
    """Return ``doc_id, starts`` for chunks whose hash occurs more than once."""
    hashes = settle(
        map_batches(texts, partial(_hash_chunks, min_lines), _CHUNK_HASHES_SCHEMA)
    )
    chunks = hashes.select("doc_id", inline("chunks"))
    # Joining against a materialised table lets Spark split a skewed hash key across several tasks.
    duplicate_hashes = settle(
        chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = chunks.join(duplicate_hashes, "hash", "left_semi")
    return settle(
        candidates.groupBy("doc_id").agg(collect_set("start").alias("starts"))
    )


def _verify_duplicates(
    texts: DataFrame, candidates: DataFrame, min_lines: int
) -> DataFrame:
    """Return ``doc_id, starts`` for candidates that are byte-identical to an earlier chunk."""
    # Without the merge hint, Spark may mistake well-compressed text for the smaller side and broadcast it.
    candidate_docs = split_by_ids(texts, candidates)[0].join(
        candidates.hint("merge"), "doc_id"
    )
    chunks = map_batches(
        candidate_docs,
        partial(_list_chunks, min_lines),
        "doc_id long, start int, chunk string",
    )
    # The hash only speeds up the sort; the chunk itself is the key. Finding first occurrences rather than
    # duplicates lets each task pre-aggregate a frequent chunk to one row and avoids a join on the chunk.
    first_seen = chunks.groupBy(xxhash64("chunk"), "chunk").agg(
        expr("min(struct(doc_id, start)) AS first")
    )
    first_seen = (
        first_seen.select("first.*")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("firsts"))
    )
    duplicates_expr = "array_except(starts, nvl(firsts, array())) AS starts"
    return settle(
        candidates.join(first_seen, "doc_id", "left")
        .selectExpr("doc_id", duplicates_expr)
        .filter("size(starts) > 0")
    )


def chunk_spans(lines: list[str], min_lines: int) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` line indices of each chunk, with ``end`` exclusive."""
    non_blank = [i for i, line in enumerate(lines) if line.strip()]
    for first, last in zip(non_blank, non_blank[min_lines - 1 :]):
        yield first, last + 1


def _split_lines(text: str | None) -> list[str]:
    return text.split("\n") if text else []


def _iter_chunks(text: str | None, min_lines: int) -> Iterator[tuple[int, str]]:
    lines = _split_lines(text)
    return (
        (start, "\n".join(lines[start:end]))
        for start, end in chunk_spans(lines, min_lines)
    )


def _hash_chunks(min_lines: int, batch: pa.RecordBatch) -> Columns:
    return batch["doc_id"], [
        [
            (start, xxhash.xxh3_64_intdigest(chunk.encode()) >> 1)
            for start, chunk in _iter_chunks(text, min_lines)
        ]
        for text in batch["text"].to_pylist()
    ]


def _list_chunks(min_lines: int, batch: pa.RecordBatch) -> Columns:
    doc_ids, starts, chunks = [], [], []
    for row in batch.to_pylist():
        candidate_starts = set(row["starts"])
        for start, chunk in _iter_chunks(row["text"], min_lines):
            if start in candidate_starts:
                doc_ids.append(row["doc_id"])
                starts.append(start)
                chunks.append(chunk)
    return doc_ids, starts, chunks


def _drop_chunks(min_lines: int, batch: pa.RecordBatch) -> Columns:
    results = []
    for row in batch.to_pylist():
        lines = _split_lines(row["text"])
        duplicate_starts = set(row["starts"] or ())
        keep_mask = [True] * len(lines)
        for start, end in chunk_spans(lines, min_lines):
            if start in duplicate_starts:
                keep_mask[start:end] = [False] * (end - start)
        keep_mask = _extend_mask_to_blank_lines(lines, keep_mask)
        text = row["text"] and "\n".join(itertools.compress(lines, keep_mask))
        results.append((text, len(lines), keep_mask.count(False)))
    return list(zip(*results))


def _extend_mask_to_blank_lines(lines: list[str], keep_mask: list[bool]) -> list[bool]:
    """Give each blank line the mask value of the preceding non-blank line, or the next if none precedes it."""
    first_non_blank = next((i for i, line in enumerate(lines) if line.strip()), 0)
    source_indices = itertools.accumulate(
        (i if line.strip() else first_non_blank for i, line in enumerate(lines)), max
    )
    return [keep_mask[i] for i in source_indices]
