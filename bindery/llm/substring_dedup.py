"""Exact substring deduplication using Aho-Corasick automata.

1. Fingerprint every sliding window of words and link each occurrence to an earlier one.
2. Merge consecutive links into spans and extract those passages from the earlier document.
3. For each shard of documents, compile its duplicate passages into Aho-Corasick automata and scan the
   shard's documents to locate every occurrence.

Each document is scanned only by its own shard's automata, so the work scales linearly with the corpus.
The automata match the actual words, so a fingerprint collision cannot cause text to be removed.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from bindery.llm import arrays
from bindery.llm.batches import Columns, map_batches, with_computed_columns
from bindery.llm.bundles import (
    BundleSchema,
    belongs_to_pass,
    count_buckets,
    run_in_passes,
    map_buckets,
)
from bindery.llm.tables import select_texts_with_id, settle, with_document_value

WINDOW_WORDS = 20

_WINDOW_BUNDLES = BundleSchema(fingerprint="u8", doc_id="i8", start="i4")
_LINK_BUNDLES = BundleSchema(doc_id="i8", source_id="i8", shift="i4", source_start="i4")
# Beyond these limits, passages are split into overlapping chunks and spread over multiple automata.
_WINDOWS_PER_PASSAGE = 512
_WORDS_PER_AUTOMATON = 200_000
_SHARD_BYTES = 2**20
_MAX_MATCHES_PER_BATCH = 2**18
_LETTERS_PER_WORD = 3


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_words`` (before removal) and ``n_removed``.

    Words are split on ASCII whitespace and compared without normalisation. A word and its trailing
    whitespace are removed if it is part of ``window`` consecutive words that also start earlier in the
    same document or occur in one with a smaller id. Null texts and texts without duplicates are unchanged.

    Duplicate rows are treated as one document and get the same result. Rows with a null id are excluded
    from the comparison and left unchanged.
    """
    passage_list = collect_list(struct("source_id", "source_start", "passage"))
    passages = find_duplicate_passages(docs, window).groupBy("doc_id").agg(passage_list)
    joined, passages_col = with_document_value(docs, passages)
    schema = "text string, n_words long, n_removed long"
    inputs = {"doc_id": col("doc_id").cast("long"), "passages": col(passages_col)}
    return with_computed_columns(
        joined, _remove_from_shard, schema, _SHARD_BYTES, **inputs
    ).drop(passages_col)


def find_duplicate_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return each duplicate passage and its source as ``doc_id, source_id, source_start, passage``.

    Passage words are joined by single spaces. A document's passage count is less than twice its word count.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, but got {window}")
    texts = select_texts_with_id(docs)
    num_buckets = count_buckets(texts)
    # Sort so that a retried task forms the same batches and the first occurrence in a batch is its earliest.
    sorted_texts = texts.sortWithinPartitions("doc_id")

    def build_links(sweep: int) -> DataFrame:
        windows = map_batches(
            sorted_texts,
            partial(_bucket_windows, window, sweep, num_buckets),
            _WINDOW_BUNDLES.schema,
        )
        return map_buckets(
            windows, partial(_link_to_previous, num_buckets), _LINK_BUNDLES.schema
        )

    schema = "doc_id long, source_id long, source_start int"
    spans = map_buckets(
        run_in_passes(build_links),
        partial(_merge_links_into_spans, window),
        f"{schema}, length int",
    )
    spans_by_source = spans.groupBy("source_id").agg(
        collect_list(struct(*spans.columns)).alias("spans")
    )
    sources = texts.withColumnRenamed("doc_id", "source_id").join(
        spans_by_source, "source_id"
    )
    return settle(map_batches(sources, _extract_passages, f"{schema}, passage string"))


def _bucket_windows(
    window: int, sweep: int, num_buckets: int, batch: pa.RecordBatch
) -> Columns:
    """Bucket the batch's windows by fingerprint.

    Duplicates within the batch get a fingerprint salted per batch, and only the first is also emitted
    unsalted. This limits skew: even a passage found in every document sends its bucket one record per batch.
    """
    words = arrays.split_words(batch["text"])
    hashes, offsets = arrays.window_fingerprints(words.hashes(), words.bounds, window)
    in_pass = belongs_to_pass(hashes, sweep)
    hashes = hashes[in_pass]
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[in_pass]
    starts = arrays.concat_ranges(0, np.diff(offsets))[in_pass]

    duplicates = np.flatnonzero(arrays.occurrence_counts(hashes) > 1)
    unsalted_hashes, first_indices = np.unique(hashes[duplicates], return_index=True)
    first_indices = duplicates[first_indices]
    hashes[duplicates] = arrays.mix_hashes(
        hashes[duplicates] + arrays.mix_hashes(doc_ids[:1])
    )
    hashes = np.append(hashes, unsalted_hashes)
    doc_ids = np.append(doc_ids, doc_ids[first_indices])
    starts = np.append(starts, starts[first_indices])
    return _WINDOW_BUNDLES.pack(hashes, num_buckets, hashes, doc_ids, starts)


def _link_to_previous(num_buckets: int, bucket: pa.Table) -> Columns:
    """Link each occurrence to the previous one. Linking to the first would make one document a hot key."""
    hashes, doc_ids, starts = _WINDOW_BUNDLES.unpack(bucket)
    duplicates = np.flatnonzero(arrays.occurrence_counts(hashes) > 1)
    order = duplicates[
        np.lexsort((starts[duplicates], doc_ids[duplicates], hashes[duplicates]))
    ]
    order = order[
        arrays.find_run_offsets(hashes[order], doc_ids[order], starts[order])[:-1]
    ]
    pair_indices = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    # Restore the input order so that adjacent links are similar and compress well.
    pair_indices = pair_indices[np.argsort(order[pair_indices + 1])]
    later = order[pair_indices + 1]
    earlier = order[pair_indices]
    links = (
        doc_ids[later],
        doc_ids[earlier],
        starts[later] - starts[earlier],
        starts[earlier],
    )
    return _LINK_BUNDLES.pack(arrays.mix_hashes(doc_ids[later]), num_buckets, *links)


def _merge_links_into_spans(window: int, bucket: pa.Table) -> Columns:
    """Merge links whose windows are consecutive in both documents into spans of the source document."""
    links = _LINK_BUNDLES.unpack(bucket)
    order = np.lexsort(links[::-1])
    doc_ids, source_ids, shifts, starts = (field[order] for field in links)
    run_ids = np.cumsum(np.diff(starts, prepend=starts[:1]) > 1)
    offsets = arrays.find_run_offsets(
        doc_ids, source_ids, shifts, run_ids, starts // _WINDOWS_PER_PASSAGE
    )
    first, last = offsets[:-1], offsets[1:] - 1
    return (
        doc_ids[first],
        source_ids[first],
        starts[first],
        starts[last] - starts[first] + window,
    )


def _extract_passages(batch: pa.RecordBatch) -> Columns:
    words = arrays.split_words(batch["text"])
    doc_ids, source_ids, starts, lengths = (
        field.to_numpy() for field in batch["spans"].flatten().flatten()
    )
    rows = pc.list_parent_indices(batch["spans"]).to_numpy()
    # If two different texts share an id, a span from one may be out of bounds in the other.
    in_bounds = starts + lengths <= words.counts[rows]
    word_indices = arrays.concat_ranges(
        (words.bounds[rows] + starts)[in_bounds], lengths[in_bounds]
    )
    passage_words = words.vocabulary.take(words.codes[word_indices])
    passages = arrays.join_lists(
        passage_words, arrays.lengths_to_offsets(lengths[in_bounds]), " "
    )
    return doc_ids[in_bounds], source_ids[in_bounds], starts[in_bounds], passages


def _remove_from_shard(shard: pa.RecordBatch) -> Columns:
    source_ids, source_starts, passages = shard["passages"].flatten().sort().flatten()
    source_ids = source_ids.to_numpy()
    source_starts = source_starts.to_numpy()
    words = arrays.split_words(pa.concat_arrays([shard["text"], passages]))
    doc_offsets = words.bounds[: len(shard) + 1]
    passage_offsets = words.bounds[len(shard) :]
    doc_ids = shard["doc_id"].fill_null(0).to_numpy()
    has_id = np.asarray(shard["doc_id"].is_valid())

    removal_mask = np.zeros(doc_offsets[-1], bool)
    for ends, passage_ids in _find_occurrences(_spell(words), passage_offsets):
        starts = ends - np.diff(passage_offsets)[passage_ids]
        rows = np.searchsorted(doc_offsets, ends) - 1
        positions = starts - doc_offsets[rows]
        is_source = doc_ids[rows] == source_ids[passage_ids]
        is_later = np.where(
            is_source,
            positions > source_starts[passage_ids],
            doc_ids[rows] > source_ids[passage_ids],
        )
        is_duplicate = is_later & (positions >= 0) & has_id[rows]
        removal_mask |= arrays.span_coverage_mask(
            starts[is_duplicate], ends[is_duplicate], len(removal_mask)
        )

    n_removed = arrays.list_sums(removal_mask, doc_offsets)
    texts = shard["text"].to_pylist()
    for row in np.flatnonzero(n_removed):
        texts[row] = _remove_words(
            texts[row], removal_mask[doc_offsets[row] : doc_offsets[row + 1]]
        )
    return texts, np.diff(doc_offsets), n_removed


def _spell(words: arrays.EncodedWords) -> str:
    """Encode each word code as a few characters from small alphabets, since node lookup is a linear scan.

    Each character position uses a separate alphabet, so an automaton match cannot start mid-word.
    """
    radix = int(len(words.vocabulary) ** (1 / _LETTERS_PER_WORD)) + 1
    positions = np.arange(_LETTERS_PER_WORD)
    code_points = (
        np.arange(len(words.vocabulary))[:, None] // radix**positions % radix
        + positions * radix
        + 1
    )
    return code_points.astype("<u4")[words.codes].tobytes().decode("utf-32-le")


def _find_occurrences(
    encoded_text: str, passage_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of match end offsets and passage indices. Identical passages use the lowest index."""
    char_offsets = (passage_offsets * _LETTERS_PER_WORD).tolist()
    documents = encoded_text[: char_offsets[0]]
    for start, end in itertools.pairwise(
        arrays.find_run_offsets(passage_offsets[:-1] // _WORDS_PER_AUTOMATON)
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id in reversed(range(start, end)):
            automaton.add_word(
                encoded_text[char_offsets[passage_id] : char_offsets[passage_id + 1]],
                passage_id,
            )
        automaton.make_automaton()
        matches = itertools.chain.from_iterable(automaton.iter(documents))
        while len(
            match_batch := np.fromiter(
                itertools.islice(matches, 2 * _MAX_MATCHES_PER_BATCH), np.int64
            )
        ):
            yield match_batch[::2] // _LETTERS_PER_WORD + 1, match_batch[1::2]


def _remove_words(text: str, removal_mask: np.ndarray) -> str:
    data = np.frombuffer(text.encode(), np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_numbers = np.cumsum(in_word & ~np.append(False, in_word[:-1]))
    remaining_bytes = data[~np.append(False, removal_mask)[word_numbers]].tobytes()
    return (remaining_bytes.rstrip() if removal_mask[-1] else remaining_bytes).decode()
