"""Represent documents as sets of word shingles, ordered by ascending frequency in the corpus."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, inline

from bindery.llm import arrays
from bindery.llm.batches import Columns, map_batches
from bindery.llm.bundles import (
    BundleSchema,
    belongs_to_pass,
    count_buckets,
    run_in_passes,
    map_buckets,
)
from bindery.llm.tables import settle

_OCCURRENCE_BUNDLES = BundleSchema(shingle="u8", doc_id="i8")
_TOKEN_BUNDLES = BundleSchema(doc_id="i8", token="i8")
# Shingles in at least this many documents of a batch are counted before any shuffle, and the most frequent
# are broadcast to all tasks. This affects only how a shingle is partitioned and ordered.
_COMMON_MIN_BATCH_COUNT = 4
_MAX_BROADCAST_SHINGLES = 2**18
_FREQUENCY_BITS = 6


def profile_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size`` and ``digest``, plus ``common`` shingle counts."""
    schema = "doc_id long, size long, digest binary, common array<struct<shingle: long, uses: long>>"
    return settle(map_batches(texts, partial(_profile_batch, width), schema))


def build_ordered_sets(texts: DataFrame, profiles: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, tokens``: the shingles each document shares with any other, as ascending integers.

    A token packs a frequency class followed by the fingerprint, so its value defines the global order. The
    omitted shingles come first in that order and cannot contribute to any overlap.
    """
    counts = (
        profiles.select(inline("common"))
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"))
    )
    most_common = (
        counts.orderBy(desc("uses"), "shingle").limit(_MAX_BROADCAST_SHINGLES).toArrow()
    )
    common = texts.sparkSession.sparkContext.broadcast(
        most_common.to_pandas().set_index("shingle")["uses"]
    )
    num_buckets = count_buckets(texts)

    def compute_pass_tokens(sweep: int) -> DataFrame:
        occurrences = map_batches(
            texts,
            partial(_bucket_occurrences, width, sweep, common, num_buckets),
            _OCCURRENCE_BUNDLES.schema,
        )
        return map_buckets(
            occurrences,
            partial(_emit_shared_tokens, common, num_buckets),
            _TOKEN_BUNDLES.schema,
        )

    return map_buckets(
        run_in_passes(compute_pass_tokens),
        _collect_token_sets,
        "doc_id long, tokens array<long>",
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted fingerprints, with per-text offsets."""
    shingles, offsets = arrays.split_words(pc.ascii_lower(texts)).shingles(width)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices = arrays.find_run_offsets(
        arrays.parent_indices(offsets), shingles
    )[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _profile_batch(width: int, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = _shingle_sets(batch["text"], width)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    distinct, doc_counts = np.unique(shingles.view(np.int64), return_counts=True)
    is_common = doc_counts >= _COMMON_MIN_BATCH_COUNT
    common_counts = pa.StructArray.from_arrays(
        [distinct[is_common], doc_counts[is_common]], ["shingle", "uses"]
    )
    first_row_offsets = np.minimum(np.arange(len(batch) + 1), 1) * len(common_counts)
    return (
        batch["doc_id"],
        np.diff(offsets),
        digests,
        pa.ListArray.from_arrays(first_row_offsets, common_counts),
    )


def _lookup_broadcast_counts(common: pd.Series, shingles: np.ndarray) -> np.ndarray:
    """Return the broadcast count of each shingle, or 0 if it was not broadcast."""
    return np.append(common.to_numpy(), 0)[
        common.index.get_indexer(shingles.view(np.int64))
    ]


def _bucket_occurrences(
    width: int, sweep: int, common: Broadcast, num_buckets: int, batch: pa.RecordBatch
) -> Columns:
    """Bucket occurrences by shingle for counting. Common shingles are bucketed by document to avoid skew."""
    shingles, offsets = _shingle_sets(batch["text"], width)
    in_pass = belongs_to_pass(shingles, sweep)
    shingles = shingles[in_pass]
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[in_pass]
    keys = np.where(
        _lookup_broadcast_counts(common.value, shingles) > 0,
        arrays.mix_hashes(doc_ids),
        shingles,
    )
    return _OCCURRENCE_BUNDLES.pack(keys, num_buckets, shingles, doc_ids)


def _emit_shared_tokens(
    common: Broadcast, num_buckets: int, bucket: pa.Table
) -> Columns:
    shingles, doc_ids = _OCCURRENCE_BUNDLES.unpack(bucket)
    broadcast_counts = _lookup_broadcast_counts(common.value, shingles)
    doc_counts = np.where(
        broadcast_counts > 0, broadcast_counts, arrays.occurrence_counts(shingles)
    )
    is_shared = doc_counts > 1
    frequency_class = np.minimum(
        2 * np.log2(doc_counts[is_shared]), 2**_FREQUENCY_BITS - 1
    ).astype(np.int64)
    fingerprint = (shingles[is_shared] >> np.uint64(_FREQUENCY_BITS + 1)).view(np.int64)
    tokens = frequency_class << (63 - _FREQUENCY_BITS) | fingerprint
    return _TOKEN_BUNDLES.pack(
        arrays.mix_hashes(doc_ids[is_shared]), num_buckets, doc_ids[is_shared], tokens
    )


def _collect_token_sets(bucket: pa.Table) -> Columns:
    doc_ids, tokens = _TOKEN_BUNDLES.unpack(bucket)
    order = np.lexsort((tokens, doc_ids))
    order = order[arrays.find_run_offsets(doc_ids[order], tokens[order])[:-1]]
    offsets = arrays.find_run_offsets(doc_ids[order])
    return doc_ids[order[offsets[:-1]]], pa.ListArray.from_arrays(
        offsets, tokens[order]
    )
