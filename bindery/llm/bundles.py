"""Helpers for efficiently shuffling one small record per word of the corpus.

Per-row overhead would be many times the size of each record, so a batch's records for the same bucket are
packed into one row of binary arrays (a bundle). The bucket count scales with the input to keep buckets
small, and processing runs in multiple passes so that only a fraction of the records is on disk at a time.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from bindery.llm.arrays import as_binary, find_run_offsets
from bindery.llm.batches import Columns, map_groups
from bindery.llm.tables import settle, shuffle_partitions

NUM_PASSES = 2
_TEXT_BYTES_PER_BUCKET = 16 * 2**20


class BundleSchema:
    """Schema of bundled records, defined by the NumPy dtype of each field."""

    def __init__(self, **dtypes: str):
        self.types = dtypes
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])

    def pack(self, keys: np.ndarray, num_buckets: int, *fields: np.ndarray) -> Columns:
        """Pack records into one row per bucket, preserving order. Equal 64-bit keys share a bucket."""
        buckets = (keys % np.uint64(num_buckets)).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        offsets = find_run_offsets(buckets)
        arrays = map(np.asarray, fields, self.types.values())
        return [
            buckets[offsets[:-1]].astype(np.int32),
            *(as_binary(arr[order], offsets) for arr in arrays),
        ]

    def unpack(self, rows: pa.Table) -> list[np.ndarray]:
        """Unpack bundled rows into one array per field."""
        return [
            np.frombuffer(b"".join(rows[name].to_numpy()), dtype)
            for name, dtype in self.types.items()
        ]


def count_buckets(df: DataFrame) -> int:
    """Return the number of buckets needed for about a million word records per bucket in each pass.

    The count is a multiple of the shuffle partition count; otherwise some tasks get up to twice the work.
    """
    text_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = shuffle_partitions(df)
    return num_partitions * max(
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET / num_partitions), 1
    )


def map_buckets(
    bundles_df: DataFrame, compute: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Assign buckets to partitions round-robin, then apply ``compute`` to each bucket."""
    partitioned_df = bundles_df.repartitionById(
        shuffle_partitions(bundles_df), "bucket"
    )
    return map_groups(partitioned_df, ["bucket"], compute, schema)


def belongs_to_pass(fingerprints: np.ndarray, pass_index: int) -> np.ndarray:
    """Return a boolean mask of the fingerprints assigned to the given pass."""
    return (fingerprints >> np.uint64(56)).astype(np.uint8) % NUM_PASSES == pass_index


def run_in_passes(run_pass: Callable[[int], DataFrame]) -> DataFrame:
    """Run the passes sequentially and union the results."""
    return reduce(
        DataFrame.union,
        [settle(run_pass(pass_index)) for pass_index in range(NUM_PASSES)],
    )
