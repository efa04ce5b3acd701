"""Helpers for applying vectorized functions to a DataFrame's text in size-bounded Arrow batches."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, inline, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bindery.llm.tables import columns_except, shuffle_partitions

BATCH_BYTES = 4 * 2**20
_BYTES_PER_ROW = 64

Columns = Sequence[pa.Array | np.ndarray | Sequence]
Compute = Callable[[pa.RecordBatch], Columns]


def with_computed_columns(
    df: DataFrame,
    compute: Compute,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    **inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``text`` and any other ``inputs``.

    Only those inputs are serialized to Python, so other columns may have any type and are pruned as usual.
    """
    _add_package_to_worker_path(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _rebatch_by_size(
            map(pa.RecordBatch.from_struct_array, chunks), batch_bytes
        ):
            yield pa.record_batch(
                list(compute(batch)), schema=arrow_schema
            ).to_struct_array()

    input_cols = {"text": F.col("text").cast("string"), **inputs}
    result = arrow_udf(run, spark_schema)(
        struct(*(col.alias(name) for name, col in input_cols.items()))
    )
    # The generator blocks filter pushdown, which would otherwise evaluate the UDF a second time.
    return df.select(*columns_except(df, *spark_schema.names), inline(array(result)))


def map_batches(
    texts: DataFrame, compute: Compute, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``compute`` to each batch of a DataFrame with a ``text`` column and return the output rows."""
    _add_package_to_worker_path(texts.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_size(batches, batch_bytes):
            yield pa.record_batch(list(compute(batch)), schema=arrow_schema)

    return texts.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each group and return the output rows. The caller must keep groups small."""
    _add_package_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.table(list(compute(group)), schema=arrow_schema)

    return df.groupBy(*key_cols).applyInArrow(run, schema)


def count_pools(df: DataFrame, rows_per_pool: int) -> int:
    """Return the number of pools (hash buckets) needed for about ``rows_per_pool`` rows each."""
    return max(math.ceil(df.count() / rows_per_pool), 1)


def map_pools(
    df: DataFrame,
    num_pools: int,
    key_cols: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Assign each row to a ``pool`` by hashing ``key_cols``, then apply ``compute`` to each pool."""
    pooled_df = df.withColumn(
        "pool", pmod(xxhash64(*key_cols), lit(num_pools)).cast("int")
    )
    partitioned_df = pooled_df.repartitionById(
        min(num_pools, shuffle_partitions(df)), "pool"
    )
    return map_groups(partitioned_df, ["pool"], compute, schema)


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting each batch once its text and per-row overhead reach ``target_bytes``."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        while len(batch):
            num_rows = np.searchsorted(np.cumsum(sizes), remaining_bytes) + 1
            buffer.append(batch[:num_rows])
            remaining_bytes -= int(sizes[:num_rows].sum())
            batch, sizes = batch[num_rows:], sizes[num_rows:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)
    # Python workers are reused across tasks and would otherwise retain freed buffers while idle.
    pa.default_memory_pool().release_unused()


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    sc = spark.sparkContext
    root = str(Path(__file__).parents[2])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))
