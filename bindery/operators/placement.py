"""Size-based repartitioning of texts before tokenization.

Token rows take about 30 times the memory of their source text. Spark sizes partitions by the compressed
text alone, so a task that later sorts or groups the tokens would exceed its memory and spill to disk.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from bindery import settings

Partitioner = Callable[[DataFrame], DataFrame]

# Per-row overhead excluding tokens, in equivalent bytes of text.
_BYTES_PER_ROW = 16


def _total_size(column: str) -> Column:
    return F.sum(zeroifnull(octet_length(column)) + _BYTES_PER_ROW).alias("size")


class LineSizeObserver:
    """Collects line sizes as observed metrics, so that sizing partitions needs no extra scan."""

    def __init__(self):
        self._observations: list[Observation] = []

    def watch(self, lines: DataFrame) -> DataFrame:
        """Attach a size observation to the lines. The first action on the result must read every row."""
        observation = Observation()
        self._observations.append(observation)
        return lines.observe(observation, _total_size("line"))

    def size(self) -> int:
        """Return the total observed size for ``estimate_num_partitions``. Blocks until the lines are read."""
        return sum(observation.get["size"] or 0 for observation in self._observations)


def estimate_num_partitions(
    texts: DataFrame, column: str = "text", size: int | None = None
) -> int:
    """Return a partition count that uses all cores and bounds the amount of text per partition.

    Scans the text once unless ``size`` is given.
    """
    spark = texts.sparkSession
    if size is None:
        size = texts.agg(_total_size(column)).first()[0] or 0
    return max(
        math.ceil(size / settings.text_bytes_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def build_partitioner(
    texts: DataFrame, key_cols: Sequence[str], size: int | None = None
) -> Partitioner:
    """Return a function that repartitions by ``key_cols`` into ``estimate_num_partitions`` partitions.

    Applying it to other DataFrames with the same key co-partitions their rows with the texts.
    """
    num_partitions = estimate_num_partitions(texts, size=size)
    return lambda df: df.repartition(num_partitions, *key_cols)
