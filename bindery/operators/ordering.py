"""Global running totals and ranks that avoid moving all rows to a single partition.

Uses the two-level prefix sum from Blelloch, "Prefix Sums and Their Applications" (1990): rows are
range-partitioned, each partition is summed independently, and only partition totals are combined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    last,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from bindery.sources.workspace import checkpoint

_RANGE_ID_COLUMN = "_range"


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each integer expression, starting at 0.

    Sums restart for each group of the non-null ``within`` columns; groups can be any size.
    ``order_by`` must be unique within a group. The input is evaluated once, eagerly.
    """
    # Range boundaries are sampled, so checkpoint to give all downstream consumers the same ones.
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        _RANGE_ID_COLUMN, spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    num_ranges = partitioned.rdd.getNumPartitions()

    preceding_rows = _preceding_rows_window(
        Window.partitionBy(_RANGE_ID_COLUMN, *within).orderBy(*order_by)
    )
    # Partition directly by range ID to get one task per range; hash collisions would cause skew.
    totals = partitioned.repartitionById(
        max(num_ranges, 2), _RANGE_ID_COLUMN
    ).withColumns(
        {
            name: zeroifnull(F.sum(expr).over(preceding_rows))
            for name, expr in sum_exprs.items()
        }
    )
    if num_ranges > 1:
        offsets = broadcast(_compute_range_offsets(partitioned, sum_exprs, within))
        totals = totals.join(offsets, [_RANGE_ID_COLUMN, *within], "left").withColumns(
            {name: col(name) + zeroifnull(col("_carried")[name]) for name in sum_exprs}
        )
    return totals.select(*df.columns, *sum_exprs)


def _compute_range_offsets(
    partitioned: DataFrame, sum_exprs: Mapping[str, Column], within: Sequence[str]
) -> DataFrame:
    """Return the totals from preceding ranges for each range's first group, at most one row per range."""
    sums = partitioned.groupBy(_RANGE_ID_COLUMN, *within).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    preceding_ranges = _preceding_rows_window(
        Window.partitionBy(*within).orderBy(_RANGE_ID_COLUMN)
    )
    offsets = struct(
        *(F.sum(name).over(preceding_ranges).alias(name) for name in sum_exprs)
    )
    has_preceding_range = count("*").over(preceding_ranges) > 0
    sums = sums.select(
        _RANGE_ID_COLUMN, *within, when(has_preceding_range, offsets).alias("_carried")
    )
    return sums.filter("_carried IS NOT NULL")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_previous_value(
    df: DataFrame, order_by: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the last non-null ``value`` from preceding rows, looking only within the same range partition."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        _RANGE_ID_COLUMN, spark_partition_id()
    )
    preceding_rows = _preceding_rows_window(
        Window.partitionBy(_RANGE_ID_COLUMN).orderBy(*order_by)
    )
    return partitioned.withColumn(
        name, last(value, ignorenulls=True).over(preceding_rows)
    ).drop(_RANGE_ID_COLUMN)


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "rank", first: int = 1
) -> DataFrame:
    """Add consecutive global row numbers starting at ``first``. ``order_by`` must be unique."""
    return with_prefix_sums(df, order_by, {name: lit(1)}).withColumn(
        name, col(name) + first
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 0-based ``rank``.

    Spark also applies the limit before the shuffle, so even a huge group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = df.withColumn("rank", row_number).filter(col("rank") <= k)
    return top_rows.withColumn("rank", col("rank") - 1)
