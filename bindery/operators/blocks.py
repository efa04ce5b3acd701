"""Block-level operators for processing ordered lines in bounded groups.

A lines DataFrame has ``file_id``, ``line_no`` and ``line``, plus ``src`` if it is a union of inputs.
The key columns define the reading order; they may have gaps but must be unique together. A block is
a fixed range of line numbers in one file. Each block is sorted within a single task, and ordering
across blocks uses one summary row per block, so files and books can be arbitrarily large. Sparse
line numbers produce many small blocks, so per-block tables are never held in memory.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_prepend,
    bit_or,
    broadcast,
    col,
    count_if,
    expr,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from bindery import settings
from bindery.functions.aggregates import collect_sorted
from bindery.functions.text import is_book_start
from bindery.operators.ordering import with_prefix_sums

_FILTER_WORDS = 2**20


def file_key(lines: DataFrame) -> list[str]:
    """Return the key columns that identify a file, in sort order."""
    return ["src", "file_id"] if "src" in lines.columns else ["file_id"]


def line_key(lines: DataFrame) -> list[str]:
    """Return the key columns that identify a line, in sort order."""
    return [*file_key(lines), "line_no"]


def block_key(lines: DataFrame) -> list[str]:
    """Return the key columns that identify a block, in sort order."""
    return [*file_key(lines), "block"]


def with_block(lines: DataFrame) -> DataFrame:
    """Add each line's ``block`` number within its file."""
    return lines.withColumn("block", _block_number(lines))


def _block_number(lines: DataFrame) -> Column:
    return expr(f"line_no div {settings.lines_per_block(lines.sparkSession)}")


def repartition_by_block(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition lines by block, so later per-block operations need no further shuffle."""
    return lines.repartition(num_partitions, *file_key(lines), _block_number(lines))


def running_block_window(lines: DataFrame) -> WindowSpec:
    """Return a window from the start of the block through the current row."""
    block_window = Window.partitionBy(*block_key(lines)).orderBy("line_no")
    return block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_block_offsets(
    summaries: DataFrame, sum_exprs: Mapping[str, Column], per_file: bool = False
) -> DataFrame:
    """Add exclusive prefix sums to a table with one row per block, optionally restarting per file."""
    if per_file:
        return with_prefix_sums(
            summaries, ["block"], sum_exprs, within=file_key(summaries)
        )
    return with_prefix_sums(summaries, block_key(summaries), sum_exprs)


def join_block_table(df: DataFrame, block_table: DataFrame) -> DataFrame:
    """Join a table with one row per block to the block-partitioned ``df``, without reshuffling ``df``."""
    # Force a sort-merge join: Spark may underestimate well-compressed text and broadcast it.
    return df.join(block_table.hint("merge"), block_key(df))


def prefilter_blocks(lines: DataFrame, selected_blocks: DataFrame) -> DataFrame:
    """Filter lines to ``selected_blocks`` without shuffling them. False positives are possible.

    Broadcasts a hashed bitmap of at most 2**26 bits, regardless of the number of blocks.
    """
    hash_sql = f"xxhash64({', '.join(block_key(lines))})"
    word_index = expr(f"pmod({hash_sql} >> 6, {_FILTER_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bitmap = selected_blocks.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return with_block(lines).join(broadcast(bitmap), is_set, "left_semi")


def count_before_blocks(
    lines: DataFrame, condition: Column, per_file: bool = False
) -> DataFrame:
    """Return each block's ``count_before``: the number of matching lines in preceding blocks."""
    counts = (
        with_block(lines)
        .groupBy(block_key(lines))
        .agg(count_if(condition).alias("count"))
    )
    return with_block_offsets(counts, {"count_before": col("count")}, per_file).drop(
        "count"
    )


def with_running_count(
    lines: DataFrame,
    name: str,
    condition: Column,
    per_file: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a running count of lines matching ``condition``, including the current line.

    The lines are shuffled once. Set ``num_partitions`` if downstream processing is expensive.
    """
    offsets = count_before_blocks(lines, condition, per_file)
    partitioned = (
        repartition_by_block(lines, num_partitions) if num_partitions else lines
    )
    counted = with_block(partitioned).withColumn(
        name, count_if(condition).over(running_block_window(lines))
    )
    joined = join_block_table(counted, offsets)
    return joined.select(*lines.columns, (col("count_before") + col(name)).alias(name))


def collect_block_lines(lines: DataFrame) -> DataFrame:
    """Return one row per block, with its ``lines`` collected into an array in reading order."""
    sorted_lines = collect_sorted("line", ["line_no"]).alias("lines")
    return with_block(lines).groupBy(block_key(lines)).agg(sorted_lines)


def split_at_markers(blocks: DataFrame, marker: str) -> DataFrame:
    """Split each block's ``lines`` before every marker line, returning one row per non-empty segment.

    ``markers_passed`` counts the block's markers up to and including the segment's first line.
    """
    lines = col("lines")
    marker_positions = transform(
        lines, lambda line, index: when(is_book_start(line, marker), index + 1)
    )
    blocks = blocks.withColumn("_starts", array_compact(marker_positions))
    segments = zip_with(
        array_prepend("_starts", 1),
        array_append("_starts", size(lines) + 1),
        lambda start, end: F.slice(lines, start, end - start),
    )
    other_cols = [name for name in blocks.columns if name not in ("lines", "_starts")]
    exploded = blocks.select(
        *other_cols, posexplode(segments).alias("markers_passed", "lines")
    )
    return exploded.filter(size(lines) > 0)
