"""Operators on raw lines: union, numbering, splitting into fragments and data quality checks."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    row_number,
    when,
)

from bindery.functions.text import (
    BOOK_MARKER,
    FRAGMENT_DELIMITER,
    is_blank,
    is_book_start,
    split_count,
    split_at_delimiter,
    trim_text,
)
from bindery.operators.blocks import (
    block_key,
    running_block_window,
    count_before_blocks,
    file_key,
    line_key,
    with_block,
    with_running_count,
)
from bindery.operators.joins import broadcast_if_small
from bindery.sources.workspace import checkpoint


def union_corpus(*inputs: DataFrame) -> DataFrame:
    """Union the inputs by name, keeping duplicates. ``src`` is each input's 0-based index."""
    tagged_inputs = (
        lines.select(lit(src).alias("src"), "*") for src, lines in enumerate(inputs)
    )
    return reduce(DataFrame.unionByName, tagged_inputs)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_index``, a consecutive 1-based row number in reading order."""
    return with_running_count(lines, "line_index", lit(True))


def head_lines(lines: DataFrame, n: int = 100_000) -> DataFrame:
    """Return the first ``n`` lines in reading order, with their ``line_index``.

    Per-block line counts identify the required blocks, and only those are sorted. A global sort with a
    limit would send ``n`` rows from every input split to a single task.
    """
    offsets = count_before_blocks(lines, lit(True)).filter(col("count_before") < n)
    candidates = with_block(lines).join(broadcast_if_small(offsets), block_key(lines))
    line_index = col("count_before") + row_number().over(running_block_window(lines))
    return candidates.select(line_index.alias("line_index"), *lines.columns).filter(
        col("line_index") <= n
    )


def split_on_delimiter(
    lines: DataFrame, delimiter: str = FRAGMENT_DELIMITER, keep_all_lines: bool = False
) -> DataFrame:
    """Explode ``line`` into one row per fragment, with ``frag_idx``, trimmed ``text`` and ``num_words``.

    A delimiter-only line produces no rows; ``keep_all_lines`` retains it with null fragment columns.
    """
    explode = posexplode_outer if keep_all_lines else posexplode
    fragment_cols = explode(split_at_delimiter("line", delimiter)).alias(
        "frag_idx", "text"
    )
    fragments = lines.select("*", fragment_cols).drop("line")
    trimmed = fragments.withColumn("text", trim_text("text", "control"))
    return trimmed.withColumn("num_words", split_count("text"))


def file_profile(lines: DataFrame, marker: str = BOOK_MARKER) -> DataFrame:
    """Profile each file against the format the reports expect: short lowercase lines with markers."""
    line = col("line")
    return lines.groupBy(file_key(lines)).agg(
        count("*").alias("num_lines"),
        count_if(is_blank(line)).alias("num_blank"),
        count_if(is_book_start(line, marker)).alias("num_markers"),
        count_if(line.rlike("[A-Z]")).alias("num_upper"),
        count_if(octet_length(line) > length(line)).alias("num_non_ascii"),
        F.sum(length(line)).alias("num_chars"),
        F.max(length(line)).alias("max_chars"),
    )


def marker_audit(lines: DataFrame, marker: str = BOOK_MARKER) -> DataFrame:
    """Find lines containing the marker, ignoring case, and classify each match by ``kind``.

    ``missed`` differs in case and starts no book; ``embedded`` has the marker only inside words;
    ``repeat`` directly follows another marker line, creating a one-line book; ``plain`` is valid.
    """
    line_cols = line_key(lines)
    line = col("line")
    escaped_marker = rf"\Q{marker}\E"
    # Number every line, but null out non-matching text to reduce shuffle size.
    matches = lines.select(
        *line_cols, when(line.rlike(f"(?i){escaped_marker}"), line).alias("line")
    )
    matches = checkpoint(number_lines(matches).filter(line.isNotNull()))
    is_marker = is_book_start(line, marker)
    next_line_indexes = matches.filter(is_marker).selectExpr(
        "line_index + 1 AS line_index", "true AS again"
    )
    kind = (
        when(~is_marker, "missed")
        .when(~line.rlike(f"(?<![a-z]){escaped_marker}(?![a-z])"), "embedded")
        .when(col("again"), "repeat")
        .otherwise("plain")
    )
    return matches.join(next_line_indexes, "line_index", "left").select(
        *line_cols, line, kind.alias("kind")
    )
