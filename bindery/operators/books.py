"""Operators for grouping ordered lines into books.

A line containing the marker is the first line of a new book. ``book_id`` is the running count of
markers, so lines before the first marker form book 0. Books can span files unless ``break_on_file``
is set, in which case numbering restarts in each file.

``group_lines_to_books`` and ``concat_by_key`` return each full text as one value, which must fit in
memory. No other operator requires this: see ``book_sections`` and ``bindery.operators.passages``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    md5,
    row_number,
    size,
    struct,
    substring,
    when,
)

from bindery.functions.aggregates import collect_sorted
from bindery.functions.text import BOOK_MARKER, is_book_start
from bindery.operators.blocks import (
    block_key,
    running_block_window,
    count_before_blocks,
    split_at_markers,
    file_key,
    collect_block_lines,
    join_block_table,
    line_key,
    with_block,
    with_block_offsets,
    with_running_count,
)
from bindery.operators.ordering import with_prefix_sums


def assign_book_ids(
    lines: DataFrame,
    marker: str = BOOK_MARKER,
    break_on_file: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``is_book_start`` and ``book_id`` to every line. ``tasks`` sets the output partition count."""
    flagged = lines.withColumn("is_book_start", is_book_start("line", marker))
    return with_running_count(
        flagged, "book_id", col("is_book_start"), break_on_file, tasks
    )


def _concat_sorted(column: str, order_by: list[str], separator: str) -> Column:
    return array_join(collect_sorted(column, order_by), separator).alias("text")


def build_book_pieces(
    lines: DataFrame, marker: str = BOOK_MARKER, break_on_file: bool = False
) -> DataFrame:
    """Return one row per (block, book) pair, with its ``book_id``, ``text`` and ``num_lines``."""
    block_cols = block_key(lines)
    offsets = count_before_blocks(lines, is_book_start("line", marker), break_on_file)
    return split_at_markers(
        join_block_table(collect_block_lines(lines), offsets), marker
    ).select(
        *block_cols,
        expr("count_before + markers_passed").alias("book_id"),
        array_join("lines", "\n").alias("text"),
        size("lines").alias("num_lines"),
    )


def group_lines_to_books(
    lines: DataFrame,
    marker: str = BOOK_MARKER,
    break_on_file: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per book, with ``book_id``, newline-joined ``text`` and ``num_lines``.

    If book 0 consists of a single empty line, it is dropped unless ``keep_empty`` is set.
    """
    book_cols = [*file_key(lines), "book_id"] if break_on_file else ["book_id"]
    pieces = build_book_pieces(lines, marker, break_on_file)
    books = pieces.groupBy(book_cols).agg(
        _concat_sorted("text", block_key(lines), "\n"),
        F.sum("num_lines").alias("num_lines"),
    )
    return books if keep_empty else books.filter(col("text") != "")


def concat_by_key(
    lines: DataFrame, key: str = "file_id", separator: str = " "
) -> DataFrame:
    """Concatenate each key's lines into ``text`` in ``line_no`` order, and count them.

    Pre-aggregates by block to spread the sorting and concatenation of a large group across tasks.
    """
    blocks = with_block(lines).groupBy(key, "block")
    blocks = blocks.agg(
        _concat_sorted("line", ["line_no"], separator), count("line").alias("num_lines")
    )
    return (
        blocks.filter("num_lines > 0")
        .groupBy(key)
        .agg(
            _concat_sorted("text", ["block"], separator),
            F.sum("num_lines").alias("num_lines"),
        )
    )


def build_book_index(lines: DataFrame, marker: str = BOOK_MARKER) -> DataFrame:
    """Return each book's start and end positions, first line, line count and file count."""
    line_cols = line_key(lines)
    # A book starts at a marker line or the first line of the corpus, so no other text is shuffled.
    masked_lines = lines.withColumn(
        "line", when(is_book_start("line", marker), col("line"))
    )
    corpus_start = (
        lines.orderBy(line_cols)
        .limit(1)
        .select(struct(*line_cols), "line")
        .toDF("start", "opening")
    )
    books = assign_book_ids(masked_lines, marker).groupBy("book_id")
    books = books.agg(
        F.min(struct(*line_cols)).alias("first"),
        F.max(struct(*line_cols)).alias("last"),
        F.max("line").alias("marker_line"),
        count("*").alias("num_lines"),
        count_distinct(*file_key(lines)).alias("num_files"),
    )
    return books.join(
        broadcast(corpus_start), col("first") == col("start"), "left"
    ).select(
        "book_id",
        *(
            col(bound)[name].alias(f"{bound}_{name}")
            for bound in ("first", "last")
            for name in line_cols
        ),
        coalesce("marker_line", "opening").alias("first_line"),
        "num_lines",
        "num_files",
    )


def book_sections(
    lines: DataFrame, max_lines: int = 200, marker: str = BOOK_MARKER
) -> DataFrame:
    """Split books into sections of at most ``max_lines`` lines that never cross a file boundary.

    ``section_idx`` is 0-based within each book and file. Rows stay small even without markers.
    """
    running_window = running_block_window(lines)
    is_marker = is_book_start("line", marker)
    numbered = with_block(lines).withColumns(
        {
            "row": row_number().over(running_window),
            "markers_passed": count_if(is_marker).over(running_window),
        }
    )
    numbered = numbered.withColumn(
        "marker_row", F.max(when(is_marker, col("row"))).over(running_window)
    )
    numbered = join_block_table(numbered, _find_books_at_block_start(lines, is_marker))
    line_offset_sql = "coalesce(row - marker_row, open_lines + row - 1)"
    return numbered.groupBy(
        expr("open_book + markers_passed").alias("book_id"),
        *file_key(lines),
        expr(f"int({line_offset_sql} div {max_lines})").alias("section_idx"),
    ).agg(
        _concat_sorted("line", ["line_no"], "\n"),
        count("*").cast("int").alias("num_lines"),
    )


def _find_books_at_block_start(lines: DataFrame, is_marker: Column) -> DataFrame:
    """Return the book in progress at each block's start and its preceding line count in that file."""
    block_cols = block_key(lines)
    file_cols = file_key(lines)
    blocks = with_block(lines).select(
        *block_cols, "line_no", is_marker.alias("is_marker")
    )
    blocks = blocks.groupBy(block_cols).agg(
        count_if("is_marker").alias("markers"),
        expr("max(line_no) FILTER (WHERE is_marker)").alias("last_marker"),
        collect_list("line_no").alias("line_nos"),
    )
    last_book_lines_sql = "size(filter(line_nos, line_no -> markers = 0 OR line_no >= last_marker)) AS lines"
    blocks = blocks.selectExpr(*block_cols, "markers", last_book_lines_sql)
    blocks = with_block_offsets(blocks, {"open_book": col("markers")})
    # Emit rows for each block's first and last book. Only the last carries its line count forward.
    boundary_books = blocks.selectExpr(
        "*", "explode(array_distinct(array(open_book, open_book + markers))) AS book"
    )
    carryover_count = expr("if(book = open_book + markers, lines, 0)")
    boundary_books = with_prefix_sums(
        boundary_books,
        ["block"],
        {"open_lines": carryover_count},
        within=[*file_cols, "book"],
    )
    return boundary_books.filter("book = open_book").select(
        *block_cols, "open_book", "open_lines"
    )


def is_drawn(key: Column, fraction: float, seed: int) -> Column:
    """Return a sampling predicate, true with probability ``fraction``, from a hash of the seed and key."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    digest = md5(concat_ws(":", lit(seed), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") < fraction * 2**32


def sample_books(
    books: DataFrame, fraction: float = 0.01, seed: int = 42, key: str = "book_id"
) -> DataFrame:
    """Sample each book with probability ``fraction``.

    The sample is independent of partitioning, and rows with the same key are kept or dropped together.
    """
    return books.filter(is_drawn(col(key), fraction, seed))
