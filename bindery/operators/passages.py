"""Operators for splitting books into bounded passages that can be cleaned and measured independently.

A dump without markers is one very large book, so the reports never materialize whole books. They use
passages: the lines of one book within one block. Two rules keep the results exact.

* Cleaning removes phrases that may span lines. Leading lines of a block that could continue such a
  phrase are moved to the previous passage, so no phrase crosses a passage boundary.
* The newline at a split is included in both passages. Trimming then preserves the internal boundaries,
  and word counts can correct for exactly one empty token on each side of a split.

A passages DataFrame has ``book_id``, the file key, ``passage_no`` (increasing across the corpus),
``opens_book``, ``closes_book`` and ``text``.
"""

import re
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    expr,
    flatten,
    forall,
    get,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from bindery.functions.aggregates import collect_sorted
from bindery.functions.text import (
    BOILERPLATE,
    BOOK_MARKER,
    clean_text,
    is_blank,
    is_book_start,
    split_count,
    word_count_from_split_count,
)
from bindery.operators.blocks import (
    block_key,
    split_at_markers,
    file_key,
    collect_block_lines,
    join_block_table,
    prefilter_blocks,
    with_block,
    with_block_offsets,
)
from bindery.operators.ordering import with_previous_value


def clean_passages(
    lines: DataFrame,
    marker: str = BOOK_MARKER,
    phrases: Sequence[str] = BOILERPLATE,
    keep_book: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Assign lines to books and return the cleaned text as passages.

    ``keep_book`` is a predicate on the book ID. Blocks with no matching book are pruned before the shuffle.
    """
    split_plan = _plan_splits(lines, marker, phrases)
    if keep_book:
        book_ids = expr("sequence(books_before, books_before + markers)")
        split_plan = split_plan.filter(
            exists(book_ids, lambda book_id: keep_book(book_id))
        )
        lines = prefilter_blocks(lines, split_plan)
    blocks = join_block_table(collect_block_lines(lines), split_plan)
    blocks = blocks.withColumn(
        "lines", expr("concat(slice(lines, handed_back + 1, size(lines)), taken_over)")
    )
    passages = split_at_markers(blocks.drop("taken_over"), marker).selectExpr(
        "books_before + markers_passed AS book_id",
        *file_key(lines),
        "passage_no",
        "markers_passed > 0 OR is_first AS opens_book",
        "markers_passed < markers OR NOT book_goes_on AS closes_book",
        "lines",
    )
    passages = passages.filter("NOT (opens_book AND closes_book AND lines = array(''))")
    if keep_book:
        passages = passages.filter(keep_book(col("book_id")))
    padded_text_sql = r"concat(if(opens_book, '', '\n'), array_join(lines, '\n'), if(closes_book, '', '\n'))"
    return passages.withColumn(
        "text", clean_text(expr(padded_text_sql), phrases=phrases)
    ).drop("lines")


def is_passage_table(texts: DataFrame) -> bool:
    """Return whether the DataFrame holds passages rather than one whole book per row."""
    return "passage_no" in texts.columns


def passage_length() -> Column:
    """Return a passage's contribution to its book's ``split_count``, excluding empty tokens at splits."""
    return split_count("text") - expr("int(NOT opens_book) + int(NOT closes_book)")


def concat_passages(passages: DataFrame) -> DataFrame:
    """Concatenate cleaned passages into books: ``book_id``, ``text`` and ``num_words`` (``word_count``)."""
    unpadded = expr("if(opens_book, text, substr(text, 2))")
    books = passages.groupBy("book_id").agg(
        array_join(collect_sorted(unpadded, ["passage_no"]), "").alias("text"),
        F.sum(passage_length()).alias("pieces"),
    )
    num_words = word_count_from_split_count("text", col("pieces")).cast("int")
    return books.select("book_id", "text", num_words.alias("num_words"))


def _continuation_pattern(phrases: Sequence[str]) -> str:
    """Build a regex matching lines, including blank ones, that could continue a phrase begun earlier."""
    suffixes = [r"\z"]
    for phrase in phrases:
        suffix = None
        for word in map(re.escape, reversed(phrase.split()[1:])):
            suffix = word if suffix is None else rf"{word}(?:\s*+\z|\s++{suffix})"
            suffixes.append(suffix)
    return rf"\A\s*+(?:{'|'.join(suffixes)})"


def _first_safe_split(
    entries: Column, line_before: Column, phrases: Sequence[str]
) -> Column:
    """Return the first ``line_no`` among consecutive non-blank lines that cannot continue a phrase."""
    bigrams = (
        pair for phrase in phrases for pair in pairwise(map(re.escape, phrase.split()))
    )
    cross_line_pattern = "|".join(rf"{left}\s*\n\s*{right}" for left, right in bigrams)

    def is_safe_split(entry: Column, index: Column) -> Column:
        previous_line = coalesce(get(entries, index - 1).line, line_before)
        return ~concat(previous_line, lit("\n"), entry.line).rlike(cross_line_pattern)

    return get(F.filter(entries, is_safe_split), 0).line_no


def _summarise_blocks(
    lines: DataFrame, marker: str, phrases: Sequence[str]
) -> DataFrame:
    """Return each block's marker count, whether it has a safe split point, and the lines before it."""
    block_cols = block_key(lines)
    is_marker = is_book_start("line", marker)
    is_continuation = col("line").rlike(_continuation_pattern(phrases)) & ~is_marker
    # Splitting before a continuation line may break a phrase. Keep a row for each; aggregate the rest by block.
    continuation = when(is_continuation, struct("line_no", "line")).alias("tied")
    line_groups = with_block(lines.filter("line IS NOT NULL")).groupBy(
        *block_cols, continuation
    )
    line_groups = line_groups.agg(
        count_if(is_marker).alias("markers"),
        F.min("line_no").alias("first_line"),
        F.min(when(is_marker, col("line_no"))).alias("first_marker"),
    )
    blocks = line_groups.groupBy(block_cols).agg(
        F.sum("markers").alias("markers"),
        expr("min(first_line) FILTER (WHERE tied IS NULL)").alias("cut"),
        F.min("first_marker").alias("first_marker"),
        sort_array(collect_list("tied")).alias("tied"),
    )
    # A continuation-only block can usually still be split between two lines that no phrase spans. The first
    # may end the previous block if that is also continuation-only, since gaps can produce single-line blocks.
    blocks = blocks.withColumn(
        "worded", F.filter("tied", lambda entry: ~is_blank(entry.line))
    )
    last_line = expr("if(cut IS NULL, try_element_at(worded, -1).line, '')")
    blocks = with_previous_value(blocks, block_cols, "line_before", last_line)
    fallback_split = _first_safe_split(
        col("worded"), expr("nullif(line_before, '')"), phrases
    )
    blocks = blocks.withColumn("cut", coalesce("cut", fallback_split))
    return blocks.selectExpr(
        *block_cols,
        "markers",
        "cut IS NOT NULL AS has_cut",
        "NOT cut <=> first_marker AS cuts_a_book",
        "filter(tied, entry -> cut IS NULL OR entry.line_no < cut).line AS ahead",
    )


def _plan_splits(lines: DataFrame, marker: str, phrases: Sequence[str]) -> DataFrame:
    """For each block that starts a passage, find the leading lines to skip and the later lines to append."""
    block_cols = block_key(lines)
    sum_exprs = {
        "books_before": col("markers"),
        "cuts_before": col("has_cut").cast("int"),
        "blocks_before": lit(1),
    }
    blocks = with_block_offsets(_summarise_blocks(lines, marker, phrases), sum_exprs)

    # Any number of trailing blank blocks is equivalent to a single trailing blank line.
    leading_lines = col("ahead")
    all_blank = forall(leading_lines, is_blank)
    ends_blank = max_by(all_blank, when(size(leading_lines) > 0, struct(*block_cols)))
    appended_lines = concat(
        flatten(collect_sorted(when(~all_blank, leading_lines), block_cols)),
        when(ends_blank, array(lit(""))).otherwise(array()),
    )
    continuations = blocks.filter("blocks_before > 0").groupBy(
        col("cuts_before").alias("passage_no")
    )
    continuations = continuations.agg(
        appended_lines.alias("taken_over"), bool_or("cuts_a_book").alias("goes_on")
    )

    start_blocks = blocks.filter("has_cut OR blocks_before = 0")
    start_blocks = start_blocks.withColumn(
        "passage_no", expr("cuts_before + int(has_cut)")
    )
    return start_blocks.join(continuations, "passage_no", "left").selectExpr(
        *block_cols,
        "passage_no",
        "books_before",
        "markers",
        "blocks_before = 0 AS is_first",
        "if(blocks_before = 0, 0, size(ahead)) AS handed_back",
        "coalesce(taken_over, array()) AS taken_over",
        "coalesce(goes_on, false) AS book_goes_on",
    )
