"""Book word counts and their frequency distributions, histograms and rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    posexplode,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from bindery.functions.aggregates import length_at_rank, length_counts
from bindery.functions.text import (
    BOOK_MARKER,
    is_blank,
    is_book_start,
    split_count,
    word_count,
)
from bindery.operators.blocks import (
    block_key,
    running_block_window,
    file_key,
    line_key,
    with_running_count,
)
from bindery.operators.passages import is_passage_table, passage_length

MIN_BOOK_WORDS = 5_000


def with_word_count(texts: DataFrame) -> DataFrame:
    """Add ``num_words``, the ``word_count`` of ``text``."""
    return texts.withColumn("num_words", word_count("text"))


def filter_min_words(books: DataFrame, min_words: int = MIN_BOOK_WORDS) -> DataFrame:
    """Keep books whose ``word_count`` is at least ``min_words``, adding the count as ``num_words``."""
    # A text of n words has at least n - 1 bytes, so this drops most short books before counting words.
    candidates = books.filter(octet_length("text") >= min_words - 1)
    return with_word_count(candidates).filter(col("num_words") >= min_words)


def words_per_book(texts: DataFrame) -> DataFrame:
    """Return each ``book_id`` and its ``split_count`` as ``num_words``, from whole books or passages.

    For passages, the result also includes the key of the file in which the book starts.
    """
    if not is_passage_table(texts):
        return texts.select("book_id", split_count("text").alias("num_words"))
    first_file_cols = (
        F.min(when(col("opens_book"), col(name))).alias(name)
        for name in file_key(texts)
    )
    return texts.groupBy("book_id").agg(
        *first_file_cols, F.sum(passage_length()).alias("num_words")
    )


def measure_lines(lines: DataFrame, marker: str = BOOK_MARKER) -> DataFrame:
    """Replace ``line`` with the per-line metrics required by ``raw_book_lengths``."""
    is_indented = is_blank(substring("line", 1, 1))
    metrics = {
        "is_book_start": is_book_start("line", marker),
        "is_empty": col("line") == "",
        "is_indented": is_indented,
        "real_words": greatest(word_count("line") - is_indented.cast("int"), lit(0)),
    }
    return lines.withColumns(metrics).drop("line")


def aggregate_measured_lines(line_metrics: DataFrame) -> DataFrame:
    """Aggregate line metrics to one row per book and ``block``, with the line count in ``num_lines``."""
    segments = line_metrics.withColumn(
        "markers_passed",
        count_if("is_book_start").over(running_block_window(line_metrics)),
    )
    segments = segments.groupBy(*block_key(line_metrics), "markers_passed").agg(
        F.min(struct("line_no", "is_book_start", "is_empty", "is_indented")).alias(
            "first"
        ),
        F.sum("real_words").alias("real_words"),
        count("*").alias("num_lines"),
    )
    return segments.select(
        *block_key(line_metrics), "first.*", "real_words", "num_lines"
    )


def raw_book_lengths(line_metrics: DataFrame, break_on_file: bool = False) -> DataFrame:
    """Return each uncleaned book's ``first_line_no``, ``num_lines`` and ``num_words``.

    Accepts the output of ``measure_lines`` or ``aggregate_measured_lines``. ``num_words`` equals the
    ``word_count`` of the book's lines joined by spaces, but no text is concatenated or shuffled.
    """
    book_cols = [*file_key(line_metrics), "book_id"] if break_on_file else ["book_id"]
    numbered = with_running_count(
        line_metrics, "book_id", col("is_book_start"), break_on_file
    )
    books = numbered.groupBy(book_cols).agg(
        F.min(struct(*line_key(line_metrics), "is_indented", "is_empty")).alias(
            "first"
        ),
        (
            F.sum("num_lines") if "num_lines" in line_metrics.columns else count("*")
        ).alias("num_lines"),
        F.sum("real_words").alias("real_words"),
    )
    has_empty_first_token = (
        "if(real_words > 0, first.is_indented, num_lines = 1 AND first.is_empty)"
    )
    return books.selectExpr(
        *book_cols,
        "first.line_no AS first_line_no",
        "num_lines",
        f"real_words + int({has_empty_first_token}) AS num_words",
    )


def length_frequency(lengths: DataFrame, count_col: str = "num_books") -> DataFrame:
    """Count the rows for each non-null ``num_words`` value."""
    non_null_lengths = lengths.filter("num_words IS NOT NULL")
    return non_null_lengths.groupBy("num_words").agg(count("*").alias(count_col))


def _aggregate_length_counts(lengths: DataFrame) -> DataFrame:
    """Aggregate non-null lengths to one row: ``counts`` (``length_counts``), ``total``, ``total_words``."""
    frequency = lengths.groupBy("num_words").agg(count("num_words").alias("count"))
    return frequency.agg(
        length_counts("num_words", "count").alias("counts"),
        zeroifnull(F.sum("count")).alias("total"),
        expr("zeroifnull(sum(num_words * count))").alias("total_words"),
    )


def length_histogram(lengths: DataFrame, bins: int | None = 50) -> DataFrame:
    """Return a histogram of ``num_words`` as ``bin, lo, hi, num_books``, with ``lo <= length < hi``.

    Bins have equal integer width and start at the minimum length; empty bins are omitted.
    ``bins=None`` chooses the bin count using Sturges' rule.
    """
    if bins is not None and bins < 1:
        raise ValueError(f"bins must be positive, not {bins}")
    num_bins = bins or "(ceil(log2(total)) + 1)"
    bin_params = _aggregate_length_counts(lengths).selectExpr(
        "counts",
        "array_min(counts.length) AS shortest",
        f"(array_max(counts.length) - array_min(counts.length)) div {num_bins} + 1 AS width",
    )
    binned = bin_params.selectExpr("shortest", "width", "inline(counts)")
    binned = binned.groupBy(
        expr("int((length - shortest) div width) AS bin"), "shortest", "width"
    )
    return binned.agg(F.sum("count").alias("num_books")).selectExpr(
        "bin",
        "shortest + bin * width AS lo",
        "shortest + (bin + 1) * width AS hi",
        "num_books",
    )


def top_books(lengths: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` longest books as ``rank`` (0-based), ``book_id``, ``num_words``; ID breaks ties."""
    longest = lengths.orderBy(desc_nulls_last("num_words"), "book_id").limit(k)
    sorted_books = expr(
        "sort_array(collect_list(struct(-num_words, book_id, num_words)))"
    )
    ranked = longest.filter("num_words IS NOT NULL").agg(sorted_books.alias("entries"))
    ranked = ranked.select(posexplode("entries").alias("rank", "book"))
    return ranked.select("rank", "book.book_id", "book.num_words")


def word_count_summary(lengths: DataFrame) -> DataFrame:
    """Return the count, sum, mean and interpolated median of ``num_words``."""
    lower_median = length_at_rank("counts", expr("(total + 1) div 2"))
    upper_median = length_at_rank("counts", expr("total div 2 + 1"))
    return _aggregate_length_counts(lengths).select(
        col("total").alias("num_fragments"),
        "total_words",
        try_divide("total_words", "total").alias("mean_words"),
        ((lower_median + upper_median) / 2).alias("median_words"),
    )


def length_percentiles(
    frequency: DataFrame,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute nearest-rank percentiles from a frequency table of ``num_items`` per ``num_words``."""
    summary = frequency.groupBy(*by).agg(
        length_counts("num_words", "num_items").alias("counts"),
        F.sum("num_items").alias("num_items"),
    )
    summary = summary.filter("num_items > 0").withColumn(
        "pct", explode(lit(list(percentiles)))
    )
    length = length_at_rank(
        "counts", expr("greatest((num_items * pct + 99) div 100, 1)")
    )
    return summary.select(*by, "pct", "num_items", length.alias("num_words"))
