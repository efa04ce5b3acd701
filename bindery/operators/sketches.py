"""Approximate aggregations using fixed-size sketches, for when shuffling the vocabulary is too expensive."""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    zeroifnull,
)

from bindery.functions.text import extract_words
from bindery.operators.statistics import (
    statistics_from_counts,
    explode_words_with_end_markers,
)
from bindery.sources.workspace import checkpoint

# 2**15 HyperLogLog buckets: at most 32 KiB per sketch, with a standard error of 0.6%.
LOG2_BUCKETS = 15
# A frequent-items sketch with m counters overestimates by at most this many times N / m.
_FREQUENT_ITEMS_ERROR = 3.5
# Spark falls back to sort-based aggregation for sketches with over 128 groups in a task, so only sentence
# lengths below this limit get their own group. The few remaining ones are collected into a list.
_GROUPED_LENGTHS = 100
_MERGE_GROUPS = 1_000


def _estimate_distinct_count(sketch: Column | str) -> Column:
    return zeroifnull(hll_sketch_estimate(sketch))


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group rows by bucketed partition ID, so that no single task has to merge every partition's sketch."""
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )


def vocabulary_sketches(
    lines: DataFrame, by: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return the exact ``num_words`` and a mergeable ``sketch`` of distinct words for each group of lines."""
    words = lines.select(*by, explode_outer(extract_words("line")).alias("word"))
    return words.groupBy(*by).agg(
        count("word").alias("num_words"),
        hll_sketch_agg("word", LOG2_BUCKETS).alias("sketch"),
    )


def estimate_vocabulary(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge ``vocabulary_sketches`` into ``num_words`` and ``num_unique_words`` for larger groups."""
    return sketches.groupBy(*by).agg(
        zeroifnull(F.sum("num_words")).alias("num_words"),
        _estimate_distinct_count(hll_union_agg("sketch")).alias("num_unique_words"),
    )


def approx_corpus_statistics(texts: DataFrame) -> DataFrame:
    """Compute ``corpus_statistics`` in one pass without shuffling words.

    Only ``num_unique_words`` is approximate.
    """
    is_grouped = (
        f"word IS NULL AND part_no IS NULL AND zeroifnull(at) < {_GROUPED_LENGTHS}"
    )
    exploded = explode_words_with_end_markers(texts).withColumn(
        "task", spark_partition_id()
    )
    partial_aggs = exploded.groupBy(
        "task", expr(f"if({is_grouped}, at, NULL) AS length")
    ).agg(
        expr("count_if(word IS NULL AND is_new_book) AS num_books"),
        expr(f"count_if({is_grouped}) AS num_sentences"),
        expr(
            f"collect_list(if(word IS NULL AND NOT ({is_grouped}), (part_no, at), NULL)) AS listed"
        ),
        # The sketch ignores empty strings, but the statistics count them. A space cannot collide with any word.
        expr(f"hll_sketch_agg(if(word = '', ' ', word), {LOG2_BUCKETS}) AS sketch"),
    )
    partial_aggs = checkpoint(partial_aggs)
    merged = _group_for_partial_merge(partial_aggs).agg(
        hll_union_agg("sketch").alias("sketch")
    )
    count_dfs = (
        partial_aggs.selectExpr("length AS num_words", "num_sentences", "num_books"),
        partial_aggs.selectExpr(
            "inline(listed) AS (part_no, num_words)", "1L AS num_sentences"
        ),
        merged.agg(
            _estimate_distinct_count(hll_union_agg("sketch")).alias("num_unique_words")
        ),
    )
    return statistics_from_counts(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs),
        texts,
    )


def approx_frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return frequent words with their estimated ``occurrences`` and the exact ``total_words``.

    Includes every word with at least ``min_share`` of all occurrences, and none with less than half
    that share. The estimation error is at most a quarter of ``min_share * total_words``.
    """
    num_counters = math.ceil(4 * _FREQUENT_ITEMS_ERROR / min_share)
    max_candidates = math.ceil(2 / min_share)
    words = lines.select(explode(extract_words("line")).alias("word"))
    partial_aggs = _group_for_partial_merge(words).agg(
        expr(f"approx_top_k_accumulate(word, {num_counters}) AS sketch"),
        count("*").alias("num_words"),
    )
    merge_expr = f"approx_top_k_combine(sketch, {num_counters})"
    # Spark fails when combining zero sketches. A constant grouping key avoids this on empty input.
    summary = partial_aggs.groupBy(lit("corpus")).agg(
        expr(f"approx_top_k_estimate({merge_expr}, {max_candidates}) AS common"),
        F.sum("num_words").alias("total_words"),
    )
    candidates = summary.select(
        inline("common").alias("word", "occurrences"), "total_words"
    )
    return candidates.filter(
        col("occurrences") >= col("total_words") * (0.75 * min_share)
    )
