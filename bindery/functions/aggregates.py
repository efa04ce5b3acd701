"""Ordered aggregations and quantiles over frequency counts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, collect_list, lit, sort_array, struct, when

from bindery.functions.text import as_column


def collect_sorted(value: Column | str, order_by: Sequence[str]) -> Column:
    """Aggregate the group's non-null values into an array, sorted by the ``order_by`` columns."""
    value = as_column(value)
    entry = when(value.isNotNull(), struct(*order_by, value.alias("value")))
    return sort_array(collect_list(entry))["value"]


def length_counts(length: Column | str, count: Column | str) -> Column:
    """Aggregate one row per distinct length into a sorted array of ``(length, count)``.

    The array stays small on any input: k distinct lengths require at least k * (k - 1) / 2 words.
    """
    length = as_column(length)
    entry = struct(length.alias("length"), as_column(count).alias("count"))
    return sort_array(collect_list(when(length.isNotNull(), entry)))


def length_at_rank(counts: Column | str, rank: Column) -> Column:
    """Return the length of the ``rank``-th shortest item (1-based) from a ``length_counts`` array."""

    def make_state(cumulative_count: Column, length: Column) -> Column:
        return struct(cumulative_count.alias("seen"), length.alias("length"))

    def accumulate(acc: Column, entry: Column) -> Column:
        next_state = make_state(
            acc["seen"] + entry["count"], entry["length"].cast("long")
        )
        return when(acc["seen"] < rank, next_state).otherwise(acc)

    initial_state = make_state(lit(0).cast("long"), lit(None).cast("long"))
    return aggregate(counts, initial_state, accumulate)["length"]
