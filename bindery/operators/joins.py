"""Skew-aware joins for text data, where a few hot keys such as "the" account for a large share of rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, NumericType, StringType

from bindery import settings
from bindery.operators.ordering import with_prefix_sums
from bindery.operators.placement import Partitioner
from bindery.sources.workspace import checkpoint

_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 8
_BYTES_PER_MAP_ENTRY = 24
_BYTES_PER_NESTED_VALUE = 96


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in a hash table, assuming array and map elements are small."""
    size_terms = [f"{_BYTES_PER_ROW + _BYTES_PER_VALUE * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            size_terms.append(f"zeroifnull(octet_length(`{field.name}`))")
        elif isinstance(field.dataType, ArrayType):
            is_numeric = isinstance(field.dataType.elementType, NumericType)
            element_bytes = _BYTES_PER_VALUE if is_numeric else _BYTES_PER_NESTED_VALUE
            size_terms.append(
                f"{element_bytes}L * zeroifnull(array_size(`{field.name}`))"
            )
        elif isinstance(field.dataType, MapType):
            size_terms.append(
                f"{_BYTES_PER_MAP_ENTRY}L * greatest(size(`{field.name}`), 0)"
            )
    return expr(" + ".join(size_terms))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast limit. Scans the table once."""
    total_bytes = table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0
    return total_bytes <= settings.broadcast_bytes(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint the table and add a broadcast hint if it fits within the broadcast limit."""
    table = checkpoint(table)
    return broadcast(table) if fits_broadcast(table) else table


class SkewAwareLookup:
    """A lookup table with unique string keys, checkpointed and sized once, for joins to skewed data.

    A small table is broadcast in full. For a large table, only the hottest keys are broadcast, up to
    the broadcast limit, and the remaining input rows use a shuffle join. Their keys are no more frequent
    than any broadcast key, which avoids skewed partitions. The input is then computed twice, which is
    much cheaper than shuffling all of it.

    ``frequency`` names a lookup column holding the input row count for each key. It avoids a counting
    pass and is excluded from the output. If many input keys are missing from the table, pass
    ``key_counts`` instead: a DataFrame of every input key and its count, in that column order.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        frequency: str | None = None,
        key_counts: DataFrame | None = None,
    ):
        self.table = checkpoint(table)
        self.key = key
        self.frequency = frequency
        self.key_counts = key_counts
        self.values = [name for name in table.columns if name not in (key, frequency)]
        self.is_small = fits_broadcast(self.table)

    def attach(
        self, df: DataFrame, on: Column | None = None, prefix: str = ""
    ) -> DataFrame:
        """Left-join ``df`` to the lookup table. ``on`` defaults to the column named like the lookup key.

        The lookup's value columns are added with ``prefix`` prepended to their names.
        """
        return self.attach_each(df, {prefix: col(self.key) if on is None else on})

    def attach_each(
        self,
        df: DataFrame,
        join_keys: Mapping[str, Column],
        partitioner: Partitioner | None = None,
    ) -> DataFrame:
        """Apply ``attach`` for each ``{prefix: join key}`` entry, at the cost of a single call.

        If keys do not need counting, later key expressions may use earlier results to evaluate to null.
        If ``df`` was partitioned by ``partitioner``, shuffled rows are restored to that partitioning.
        """
        lookup = self.table.select(self.key, *self.values)
        output_cols = [
            *df.columns,
            *(prefix + name for prefix in join_keys for name in self.values),
        ]
        broadcast_lookup = (
            lookup if self.is_small else self._frequent_entries(df, join_keys)
        )
        for prefix, key in join_keys.items():
            df = self._join(df, key, broadcast(broadcast_lookup), prefix)
        if self.is_small:
            return df.select(output_cols)

        is_rare = {
            prefix: key.isNotNull() & col(f"{prefix}_key").isNull()
            for prefix, key in join_keys.items()
        }
        has_rare_key = array_contains(array(*is_rare.values()), True)
        rare_rows = df.filter(has_rare_key)
        # A row can have both rare and hot keys. Replace hot keys with a hashed dummy key to avoid skew.
        dummy_key = F.hex(xxhash64(*join_keys.values()))
        for prefix, key in join_keys.items():
            rare_rows = self._join(
                rare_rows,
                when(is_rare[prefix], key).otherwise(dummy_key),
                lookup,
                "_rare_",
            )
            resolved_values = {
                prefix
                + name: when(is_rare[prefix], col(f"_rare_{name}")).otherwise(
                    col(prefix + name)
                )
                for name in self.values
            }
            rare_rows = rare_rows.withColumns(resolved_values).select(df.columns)
        return (
            df.filter(~has_rare_key)
            .union(partitioner(rare_rows) if partitioner else rare_rows)
            .select(output_cols)
        )

    def _join(
        self, df: DataFrame, key: Column, lookup: DataFrame, prefix: str
    ) -> DataFrame:
        renamed = lookup.toDF(f"{prefix}_key", *(prefix + name for name in self.values))
        return df.join(renamed, key == col(f"{prefix}_key"), "left")

    def _frequent_entries(
        self, df: DataFrame, join_keys: Mapping[str, Column]
    ) -> DataFrame:
        """Return lookup rows for the hottest keys, up to the broadcast limit. Unmatched keys get nulls."""
        if self.frequency:
            counted = self.table.withColumnRenamed(self.frequency, "_rows")
        else:
            input_keys = df.select(explode(array(*join_keys.values())).alias(self.key))
            counts = self.key_counts or input_keys.groupBy(self.key).agg(
                count(self.key)
            )
            counted = counts.toDF(self.key, "_rows").join(self.table, self.key, "left")
        row_bytes = _estimate_row_bytes(self.table)
        order_by = [desc("_rows"), self.key]
        ranked = with_prefix_sums(
            counted.filter("_rows > 1"), order_by, {"_bytes_before": row_bytes}
        )
        within_limit = col("_bytes_before") + row_bytes <= settings.broadcast_bytes(
            df.sparkSession
        )
        return checkpoint(ranked.filter(within_limit).select(self.key, *self.values))
