"""DataFrame helpers shared by the operators, implemented with the DataFrame API only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from bindery.sources.workspace import checkpoint

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FILTER_WORDS = 2**19


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def pack_other_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Select ``names`` and pack the rest into an ``others`` struct to avoid collisions with new columns."""
    return docs.select(*names, struct(*columns_except(docs, *names)).alias("others"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text`` from rows with a non-null id."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text").filter(
        "doc_id IS NOT NULL"
    )


def with_document_value(docs: DataFrame, values: DataFrame) -> tuple[DataFrame, str]:
    """Left-join a table of ``doc_id`` and one value column. Return the result and that column's new name."""
    value_col = "attached"
    while value_col in map(str.lower, docs.columns):
        value_col = f"_{value_col}"
    joined = docs.join(values.toDF("doc_id", value_col), "doc_id", "left")
    return joined.select(*columns_except(docs), value_col), value_col


def split_by_ids(docs: DataFrame, target_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``target_ids`` and rows whose id definitely is not.

    Avoids shuffling ``docs`` by broadcasting a hashed bitmap of at most 2**25 bits for any number of ids.
    """
    id_hash = "xxhash64(bigint(doc_id))"
    word = expr(f"pmod({id_hash} >> 6, {_FILTER_WORDS})")
    bit = expr(f"shiftleft(1L, int({id_hash} & 63))")
    bitmap = broadcast(
        target_ids.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    )
    is_set = (word == bitmap["word"]) & (bit.bitwiseAND(bitmap["bits"]) != 0)
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    Rows are salted by a hash of ``salt_by``. Each lookup row is replicated only for the salts its key uses.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(shuffle_partitions(df)))
    )
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key, how)
    return salted.join(replicated_lookup, [key, "_salt"]).drop("_salt")


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and have Spark delete its upstream shuffle files immediately.

    Otherwise they remain until the next garbage collection, so disk usage accumulates in multi-step jobs.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # The setting is read when a DataFrame is created, hence the select("*").
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
