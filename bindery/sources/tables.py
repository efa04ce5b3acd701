"""Schemas and readers for a corpus directory's Parquet tables, plus an adapter for other text tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType


class TableSpec(NamedTuple):
    """A table's schema and key columns."""

    schema: str
    key: tuple[str, ...]


_LINES_SPEC = TableSpec(
    "file_id bigint, line_no bigint, line string", ("file_id", "line_no")
)

TABLE_SPECS = {
    "corpus_lines": _LINES_SPEC,
    "added_lines": _LINES_SPEC,
    "text_files": TableSpec("file_id bigint, content string", ("file_id",)),
    "book_texts": TableSpec("book_id bigint, text string", ("book_id",)),
    "documents": TableSpec("doc_id bigint, text string, lang string", ("doc_id",)),
    "line_feed": TableSpec(
        "delivery_id bigint, file_id bigint, line_no bigint, line string, "
        "sent_at timestamp, received_at timestamp",
        ("delivery_id",),
    ),
    "rated_passages": TableSpec(
        "passage_id bigint, text string, label string, held_out boolean",
        ("passage_id",),
    ),
    "tagged_sentences": TableSpec(
        "sentence_id bigint, tokens array<struct<word: string, tag: string>>, held_out boolean",
        ("sentence_id",),
    ),
    "spelling_words": TableSpec("word string, freq bigint", ("word",)),
    "lemma_forms": TableSpec("form string, lemma string", ("form",)),
    "polarity_words": TableSpec("word string, weight bigint", ("word",)),
    "stop_words": TableSpec("word string", ("word",)),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a corpus directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a corpus table with its declared schema.

    Set ``spread`` for jobs with expensive per-row work: it repartitions a table that has too few
    partitions to use the available cores. Large tables are never repartitioned.
    """
    spec = TABLE_SPECS[name]
    df = spark.read.schema(spec.schema).parquet(table_path(data_dir, name))
    parallelism = spark.sparkContext.defaultParallelism
    if spread and _is_underpartitioned(df, parallelism):
        return df.repartition(parallelism, *spec.key)
    return df


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the named table's schema."""
    return spark.range(0).select().to(StructType.fromDDL(TABLE_SPECS[name].schema))


def _is_underpartitioned(df: DataFrame, parallelism: int) -> bool:
    num_partitions = df.rdd.getNumPartitions()
    if parallelism // 2 < num_partitions <= 2 * parallelism:
        # Input splits are byte ranges, and only those containing the start of a row group yield rows.
        num_partitions = df.select(spark_partition_id()).distinct().count()
    return num_partitions <= parallelism // 2


def to_text_table(
    df: DataFrame, text_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, plus ``text_column`` cast to string and aliased as ``text``."""
    return df.select(*keep, col(text_column).cast("string").alias("text"))
