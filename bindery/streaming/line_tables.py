"""Tables that track the latest version of each line, even when messages arrive out of order.

Tables are bucketed by file and line number range, so a batch reads and rewrites only the affected
buckets. Choose ``num_buckets`` based on the table's expected size, about one bucket per gigabyte.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamReader

from bindery.operators.joins import broadcast_if_small
from bindery.operators.lengths import (
    aggregate_measured_lines,
    measure_lines,
    raw_book_lengths,
)
from bindery.sources.batch_table import NUM_BUCKETS, BucketedTable
from bindery.sources.workspace import checkpoint
from bindery.streaming.feed import (
    FEED_SCHEMA,
    LINE_KEY,
    current_lines,
    validation_error,
    read_feed,
    message_version,
)
from bindery.streaming.job import StreamingJob

# These define the storage layout, so they are not configurable. A block never spans two bucket ranges.
_BUCKET_EXPRS = ["file_id", "line_no div 65536"]
_BLOCK_EXPR = "line_no div 1024"


def _upsert_newer(table: BucketedTable, batch_name: str, updates_df: DataFrame) -> None:
    """Upsert the rows that have a new line key or are newer than the stored version."""
    existing_df = table.read_buckets_of(updates_df).select(
        *LINE_KEY, message_version().alias("stored")
    )
    joined_df = updates_df.join(existing_df, LINE_KEY, "left")
    table.write(
        batch_name,
        joined_df.filter(col("stored").isNull() | (message_version() > col("stored"))),
    )


def _filter_matching_keys(
    join_keys: list[str], existing_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    return existing_df.join(
        broadcast_if_small(updates_df.select(join_keys).distinct()),
        join_keys,
        "left_semi",
    )


class LineUpsert(StreamingJob):
    """Upserts the latest corpus lines and quarantines each invalid message once with its ``reason``."""

    def __init__(
        self, spark: SparkSession, output_dir: str, num_buckets: int = NUM_BUCKETS
    ):
        super().__init__(spark, output_dir)
        schema = "file_id bigint, line_no bigint, delivery_id bigint, line string, sent_at timestamp"
        self.table = BucketedTable(
            spark, f"{output_dir}/lines", schema, LINE_KEY, _BUCKET_EXPRS, num_buckets
        )
        schema = f"{FEED_SCHEMA}, reason string"
        key = ["delivery_id"]
        self.quarantine = BucketedTable(
            spark, f"{output_dir}/quarantine", schema, key, key, num_buckets
        )

    def stream(self, reader: DataStreamReader, source_dir: str) -> DataFrame:
        return read_feed(reader, source_dir)

    def write_batch(self, batch_name: str, batch_df: DataFrame) -> None:
        # A redelivered message replaces its earlier copy, so there is no need to read the quarantine table.
        self.quarantine.write(
            batch_name,
            batch_df.withColumn("reason", validation_error())
            .dropna(subset="reason")
            .distinct(),
        )
        _upsert_newer(self.table, batch_name, checkpoint(current_lines(batch_df)))


class BookLengths(StreamingJob):
    """Maintains the books in each file and their lengths.

    Per-line metrics are stored and aggregated by block of lines; only affected blocks are recomputed.
    A late or corrected line can split, merge or renumber a file's books, so all books in an affected
    file are rebuilt from its block aggregates.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, num_buckets: int = NUM_BUCKETS
    ):
        super().__init__(spark, output_dir)

        def create_table(
            name: str, schema: str, key: list[str], bucket_by: list[str]
        ) -> BucketedTable:
            schema = f"file_id bigint, {schema}"
            return BucketedTable(
                spark, f"{output_dir}/{name}", schema, key, bucket_by, num_buckets
            )

        base_schema = "line_no bigint, is_book_start boolean, is_empty boolean, is_indented boolean"
        line_schema = (
            f"{base_schema}, real_words int, delivery_id bigint, sent_at timestamp"
        )
        block_schema = (
            f"{base_schema}, real_words bigint, num_lines bigint, block bigint"
        )
        book_schema = (
            "book_idx int, first_line_no bigint, num_lines bigint, num_words bigint"
        )
        self.line_facts = create_table(
            "line_facts", line_schema, LINE_KEY, _BUCKET_EXPRS
        )
        self.block_sums = create_table(
            "block_sums", block_schema, ["file_id", "block"], ["file_id"]
        )
        self.table = create_table("book_lengths", book_schema, ["file_id"], ["file_id"])

    def stream(self, reader: DataStreamReader, source_dir: str) -> DataFrame:
        return read_feed(reader, source_dir)

    def write_batch(self, batch_name: str, batch_df: DataFrame) -> None:
        updates_df = checkpoint(
            measure_lines(current_lines(batch_df)).withColumn(
                "block", expr(_BLOCK_EXPR)
            )
        )
        _upsert_newer(self.line_facts, batch_name, updates_df)
        lines_df = self.line_facts.read_buckets_of(updates_df).withColumn(
            "block", expr(_BLOCK_EXPR)
        )
        self.block_sums.write(
            batch_name,
            aggregate_measured_lines(
                _filter_matching_keys(["file_id", "block"], lines_df, updates_df)
            ),
        )
        block_sums_df = checkpoint(
            _filter_matching_keys(
                ["file_id"], self.block_sums.read_buckets_of(updates_df), updates_df
            )
        )
        books_df = raw_book_lengths(block_sums_df.drop("block"), break_on_file=True)
        self.table.write(
            batch_name, books_df.withColumn("book_idx", col("book_id").cast("int"))
        )
