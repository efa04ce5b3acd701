"""The line feed: a message log with at-least-once delivery, where each message holds one line of a file."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.streaming import DataStreamReader

from bindery.operators.ordering import top_per_group
from bindery.sources.tables import TABLE_SPECS

FEED_SCHEMA = TABLE_SPECS["line_feed"].schema
LINE_KEY = ["file_id", "line_no"]
REQUIRED_COLUMNS = [*LINE_KEY, "line"]


def read_feed(reader: DataStreamReader, feed_dir: str) -> DataFrame:
    """Stream messages from the Parquet files that arrive in ``feed_dir``."""
    return reader.schema(FEED_SCHEMA).parquet(feed_dir)


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by ``delivery_id``.

    Messages and duplicates can arrive arbitrarily late, so there is no watermark: the state holds one
    id per message, distributed evenly across executors. Use the RocksDB state store for a large feed.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["delivery_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    # Streaming has no built-in map-side deduplication. Without this step, a stuck producer that keeps
    # resending one message would skew the shuffle by sending every copy to the same task.
    return messages_df.mapInArrow(
        deduplicate_within_batches, messages_df.schema
    ).dropDuplicates(["delivery_id"])


def validation_error() -> Column:
    """The first thing that a message lacks, such as ``missing file_id``, or null if it is valid."""
    return coalesce(
        *(when(col(name).isNull(), f"missing {name}") for name in REQUIRED_COLUMNS)
    )


def message_version() -> Column:
    """Return the sort key for versions of a line: ``sent_at`` (nulls first), then ``delivery_id``."""
    return struct("sent_at", "delivery_id")


def current_lines(messages_df: DataFrame) -> DataFrame:
    """Return the latest valid message for each ``(file_id, line_no)``."""
    valid_df = messages_df.dropna(subset=REQUIRED_COLUMNS)
    return top_per_group(valid_df, LINE_KEY, [message_version().desc()], 1).drop("rank")
