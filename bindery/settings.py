"""Tuning settings read from the Spark session config. They affect performance, never results."""

from pyspark.sql import SparkSession

LINES_PER_BLOCK = "spark.bindery.linesPerBlock"
BROADCAST_BYTES = "spark.bindery.broadcastBytes"
TEXT_BYTES_PER_TASK = "spark.bindery.textBytesPerTask"


def lines_per_block(spark: SparkSession) -> int:
    """Return the block size for order-aware operators, in consecutive line numbers of a file."""
    return int(spark.conf.get(LINES_PER_BLOCK, "1024"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size, in bytes, to broadcast instead of shuffle."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def text_bytes_per_task(spark: SparkSession) -> int:
    """Return the target text size, in bytes, for each task that sorts or groups tokens."""
    return int(spark.conf.get(TEXT_BYTES_PER_TASK, str(4 * 2**20)))
