"""Base class for streaming jobs, providing exactly-once writes across stops and restarts."""

from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from bindery.sources.batch_table import BatchTable

# By default Spark silently skips files a week older than the newest, and moved files keep their mtime.
_MAX_FILE_AGE = "36500d"


class StreamingJob(ABC):
    """Incrementally updates ``table`` from the files that arrive in a directory.

    The streaming checkpoint is stored with the tables in ``output_dir``. On restart, Spark replays the
    unfinished micro-batch with the same batch id, and each table commits a given id only once.
    Files are processed regardless of age, so Spark tracks the name of every file it has read.
    """

    table: BatchTable
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def stream(self, reader: DataStreamReader, source_dir: str) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write_batch``."""

    def write_batch(self, batch_name: str, batch_df: DataFrame) -> None:
        """Write one micro-batch. A job with multiple tables must write ``table`` last."""
        self.table.write(batch_name, batch_df)

    def start(
        self,
        source_dir: str,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query. Trigger every ``interval`` if set; otherwise process available data and stop."""
        reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream(reader, source_dir)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source_dir: str, max_files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(
            source_dir, max_files_per_batch=max_files_per_batch
        ).awaitTermination()

    def read(self) -> DataFrame:
        """Read the current state of the output table."""
        return self.table.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"micro-batch-{batch_id}"
        with ExitStack() as stack:
            for table in vars(self).values():
                if isinstance(table, BatchTable):
                    stack.enter_context(table.listed_once())
            if self.table.has_batch(batch_name):
                # Stateful operators commit their state only when their output is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.write_batch(batch_name, batch_df)
