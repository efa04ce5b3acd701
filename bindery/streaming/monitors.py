"""Streaming metrics over the feed. Each message, including corrections, is counted exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from bindery.functions.text import is_book_start, extract_words, word_count
from bindery.nlp.sentiment import SentimentScorer
from bindery.operators.lines import split_on_delimiter
from bindery.sources.batch_table import BatchTable, UpsertTable
from bindery.sources.workspace import checkpoint
from bindery.streaming.feed import validation_error, deduplicate_messages, read_feed
from bindery.streaming.job import StreamingJob


class FragmentSentiment(StreamingJob):
    """Appends each message's fragments with their word counts and sentiment."""

    def __init__(self, spark: SparkSession, output_dir: str, scorer: SentimentScorer):
        super().__init__(spark, output_dir)
        self.scorer = scorer
        schema = "delivery_id bigint, frag_idx int, text string, num_words int, sentiment string"
        self.table = BatchTable(spark, f"{output_dir}/fragments", schema)

    def stream(self, reader: DataStreamReader, source_dir: str) -> DataFrame:
        messages_df = read_feed(reader, source_dir).select("delivery_id", "line")
        return deduplicate_messages(messages_df.filter("line IS NOT NULL"))

    def write_batch(self, batch_name: str, batch_df: DataFrame) -> None:
        # With a large lexicon the fragments are read twice, but the upstream stateful step must run only once.
        fragments_df = checkpoint(split_on_delimiter(batch_df))
        self.table.write(
            batch_name,
            self.scorer.first_sentiment(fragments_df, ["delivery_id", "frag_idx"]),
        )


class WordFrequencies(StreamingJob):
    """Maintains each word's count and earliest ``sent_at`` timestamp."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "word string, occurrences bigint, first_sent_at timestamp"
        self.table = UpsertTable(spark, f"{output_dir}/words", schema, ["word"])

    def stream(self, reader: DataStreamReader, source_dir: str) -> DataFrame:
        messages_df = read_feed(reader, source_dir).select(
            "delivery_id", "sent_at", "line"
        )
        messages_df = deduplicate_messages(messages_df.filter("line IS NOT NULL"))
        words_df = messages_df.select(
            "sent_at", explode(extract_words("line")).alias("word")
        )
        return words_df.groupBy("word").agg(
            count("*").alias("occurrences"), F.min("sent_at").alias("first_sent_at")
        )


class HourlyVolume(StreamingJob):
    """Maintains total, invalid, book-start and late message counts per UTC hour of ``sent_at``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = (
            "hour_start timestamp, num_deliveries bigint, num_invalid bigint, "
            "num_markers bigint, num_late bigint, num_words bigint"
        )
        self.table = UpsertTable(spark, f"{output_dir}/hours", schema, ["hour_start"])

    def stream(self, reader: DataStreamReader, source_dir: str) -> DataFrame:
        # Compute line metrics before deduplicating to avoid shuffling the text.
        metrics_df = (
            read_feed(reader, source_dir)
            .filter("sent_at IS NOT NULL")
            .select(
                "delivery_id",
                "sent_at",
                validation_error().isNotNull().alias("is_invalid"),
                is_book_start("line").alias("is_marker"),
                expr(
                    "unix_micros(received_at) - unix_micros(sent_at) > 3600000000"
                ).alias("is_late"),
                zeroifnull(word_count("line")).alias("num_words"),
            )
        )
        hourly_df = (
            deduplicate_messages(metrics_df)
            .groupBy(window("sent_at", "1 hour"))
            .agg(
                count("*").alias("num_deliveries"),
                count_if("is_invalid").alias("num_invalid"),
                count_if("is_marker").alias("num_markers"),
                count_if("is_late").alias("num_late"),
                F.sum("num_words").alias("num_words"),
            )
        )
        return hourly_df.withColumn("hour_start", col("window.start"))
