"""Tables that ingest a corpus incrementally, one batch (delivery) of lines at a time.

A merge reads only the new batch and the stored table, never earlier input, and upserts only the
changed rows. Merges are idempotent: each is recorded under its batch name, so repeating one or
retrying it after a crash produces the same table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from bindery.operators.books import group_lines_to_books
from bindery.operators.vocabulary import word_counts
from bindery.sources.batch_table import UpsertTable

_DELIVERY_RANGE_SCHEMA = "first_delivery int, last_delivery int"


class BookStore:
    """Raw books built from all batches, treating their lines as one continuous sequence."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"book_id bigint, text string, num_lines bigint, {_DELIVERY_RANGE_SCHEMA}"
        )
        self.table = UpsertTable(spark, path, schema, ["book_id"])

    def merge(self, batch_name: str, lines: DataFrame) -> bool:
        """Append a batch unless it is already merged. Lines before its first marker extend the last book."""
        if self.table.has_batch(batch_name):
            return False
        batch_id = len(self.table.batches())
        existing = self.table.read()
        last_id = existing.agg(F.max("book_id")).first()[0] or 0
        # Re-key the last stored book to match the batch's book 0, so the new books need no extra shuffle.
        last_book = existing.filter(col("book_id") == last_id).selectExpr(
            f"book_id - {last_id} AS book_id",
            "text AS earlier_text",
            "num_lines AS earlier_lines",
            "first_delivery",
        )
        books = group_lines_to_books(lines, keep_empty=True)
        merged = books.join(last_book, "book_id", "left").selectExpr(
            f"book_id + {last_id} AS book_id",
            r"concat_ws('\n', earlier_text, text) AS text",
            "zeroifnull(earlier_lines) + num_lines AS num_lines",
            f"coalesce(first_delivery, {batch_id}) AS first_delivery",
            f"{batch_id} AS last_delivery",
        )
        return self.table.write(batch_name, merged)

    def read(self) -> DataFrame:
        """Return the books with their ``status`` after the latest batch: kept, extended or added."""
        latest_batch_id = len(self.table.batches()) - 1
        status = (
            when(col("last_delivery") < latest_batch_id, "kept")
            .when(col("first_delivery") < latest_batch_id, "extended")
            .otherwise("added")
        )
        # A single leading empty line is not a book, but is stored because a later batch may extend it.
        books = self.table.read().filter(col("text") != "")
        return books.select("book_id", "text", "num_lines", status.alias("status"))


class VocabularyStore:
    """Cumulative word counts across all batches."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"word string, occurrences bigint, last_added bigint, {_DELIVERY_RANGE_SCHEMA}"
        self.table = UpsertTable(spark, path, schema, ["word"])

    def merge(self, batch_name: str, lines: DataFrame) -> bool:
        """Add a batch's word counts unless it is already merged."""
        if self.table.has_batch(batch_name):
            return False
        batch_id = len(self.table.batches())
        existing = self.table.read().selectExpr(
            "word", "occurrences AS earlier", "first_delivery"
        )
        merged = word_counts(lines).join(existing, "word", "left")
        merged = merged.selectExpr(
            "word",
            "zeroifnull(earlier) + occurrences AS occurrences",
            "occurrences AS last_added",
            f"coalesce(first_delivery, {batch_id}) AS first_delivery",
            f"{batch_id} AS last_delivery",
        )
        return self.table.write(batch_name, merged)

    def read(self) -> DataFrame:
        """Return each word's ``occurrences``, plus ``added_occurrences`` and ``is_new`` for the latest batch."""
        latest_batch_id = len(self.table.batches()) - 1
        return self.table.read().selectExpr(
            "word",
            "occurrences",
            f"if(last_delivery = {latest_batch_id}, last_added, 0) AS added_occurrences",
            f"first_delivery = {latest_batch_id} AS is_new",
        )
