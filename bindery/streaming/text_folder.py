"""Streaming ingestion of books from text files in a watched directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from bindery.operators.books import group_lines_to_books
from bindery.operators.cleaning import clean_books
from bindery.operators.lengths import with_word_count
from bindery.sources.batch_table import BatchTable
from bindery.sources.text_files import number_file_lines, with_origin
from bindery.sources.workspace import checkpoint
from bindery.streaming.job import StreamingJob


class FilesToBooks(StreamingJob):
    """Appends each new file's cleaned books and their word counts exactly once. Books never span files.

    Files must appear atomically, for example by being moved into the source directory or a subdirectory.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "path string, book_idx int, text string, num_words int"
        self.table = BatchTable(spark, f"{output_dir}/books", schema)

    def stream(self, reader: DataStreamReader, source_dir: str) -> DataFrame:
        return with_origin(reader.text(source_dir, recursiveFileLookup=True))

    def write_batch(self, batch_name: str, batch_df: DataFrame) -> None:
        lines_df = number_file_lines([batch_df], checkpoint).selectExpr(
            "path AS file_id", "line_no", "line"
        )
        books_df = group_lines_to_books(lines_df, break_on_file=True)
        books_df = books_df.selectExpr(
            "file_id AS path", "int(book_id) AS book_idx", "text"
        )
        self.table.write(batch_name, with_word_count(clean_books(books_df)))
