"""Queries that build a stored table incrementally over several runs."""

from pyspark.sql import DataFrame, SparkSession

from bindery.plans.deliveries import BookStore, VocabularyStore
from bindery.plans.resumable_annotation import ResumableAnnotation
from bindery.queries.inputs import LINE_TABLES, read_lexicon
from bindery.sources.tables import read_table
from bindery.sources.workspace import scratch_folder


def append_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corpus and then the added lines into a book store, and return its books."""
    book_store = BookStore(spark, output_dir or scratch_folder(spark, "books"))
    for name in LINE_TABLES:
        book_store.merge(name, read_table(spark, data_dir, name))
    return book_store.read()


def merge_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corpus and then the added lines into a vocabulary store, and return its word counts."""
    vocabulary_store = VocabularyStore(
        spark, output_dir or scratch_folder(spark, "vocabulary")
    )
    for name in LINE_TABLES:
        vocabulary_store.merge(name, read_table(spark, data_dir, name, spread=True))
    return vocabulary_store.read()


def resume_annotation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop an annotation job halfway, resume it, and return per-file counts of the stored annotations."""
    corpus = read_table(spark, data_dir, "corpus_lines", spread=True)
    lexicon = read_lexicon(spark, data_dir)
    output_dir = output_dir or scratch_folder(spark, "annotation")
    ResumableAnnotation(spark, output_dir).run(
        corpus, lexicon, instalments=2, stop_after=1
    )
    resumed_job = ResumableAnnotation(spark, output_dir)
    resumed_job.run(corpus, lexicon, instalments=1)
    return resumed_job.file_summary().drop("path")
