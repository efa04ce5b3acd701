"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last
return the columns of ``docs``. Nulls, duplicate rows and extra columns are handled as documented by the
stage's operator in ``bindery.llm``. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from bindery.llm.exact_dedup import drop_exact_duplicates
from bindery.llm.jaccard_join import drop_near_duplicates
from bindery.llm.language_id import fit_language_model, filter_by_language_score
from bindery.llm.packing import pack_documents
from bindery.llm.queries import default_tokenizer
from bindery.llm.substring_dedup import remove_repeated_passages
from bindery.llm.tables import columns_except, pack_other_columns
from bindery.session import session_builder
from bindery.sources.tables import table_path
from bindery.sources.workspace import store, working_copy


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not primarily in one of the languages labeled in ``lang``.

    If no labeled document contains a letter, there is no training data and all documents are kept.
    """
    model = fit_language_model(docs)
    return filter_by_language_score(docs, model) if model.languages else docs


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the smallest id."""
    return drop_exact_duplicates(docs, keep="smallest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 20+ words, drop documents that become empty, and update ``n_chars``."""
    deduped_df = remove_repeated_passages(
        pack_other_columns(docs, "doc_id", "text"), window=20
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        "doc_id", "text", "others.*"
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        *columns_except(docs)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 2,048 tokens."""
    return pack_documents(docs, default_tokenizer(), capacity=2048)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    Results are saved in ``output_dir`` under each stage's name. If it is not set, they are written to the
    checkpoint directory and deleted on application exit.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        docs = (
            store(result_df, f"{output_dir}/{name}")
            if output_dir
            else working_copy(result_df, name)
        )
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="a folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="a new folder for the stages' results"
    )
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.data, args.output)
