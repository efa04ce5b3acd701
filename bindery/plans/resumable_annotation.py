"""A resumable job that annotates a corpus in batches (instalments) of whole files."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from bindery.nlp.morphology import Lexicon
from bindery.nlp.tokenization import detect_sentences, tokenize
from bindery.operators.joins import broadcast_if_small
from bindery.operators.lines import split_on_delimiter
from bindery.operators.ordering import with_prefix_sums
from bindery.sources.batch_table import BatchTable
from bindery.sources.workspace import checkpoint, working_copy

_FILE_SCHEMA = "file_id bigint, path string"
_TOKENS_SCHEMA = (
    f"{_FILE_SCHEMA}, line_no bigint, frag_idx int, sent_idx int, token_idx int, "
    "token string, corrected string, lemma string, stem string"
)


class _FileBatch(NamedTuple):
    """A batch of files to annotate, with a working copy of their lines."""

    files: DataFrame
    lines: DataFrame


class ResumableAnnotation:
    """Stores each token with its correction, lemma and stem, and tracks which files are finished.

    Each batch writes its tokens, then commits its files to ``finished_files`` under the same batch name.
    Only tokens from committed batches are read, so an interrupted batch can safely be reprocessed.

    Files are keyed by ``path`` if the lines have that column, since text file IDs shift when files are
    added. Otherwise they are keyed by ``file_id``. The unused key column is stored as null.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.finished_files = BatchTable(
            spark, f"{output_dir}/finished_files", _FILE_SCHEMA
        )
        self._tokens = BatchTable(spark, f"{output_dir}/tokens", _TOKENS_SCHEMA)

    def run(
        self,
        lines: DataFrame,
        lexicon: Lexicon,
        instalments: int = 16,
        stop_after: int | None = None,
    ) -> int:
        """Annotate pending files in batches of similar size, and return the number of batches processed.

        The lines are scanned once to copy the pending ones. Using multiple batches takes one more scan,
        to compute file sizes. Lines with a null file key are skipped.
        """
        if "path" in lines.columns:
            key_col = "path"
            null_key_expr = "bigint(NULL) AS file_id"
        else:
            key_col = "file_id"
            null_key_expr = "string(NULL) AS path"
        lines = lines.select(key_col, "line_no", "line")
        finished = self.finished_files.read()
        if instalments == 1:
            batches = _plan_single_batch(lines, finished, key_col)[:stop_after]
        else:
            batches = _plan_balanced_batches(
                lines, finished, key_col, instalments, stop_after
            )
        for batch in batches:
            tokens = tokenize(detect_sentences(split_on_delimiter(batch.lines)))
            batch_name = uuid.uuid4().hex
            self._tokens.write(
                batch_name,
                lexicon.annotate_tokens(tokens).selectExpr("*", null_key_expr),
            )
            self.finished_files.write(
                batch_name, batch.files.selectExpr("*", null_key_expr)
            )
        return len(batches)

    def tokens(self) -> DataFrame:
        """Return the annotated tokens of the finished files."""
        return self._tokens.read_batches(
            {batch.name for batch in self.finished_files.batches()}
        )

    def file_summary(self) -> DataFrame:
        """Count sentences, tokens, corrections, and distinct lemmas and stems for each file with tokens."""
        # Pre-aggregate by lemma and stem so the two distinct counts do not duplicate every token row.
        form_counts = (
            self.tokens()
            .groupBy("file_id", "path", "lemma", "stem")
            .agg(
                count_if(col("token_idx") == 0).alias("num_sentences"),
                count("*").alias("num_tokens"),
                count_if(col("token") != col("corrected")).alias("num_corrected"),
            )
        )
        return form_counts.groupBy("file_id", "path").agg(
            *(
                F.sum(name).alias(name)
                for name in ("num_sentences", "num_tokens", "num_corrected")
            ),
            count_distinct("lemma").alias("num_lemmas"),
            count_distinct("stem").alias("num_stems"),
        )


def _plan_single_batch(
    lines: DataFrame, finished: DataFrame, key_col: str
) -> list[_FileBatch]:
    """Return all pending files as one batch without computing their sizes, or no batches if none remain."""
    pending = lines.join(
        broadcast_if_small(finished.select(key_col)), key_col, "left_anti"
    )
    observation = Observation()
    pending = working_copy(
        pending.observe(observation, count("*").alias("lines")), "instalments"
    )
    if not observation.get["lines"]:
        return []
    return [
        _FileBatch(
            pending.select(key_col).distinct(), pending.filter(col(key_col).isNotNull())
        )
    ]


def _plan_balanced_batches(
    lines: DataFrame,
    finished: DataFrame,
    key_col: str,
    num_batches: int,
    stop_after: int | None,
) -> list[_FileBatch]:
    """Split pending files into up to ``num_batches`` batches, then copy and return the first ``stop_after``."""
    files = lines.groupBy(key_col).agg(count("*").alias("num_lines"))
    pending = checkpoint(files.join(finished, key_col, "left_anti"))
    assignments = broadcast_if_small(_assign_batches(pending, key_col, num_batches))
    batch_ids = sorted(
        batch_id
        for (batch_id,) in assignments.select("instalment").distinct().collect()
    )[:stop_after]
    if not batch_ids:
        return []

    batch_lines = lines.join(
        assignments.filter(assignments.instalment.isin(batch_ids)), key_col
    )
    batch_lines = working_copy(batch_lines, "instalments", partition_by="instalment")
    predicates = (col("instalment") == batch_id for batch_id in batch_ids)
    return [
        _FileBatch(assignments.filter(predicate), batch_lines.filter(predicate))
        for predicate in predicates
    ]


def _assign_batches(files: DataFrame, key_col: str, num_batches: int) -> DataFrame:
    """Assign each file a batch ID (``instalment``) below ``num_batches``, balancing batches by line count."""
    if num_batches < 1:
        raise ValueError(f"There must be at least one instalment, not {num_batches}")
    total_lines = files.agg(F.sum("num_lines")).first()[0] or 0
    file_offsets = with_prefix_sums(
        files, [key_col], {"lines_before": col("num_lines")}
    )
    batch_id_expr = f"(lines_before + num_lines div 2) * {num_batches} div {total_lines + 1} AS instalment"
    return file_offsets.selectExpr(key_col, batch_id_expr)
