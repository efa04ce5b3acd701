"""Queries for sentences, tokens, spellings, lemmas, stems and parts of speech."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from bindery.nlp import (
    annotation,
    boundaries,
    context_spelling,
    morphology,
    spelling,
    tagging,
    tokenization,
)
from bindery.nlp.stages import AnnotationEstimator, FlatteningStage
from bindery.operators.books import assign_book_ids
from bindery.operators.placement import estimate_num_partitions
from bindery.plans import evaluation
from bindery.queries.inputs import read_annotation_tables, fit_annotator, read_lexicon
from bindery.sources.tables import read_table
from bindery.sources.workspace import scratch_folder, store


def _read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_texts", spread=True)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines", spread=True)


def _line_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenization.detect_sentences(_read_lines(spark, data_dir), "line")


def _line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenization.tokenize(_line_sentences(spark, data_dir))


def _word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenization.lowercase_word_counts(_read_lines(spark, data_dir), "line")


def detect_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each book at detected sentence boundaries, keeping the closing punctuation."""
    return tokenization.detect_sentences(_read_books(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each book's sentences into word and punctuation tokens."""
    return tokenization.tokenize(detect_sentences(spark, data_dir))


def spell_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spell-correct every corpus token against the spelling list."""
    spelling_words = read_table(spark, data_dir, "spelling_words")
    return spelling.spell_correct(_line_tokens(spark, data_dir), spelling_words)


def context_spell_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spell-correct every corpus token using its neighbours as context, leaving names unchanged."""
    spelling_words = read_table(spark, data_dir, "spelling_words")
    return context_spelling.context_spell_correct(
        _line_sentences(spark, data_dir), spelling_words
    )


def corpus_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer likely misspellings and their corrections from the corpus's own word counts."""
    return spelling.corpus_misspellings(_word_counts(spark, data_dir))


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling in the corpus to its most likely canonical form."""
    return spelling.spelling_variant_groups(_word_counts(spark, data_dir))


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every corpus token with its lemma."""
    lemma_forms = read_table(spark, data_dir, "lemma_forms")
    return morphology.lemmatize(_line_tokens(spark, data_dir), lemma_forms)


def stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every corpus token with its stem."""
    return morphology.stem(_line_tokens(spark, data_dir))


def lemma_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books' words by lemma, including inflections and misspellings."""
    return morphology.lemma_frequencies(
        _read_books(spark, data_dir), read_lexicon(spark, data_dir)
    )


def vocabulary_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much spelling correction, lemmatization and stemming reduce the vocabulary size."""
    lexicon = read_lexicon(spark, data_dir)
    return morphology.vocabulary_by_layer(_line_tokens(spark, data_dir), lexicon)


def word_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus's words into families connected by shared stems and lemmas."""
    lemma_forms = read_table(spark, data_dir, "lemma_forms")
    return morphology.word_families(_word_counts(spark, data_dir), lemma_forms)


def _fit_tagger(spark: SparkSession, data_dir: str) -> tagging.PosTagger:
    return tagging.PosTagger.fit(
        read_table(spark, data_dir, "tagged_sentences", spread=True)
    )


def pos_tag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a part-of-speech tagger, then tag every corpus token."""
    model_dir = output_dir or scratch_folder(spark, "tagger")
    _fit_tagger(spark, data_dir).save(model_dir)
    return tagging.pos_tag(
        _line_sentences(spark, data_dir), tagging.PosTagger.load(spark, model_dir)
    )


def book_pos_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's distribution of part-of-speech tags."""
    lines = read_table(spark, data_dir, "corpus_lines")
    book_lines = assign_book_ids(lines, tasks=estimate_num_partitions(lines, "line"))
    sentences = tokenization.detect_sentences(book_lines, "line")
    return tagging.book_pos_profile(sentences, _fit_tagger(spark, data_dir))


def evaluate_pos_tagger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the predicted tag for every held-out word. Accuracy is stored alongside the predictions."""
    sentences = read_table(spark, data_dir, "tagged_sentences", spread=True)
    output_dir = output_dir or scratch_folder(spark, "tagger-test")
    return evaluation.evaluate_pos_tagger(sentences, output_dir).predictions


def assemble_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotations in each book's document layer."""
    books = annotation.assemble_document(read_table(spark, data_dir, "book_texts"))
    return books.select("book_id", inline("document"))


def annotate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every book with its seven annotation layers, and return the stored token layers as columns."""
    books = read_table(spark, data_dir, "book_texts")
    annotated = fit_annotator(spark, data_dir).annotate(books, ["book_id"])
    stored = store(
        annotated, output_dir or scratch_folder(spark, "annotated"), compression="zstd"
    )
    return annotation.token_rows(stored, ["book_id"])


def annotate_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload an annotation pipeline, then apply it to the rated passages."""
    passages = read_table(spark, data_dir, "rated_passages", spread=True)
    model_dir = output_dir or scratch_folder(spark, "annotation-pipeline")
    stages = [
        AnnotationEstimator(**read_annotation_tables(spark, data_dir)),
        FlatteningStage(),
    ]
    Pipeline(stages=stages).fit(passages).save(model_dir)
    return annotation.join_finished_layers(
        PipelineModel.load(model_dir).transform(passages)
    )


def finish_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each book's seven annotation layers to one row per layer, with newline-separated results."""
    books = read_table(spark, data_dir, "book_texts")
    flattened = annotation.finish_annotations(
        fit_annotator(spark, data_dir).annotate(books, ["book_id"])
    )
    layer_structs = (
        struct(lit(layer).alias("layer"), col(f"finished_{layer}").alias("results"))
        for layer in annotation.LAYERS
    )
    return flattened.select("book_id", inline(array(*layer_structs))).selectExpr(
        "book_id",
        "layer",
        "size(results) AS num_results",
        r"array_join(results, '\n') AS results",
    )


def detect_unmarked_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus lines where a book likely starts without a marker, with the supporting evidence."""
    return boundaries.detect_unmarked_books(read_table(spark, data_dir, "corpus_lines"))
