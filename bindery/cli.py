"""The command line: one subcommand for each job."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from bindery.nlp import phrases
from bindery.nlp.annotation import Annotator
from bindery.nlp.sentiment import SentimentScorer
from bindery.nlp.sentiment_training import labelled_passages, learn_polarity_words
from bindery.operators.lengths import MIN_BOOK_WORDS
from bindery.plans import book_reports, evaluation, fragment_reports
from bindery.plans.deliveries import BookStore, VocabularyStore
from bindery.plans.resumable_annotation import ResumableAnnotation
from bindery.queries.catalog import QUERIES
from bindery.session import session_builder
from bindery.sources.tables import empty_table
from bindery.sources.text_files import read_corpus
from bindery.streaming.line_tables import BookLengths, LineUpsert
from bindery.streaming.monitors import FragmentSentiment, HourlyVolume, WordFrequencies
from bindery.streaming.text_folder import FilesToBooks

STREAMING_JOBS = {
    "books": FilesToBooks,
    "lines": LineUpsert,
    "book-lengths": BookLengths,
    "sentiment": FragmentSentiment,
    "words": WordFrequencies,
    "hours": HourlyVolume,
}

OPTION_HELP = {
    "--output": "where the results go",
    "--spelling-words": "Parquet table of word, freq",
    "--lemma-forms": "Parquet table of form, lemma",
    "--tagged-sentences": "Parquet table of sentence_id, tokens (each a word and a tag), held_out",
    "--rated-passages": "Parquet table of passage_id, text, label, held_out",
    "--weights": "Parquet table of word, weight: a word list, or the output of train-sentiment",
    "--model": "the output of fit-annotator",
    "--lines": "the output of ingest",
    "--name": "the delivery's name; one that has been merged before is skipped",
    "--source": "the folder to watch",
    "--data": "a folder of corpus tables",
    "--keep-in": "a new folder for the model or tables that the query stores on its way",
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Store text inputs as a Parquet table of numbered lines."""
    read_corpus(spark, args.inputs).write.parquet(args.output)


def book_report(spark: SparkSession, args: Namespace) -> None:
    """Write corpus statistics, a histogram of book lengths and the ten longest books."""
    report = book_reports.run_book_report(
        spark, args.inputs, args.output, args.fraction, args.seed
    )
    report.statistics.show(vertical=True)
    report.top_books.orderBy("rank").show()


def length_report(spark: SparkSession, args: Namespace) -> None:
    """Write how many long books have each length."""
    book_reports.run_length_report(spark, args.inputs, args.output, args.min_words)


def prepare_books(spark: SparkSession, args: Namespace) -> None:
    """Write the cleaned books with their word counts."""
    book_reports.run_prepare_books(spark, args.inputs, args.output)


def fit_annotator(spark: SparkSession, args: Namespace) -> None:
    """Build and save the annotation models from Parquet tables. A layer without its table changes nothing."""
    paths = {
        name: getattr(args, name)
        for name in ("spelling_words", "lemma_forms", "tagged_sentences")
    }
    tables = (
        spark.read.parquet(path) if path else empty_table(spark, name)
        for name, path in paths.items()
    )
    Annotator.fit(*tables).save(args.output)


def annotate(spark: SparkSession, args: Namespace) -> None:
    """Write every line fragment with its seven layers. Without a model, spelling is learned from the text."""
    annotator = args.model and Annotator.load(spark, args.model)
    fragment_reports.run_annotation_report(spark, args.inputs, args.output, annotator)


def annotate_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write one annotated row per token of an ingested table, going on from any earlier run."""
    lexicon = Annotator.load(spark, args.model).lexicon
    job = ResumableAnnotation(spark, args.output)
    job.run(spark.read.parquet(args.lines), lexicon, args.instalments, args.stop_after)


def train_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Learn a table of word weights from rated passages."""
    passages = labelled_passages(
        spark.read.parquet(args.rated_passages), held_out=False
    )
    learn_polarity_words(passages).write.parquet(args.output)


def sentiment(spark: SparkSession, args: Namespace) -> None:
    """Write every line fragment with its sentiment. Without weights, they are learned from the text."""
    fragment_reports.run_sentiment_report(spark, args.inputs, args.output, args.weights)


def evaluate_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Test learned sentiment weights on held-out passages."""
    rated = spark.read.parquet(args.rated_passages)
    result = evaluation.evaluate_sentiment_model(rated, args.output)
    result.accuracy.show()
    result.confusion.show()


def evaluate_tagger(spark: SparkSession, args: Namespace) -> None:
    """Test the part-of-speech tagger on held-out sentences."""
    sentences = spark.read.parquet(args.tagged_sentences)
    evaluation.evaluate_pos_tagger(sentences, args.output).accuracy.show()


def concordance(spark: SparkSession, args: Namespace) -> None:
    """Write every use of some words, in any listed inflection, with the tokens around it."""
    forms = (
        spark.read.parquet(args.lemma_forms)
        if args.lemma_forms
        else empty_table(spark, "lemma_forms")
    )
    uses = phrases.concordance(
        read_corpus(spark, args.inputs), forms, args.words, args.width
    )
    uses.write.parquet(args.output)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a named delivery of text into the stored books and vocabulary, once."""
    lines = read_corpus(spark, args.inputs)
    BookStore(spark, f"{args.output}/books").merge(args.name, lines)
    VocabularyStore(spark, f"{args.output}/vocabulary").merge(args.name, lines)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from a folder of text files (books) or of feed messages (all others)."""
    if (args.job == "sentiment") != bool(args.weights):
        raise SystemExit("--weights goes with the sentiment job, which needs it")
    models = [SentimentScorer(spark.read.parquet(args.weights))] if args.weights else []
    job = STREAMING_JOBS[args.job](spark, args.output, *models)
    job.start(args.source, args.interval, args.max_files_per_batch).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Write the answer to a ready-made question about a folder of corpus tables."""
    answer = QUERIES[args.name]
    options = {"output_dir": args.keep_in} if args.keep_in else {}
    if not options.keys() <= inspect.signature(answer).parameters.keys():
        raise SystemExit(f"{args.name} stores nothing, so --keep-in does not apply")
    answer(spark, args.data, **options).write.parquet(args.output)


def build_parser() -> ArgumentParser:
    """The parser, whose result has the chosen job in ``run``."""
    parser = ArgumentParser(
        prog="bindery", description="Book-corpus analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable,
        *required: str,
        optional: Sequence[str] = (),
        reads_text: bool = False,
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        if reads_text:
            added.add_argument(
                "inputs", nargs="+", help="text files, folders or globs, in order"
            )
        for option in (*required, "--output", *optional):
            added.add_argument(
                option, required=option not in optional, help=OPTION_HELP[option]
            )
        return added

    command(ingest, reads_text=True)
    options = command(book_report, reads_text=True)
    options.add_argument(
        "--fraction", type=float, default=1.0, help="share of books to sample"
    )
    options.add_argument("--seed", type=int, default=42, help="chooses the sample")
    options = command(length_report, reads_text=True)
    options.add_argument(
        "--min-words", type=int, default=MIN_BOOK_WORDS, help="shortest book counted"
    )
    command(prepare_books, reads_text=True)
    command(
        fit_annotator,
        optional=["--spelling-words", "--lemma-forms", "--tagged-sentences"],
    )
    command(annotate, optional=["--model"], reads_text=True)
    options = command(annotate_tokens, "--lines", "--model")
    options.add_argument(
        "--instalments", type=int, default=16, help="parts to cut the work left into"
    )
    options.add_argument("--stop-after", type=int, help="do only this many instalments")
    command(train_sentiment, "--rated-passages")
    command(sentiment, optional=["--weights"], reads_text=True)
    command(evaluate_sentiment, "--rated-passages")
    command(evaluate_tagger, "--tagged-sentences")
    options = command(concordance, optional=["--lemma-forms"], reads_text=True)
    options.add_argument(
        "--words", nargs="+", required=True, help="the dictionary forms to look for"
    )
    options.add_argument(
        "--width", type=int, default=5, help="tokens of context on either side"
    )
    command(merge, "--name", reads_text=True)
    options = command(stream, "--source", optional=["--weights"])
    options.add_argument("job", choices=STREAMING_JOBS)
    options.add_argument(
        "--interval", help="keep polling this often, such as '5 minutes'"
    )
    options.add_argument(
        "--max-files-per-batch", type=int, help="cuts a backlog into smaller batches"
    )
    options = command(query, "--data", optional=["--keep-in"])
    options.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    options.formatter_class = RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name:30}{run.__doc__.splitlines()[0]}" for name, run in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = build_parser().parse_args(argv)
    args.run(session_builder().getOrCreate(), args)
