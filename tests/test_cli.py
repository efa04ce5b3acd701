"""End-to-end tests that run the jobs through the CLI."""

import pytest

from bindery.cli import main
from bindery.sources.tables import table_path
from bindery.streaming.monitors import WordFrequencies
from tests.helpers import collect_rows, table, write_files


@pytest.fixture
def inputs(tmp_path):
    """Create two input directories with one book spanning both."""
    first = write_files(
        tmp_path / "first",
        {"1.txt": "a preface .\nisbn 111\n", "2.txt": "the cat sat ."},
    )
    second = write_files(
        tmp_path / "second",
        {"1.txt": "the bad ran .\nisbn-13 222 copyright me\nthe end\n"},
    )
    return [first, second]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns a reader for its output tables."""

    def run_command(command, *args):
        main([command, *map(str, args), "--output", str(tmp_path / command)])
        return lambda name="": spark.read.parquet(str(tmp_path / command / name))

    return run_command


def test_book_report(run, inputs, capsys):
    read_output = run("book-report", *inputs)
    assert collect_rows(read_output("run-0001/statistics")) == [
        (3, 6, 21, 13, 3.5, 3.0)
    ]
    assert collect_rows(read_output("run-0001/histogram")) == [
        (0, 3, 4, 1),
        (2, 5, 6, 1),
        (7, 10, 11, 1),
    ]
    assert collect_rows(read_output("run-0001/top_books")) == [
        (0, 1, 10),
        (1, 2, 5),
        (2, 0, 3),
    ]
    assert "num_unique_words" in capsys.readouterr().out


def test_empty_sample_reports_zero_counts(run, inputs):
    read_output = run("book-report", *inputs, "--fraction", 0)
    assert collect_rows(read_output("run-0001/statistics")) == [
        (0, 0, 0, 0, None, None)
    ]
    assert (
        collect_rows(read_output("run-0001/histogram"))
        == collect_rows(read_output("run-0001/top_books"))
        == []
    )


def test_length_report_does_not_overwrite_previous_run(run, inputs):
    run("length-report", *inputs, "--min-words", 4)
    read_output = run("length-report", *inputs, "--min-words", 7)
    assert collect_rows(read_output("run-0001/length_frequency")) == [(10, 1), (6, 1)]
    assert collect_rows(read_output("run-0002/length_frequency")) == [(10, 1)]


def test_prepare_books(run, inputs):
    assert collect_rows(run("prepare-books", *inputs)("run-0001/books")) == [
        (0, "a preface .", 3),
        (1, " 111 the cat sat . the bad ran .", 10),
        (2, "-13 222  me the end", 5),
    ]


def test_annotation_with_saved_model(run, inputs, odd_dir, tmp_path):
    tables = ("spelling_words", "lemma_forms", "tagged_sentences")
    run(
        "fit-annotator",
        *(f"--{name.replace('_', '-')}={table_path(odd_dir, name)}" for name in tables),
    )
    model_args = ["--model", tmp_path / "fit-annotator"]
    fragments = run("annotate", *inputs, *model_args)("run-0001/annotations")
    assert fragments.count() == 7
    assert fragments.filter("file_id = 2").first().finished_lemmas == [
        "the",
        "feline",
        "feline",
        ".",
    ]

    run("ingest", *inputs)
    read_output = run(
        "annotate-tokens",
        "--lines",
        tmp_path / "ingest",
        *model_args,
        "--instalments",
        1,
    )
    assert read_output("tokens/*").count() == 18


def test_sentiment_with_lexicon_and_trained_weights(run, inputs, odd_dir, tmp_path):
    run("train-sentiment", "--rated-passages", table_path(odd_dir, "rated_passages"))
    run("sentiment", inputs[1], "--weights", tmp_path / "train-sentiment")
    read_output = run(
        "sentiment", inputs[1], "--weights", table_path(odd_dir, "polarity_words")
    )
    assert read_output("run-0001/sentiment").count() == 4
    assert collect_rows(
        read_output("run-0002/sentiment").select(
            "line_no", "text", "num_words", "sentiment"
        )
    ) == [
        (1, "the bad ran .", 4, "negative"),
        (2, "", 1, "neutral"),
        (2, "222 copyright me", 3, "positive"),
        (3, "the end", 2, "positive"),
    ]


def test_annotation_and_sentiment_require_only_text_input(run, tmp_path):
    # The misspelling is intentional test data.
    text = "good happy zim\nbad sad zog\n" * 9 + "Hapy zogs\nzog\nnever zog"
    input_dir = write_files(tmp_path / "text", {"1.txt": text})
    annotated = (
        run("annotate", input_dir)("run-0001/annotations")
        .filter("line_no = 19")
        .first()
    )
    assert annotated.finished_spell == annotated.finished_lemmas == ["happy", "zog"]
    assert (annotated.finished_stems, annotated.finished_pos) == (
        ["happi", "zog"],
        ["NN", "NN"],
    )
    labelled = run("sentiment", input_dir)("run-0001/sentiment").filter("line_no > 19")
    assert collect_rows(labelled.select("text", "sentiment")) == [
        ("never zog", "positive"),
        ("zog", "negative"),
    ]


def test_concordance_context_spans_inputs_but_not_books(run, inputs):
    occurrences = run(
        "concordance", *inputs, "--words", "Ran", "preface", "--width", 4
    )()
    expected = [("a", "preface", "."), ("sat . the bad", "ran", ".")]
    assert (
        collect_rows(occurrences.select("left_context", "token", "right_context"))
        == expected
    )


def test_query_saves_model_to_given_path(spark, run, odd_dir, tmp_path):
    read_output = run(
        "query",
        "train_sentiment_model",
        "--data",
        odd_dir,
        "--keep-in",
        tmp_path / "model",
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "model"))) == collect_rows(
        read_output()
    )
    with pytest.raises(SystemExit, match="stores nothing"):
        run("query", "count_books", "--data", odd_dir, "--keep-in", tmp_path / "other")


def test_merge_is_idempotent(run, inputs):
    run("merge", inputs[0], "--name", "monday")
    assert run("merge", inputs[0], "--name", "monday")("books/*").count() == 2


def test_stream_processes_available_data_and_terminates(spark, run, tmp_path):
    table(spark, "line_feed", [(1, 1, 1, "a a", None, None)]).write.parquet(
        str(tmp_path / "feed")
    )
    run("stream", "words", "--source", tmp_path / "feed")
    assert collect_rows(WordFrequencies(spark, str(tmp_path / "stream")).read()) == [
        ("a", 2, None)
    ]
    with pytest.raises(SystemExit, match="--weights"):
        run("stream", "sentiment", "--source", tmp_path / "feed")


def test_queries_are_listed_and_can_be_run_by_name(run, empty_dir, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "The ten terms that best set each book apart." in capsys.readouterr().out
    assert collect_rows(run("query", "count_books", "--data", empty_dir)()) == [(0,)]


@pytest.mark.parametrize(
    ("command", "name"),
    [("evaluate-sentiment", "rated_passages"), ("evaluate-tagger", "tagged_sentences")],
)
def test_evaluation_commands_report_accuracy(run, odd_dir, capsys, command, name):
    read_output = run(command, f"--{name.replace('_', '-')}", table_path(odd_dir, name))
    num_tested = sum(
        row.num_tested for row in read_output("run-0001/accuracy").collect()
    )
    assert num_tested == read_output("run-0001/predictions").count() > 0
    assert "accuracy" in capsys.readouterr().out
