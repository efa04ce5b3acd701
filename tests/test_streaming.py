"""Tests for how streaming jobs handle duplicates, corrections, late data, restarts and crashes."""

import os
import time
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from bindery.nlp.sentiment import SentimentScorer
from bindery.sources import batch_table
from bindery.streaming.line_tables import BookLengths, LineUpsert
from bindery.streaming.monitors import FragmentSentiment, HourlyVolume, WordFrequencies
from bindery.streaming.text_folder import FilesToBooks
from tests.helpers import configured, collect_rows, table, normalize_rows, write_files


def timestamp_at(hours):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def backdate(files):
    """Set the files' timestamps to 30 days ago, as if they had been moved in from an archive."""
    for file in files:
        os.utime(file, (time.time() - 30 * 86_400,) * 2)


def write_feed_file(spark, feed_dir, messages):
    """Append a file of messages to the feed. Every file after the first is backdated by 30 days."""
    existing_files = set(Path(feed_dir).glob("*.parquet"))
    table(spark, "line_feed", messages).coalesce(1).write.mode("append").parquet(
        feed_dir
    )
    if existing_files:
        backdate(set(Path(feed_dir).glob("*.parquet")) - existing_files)


EARLY_MESSAGES = [
    (1, 1, 1, "isbn good", timestamp_at(0), timestamp_at(0)),
    (2, 1, 3, "bad. bad", timestamp_at(1.5), timestamp_at(2.5)),
    (3, 1, 4, "isbn", timestamp_at(1), timestamp_at(1)),
    (4, 2, 1, "", None, timestamp_at(1)),
    (5, None, 1, None, timestamp_at(1), timestamp_at(1)),
]
LATE_MESSAGES = [
    EARLY_MESSAGES[1],
    EARLY_MESSAGES[4],
    (6, 1, 3, "bad old", timestamp_at(0.5), timestamp_at(70)),
    (7, 1, 4, "good", timestamp_at(1), timestamp_at(2)),
    (7, 1, 4, "good", timestamp_at(1), timestamp_at(2)),
]


@pytest.fixture(params=["restart", "crash after the write"])
def replay(request, spark, tmp_path, monkeypatch):
    """Return a function that runs a job on the early messages, then a new instance on the late messages."""

    def run_job(job_class, *models):
        feed_dir = str(tmp_path / "feed")

        def create_job():
            return job_class(spark, str(tmp_path / "output"), *models)

        for messages in (EARLY_MESSAGES, LATE_MESSAGES):
            write_feed_file(spark, feed_dir, messages)
            if request.param != "restart":
                crash_after_writing(create_job(), feed_dir, monkeypatch)
            create_job().catch_up(feed_dir)
        create_job().catch_up(feed_dir)
        return create_job()

    return run_job


def crash_after_writing(job, source_dir, monkeypatch):
    """Run the job and make it fail after writing a micro-batch, before Spark commits it to the checkpoint."""
    write_batch = job.write_batch

    def write_and_crash(name, batch):
        write_batch(name, batch)
        raise OSError("power cut")

    monkeypatch.setattr(job, "write_batch", write_and_crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(source_dir)


def test_line_upsert_keeps_latest_version_and_quarantines_invalid_messages(replay):
    job = replay(LineUpsert)
    expected = [
        (1, 1, 1, "isbn good"),
        (1, 3, 2, "bad. bad"),
        (1, 4, 7, "good"),
        (2, 1, 4, ""),
    ]
    assert collect_rows(job.read().drop("sent_at")) == expected
    assert collect_rows(job.quarantine.read().select("delivery_id", "reason")) == [
        (5, "missing file_id")
    ]


def test_correction_that_removes_marker_merges_two_books(replay):
    assert collect_rows(replay(BookLengths).read()) == [
        (1, 1, 1, 3, 5),
        (2, 0, 1, 1, 1),
    ]


@pytest.mark.parametrize("job_class", [LineUpsert, BookLengths])
def test_single_line_correction_accesses_one_bucket_per_table(
    spark, tmp_path, monkeypatch, job_class
):
    job = job_class(spark, str(tmp_path / "output"))
    feed_dir = str(tmp_path / "feed")
    write_feed_file(
        spark,
        feed_dir,
        [(n, n % 20, n * 700, "isbn a", None, timestamp_at(0)) for n in range(200)],
    )
    job.catch_up(feed_dir)

    scanned_paths, listing_counts = set(), Counter()
    find_paths = batch_table.find_paths
    literal_path = batch_table.literal_path

    def find_paths_spy(session, folder, pattern):
        listing_counts[folder] += pattern.startswith("*/")
        return find_paths(session, folder, pattern)

    monkeypatch.setattr(batch_table, "find_paths", find_paths_spy)
    monkeypatch.setattr(
        batch_table,
        "literal_path",
        lambda path: scanned_paths.add(Path(path)) or literal_path(path),
    )
    write_feed_file(
        spark, feed_dir, [(999, 1, 21 * 700, "b c d", None, timestamp_at(1))]
    )
    job.catch_up(feed_dir)

    accessed_paths = scanned_paths | set(
        tmp_path.glob("output/*/*-micro-batch-1/bucket=*")
    )
    buckets = {(folder.parents[1].name, folder.name) for folder in accessed_paths}
    assert (
        set(Counter(table_name for table_name, _ in buckets).values())
        == set(listing_counts.values())
        == {1}
    )
    if job_class is BookLengths:
        assert collect_rows(job.read().filter("file_id = 1 AND book_idx < 3")) == [
            (1, 1, 700, 2, 5),
            (1, 2, 28700, 1, 2),
        ]


def test_each_message_is_labelled_once(spark, replay):
    scorer = SentimentScorer(table(spark, "polarity_words", [("bad", -1)]))
    labels = collect_rows(
        replay(FragmentSentiment, scorer).read().select("delivery_id", "sentiment")
    )
    expected = {
        1: "positive",
        2: "negative",
        3: "positive",
        4: "neutral",
        6: "negative",
        7: "positive",
    }
    assert labels == list(expected.items())


def test_late_message_can_set_earlier_first_seen_time_for_word(replay):
    expected = [
        ("isbn", 2, timestamp_at(0)),
        ("good", 2, timestamp_at(0)),
        ("bad", 3, timestamp_at(0.5)),
        ("old", 1, timestamp_at(0.5)),
    ]
    assert collect_rows(replay(WordFrequencies).read()) == normalize_rows(expected)


def test_late_messages_are_counted_by_utc_event_hour(strained, replay):
    expected = [(timestamp_at(0), 2, 0, 1, 1, 4), (timestamp_at(1), 4, 1, 1, 0, 4)]
    assert collect_rows(replay(HourlyVolume).read()) == normalize_rows(expected)


def test_each_file_is_ingested_exactly_once(spark, tmp_path, monkeypatch):
    def create_job():
        return FilesToBooks(spark, str(tmp_path / "output"))

    content = "\r\nisbn 1 all rights\r\nreserved\rb\nisbn\n"
    folder = write_files(tmp_path / "inbox", {"a.txt": content, "empty.txt": ""})
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 8}):
        crash_after_writing(create_job(), folder, monkeypatch)
    write_files(Path(folder, "archive"), {"b.txt": content, "c.txt": "goes on"})
    backdate(Path(folder, "archive").iterdir())
    for _ in range(2):
        create_job().catch_up(folder)
    books = [
        (Path(path).name, *book) for path, *book in collect_rows(create_job().read())
    ]
    expected_per_file = [(1, " 1  b", 3), (2, "", 1)]
    expected = [
        (name, *book) for name in ("a.txt", "b.txt") for book in expected_per_file
    ]
    assert books == [*expected, ("c.txt", 0, "goes on", 2)]
