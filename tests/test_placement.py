"""Jobs that sort or group tokens bound the size of each text partition and do not reshuffle the tokens."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from bindery import settings
from bindery.nlp import phrases, sentiment_seeds, tokenization
from bindery.queries import language
from bindery.sources.tables import empty_table, table_path
from tests.helpers import configured, plan_of, collect_rows

SMALL_TASK_SETTINGS = {
    settings.TEXT_BYTES_PER_TASK: 1000,
    settings.LINES_PER_BLOCK: 2,
    settings.BROADCAST_BYTES: 8000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
NUM_TEXTS = 400


@pytest.fixture
def texts(spark):
    """Yield enough text for about a dozen tasks, with a vocabulary too large to broadcast."""
    with configured(spark, SMALL_TASK_SETTINGS):
        yield spark.range(NUM_TEXTS).selectExpr("id", "'a good word' || id AS text")


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    counts = [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


def record_partition_shares(monkeypatch, module):
    """Patch ``module.detect_sentences`` to append each input's ``max_partition_share`` to the returned list."""
    shares = []
    detect_sentences = module.detect_sentences

    def detect_sentences_spy(df, *args):
        shares.append(max_partition_share(df))
        return detect_sentences(df, *args)

    monkeypatch.setattr(module, "detect_sentences", detect_sentences_spy)
    return shares


def test_seed_polarity_learning_uses_small_partitions(texts, monkeypatch):
    shares = record_partition_shares(monkeypatch, sentiment_seeds)
    assert collect_rows(sentiment_seeds.learn_polarity_from_seeds(texts, ["id"])) == [
        ("good", 1000)
    ]
    assert max(shares) < 0.2


def as_lines(texts):
    return texts.selectExpr("id div 300 AS file_id", "id AS line_no", "text AS line")


def test_concordance_uses_small_partitions(spark, texts, monkeypatch):
    shares = record_partition_shares(monkeypatch, phrases)
    matches = phrases.concordance(
        as_lines(texts), empty_table(spark, "lemma_forms"), ["word7"], 2
    )
    assert collect_rows(matches.select("left_context", "token", "right_context")) == [
        ("a good", "word7", "a good")
    ]
    assert max(shares) < 0.2


def test_find_collocations_uses_small_partitions(spark, texts, monkeypatch):
    shares = record_partition_shares(monkeypatch, phrases)
    pairs = phrases.find_collocations(as_lines(texts), empty_table(spark, "stop_words"))
    assert collect_rows(pairs) == [("a", "good", NUM_TEXTS, 1, 2.0)]
    assert max(shares) < 0.2


def test_book_pos_profile_uses_small_partitions_after_one_shuffle(
    spark, texts, monkeypatch, tmp_path
):
    data_dir = str(tmp_path)
    as_lines(texts).write.parquet(table_path(data_dir, "corpus_lines"))
    empty_table(spark, "tagged_sentences").write.parquet(
        table_path(data_dir, "tagged_sentences")
    )
    shares = record_partition_shares(monkeypatch, tokenization)
    profile = language.book_pos_profile(spark, data_dir)
    assert max(shares) < 0.2
    assert (
        len(
            re.findall(
                r"hashpartitioning\(file_id.*REPARTITION_BY_NUM", plan_of(profile)
            )
        )
        == 1
    )
    assert collect_rows(profile) == [(0, "NN", 3 * NUM_TEXTS, 3 * NUM_TEXTS, 1.0)]
