"""Shared fixtures for the Spark session, configuration and corpus directories."""

import os
from pathlib import Path

import pytest

from bindery.session import session_builder
from tests import odd_corpus
from tests.helpers import STRESS_SETTINGS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("bindery-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def strained(spark):
    with configured(spark, STRESS_SETTINGS):
        yield


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample corpus {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_corpus.write_folder(
        tmp_path_factory.mktemp("odd"), odd_corpus.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_corpus.write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request):
    """Provide the sample corpus with default settings, or the edge-case corpus with stress settings."""
    if request.param == "sample":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("strained")
    return request.getfixturevalue("odd_dir")
