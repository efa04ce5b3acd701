"""Fixtures for the training-data operators."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bindery.llm.queries import default_tokenizer
from bindery.sources.tables import table_path
from tests.helpers import arrow_table
from tests.llm.documents import SCHEMA, edge_case_corpus


@pytest.fixture(scope="session")
def tokenizer_path():
    return default_tokenizer().removeprefix("file://")


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def write_folder(data_dir, texts):
    rows = [(*row, ["aa", None][row[0] % 2], None, None) for row in texts.items()]
    labels = [(doc_id, 1, [0, 1, None][doc_id % 3]) for doc_id in texts]
    schema = f"{SCHEMA}, lang string, source string, n_chars long"
    pq.write_table(arrow_table(schema, rows), table_path(data_dir, "documents"))
    pq.write_table(
        arrow_table("doc_id long, quality int, toxic int", labels),
        table_path(data_dir, "labels"),
    )
    return str(data_dir)


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def documents_dir(request, tmp_path_factory):
    """Return a data directory containing the sample, edge-case or empty corpus."""
    if request.param == "sample":
        return request.getfixturevalue("small_dir")
    return write_folder(
        tmp_path_factory.mktemp("documents"),
        edge_case_corpus() if request.param == "odd" else {},
    )
