"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bindery.queries import (
    incremental,
    language,
    lengths,
    lines,
    sentiment,
    statistics,
    texts,
    vocabulary,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        lines,
        texts,
        statistics,
        lengths,
        vocabulary,
        language,
        sentiment,
        incremental,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
