"""Helpers for creating test inputs and comparing results."""

import io
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from bindery import settings
from bindery.sources.tables import TABLE_SPECS, table_path

# Force small inputs through the large-input code paths, in a time zone with an unusual UTC offset.
STRESS_SETTINGS = {
    settings.LINES_PER_BLOCK: 3,
    settings.BROADCAST_BYTES: 600,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@contextmanager
def configured(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(arrow_table(schema, rows))


def arrow_table(schema, rows):
    """Create an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, name, rows):
    """Create a DataFrame from tuples using the named table's schema."""
    return create_df(spark, TABLE_SPECS[name].schema, rows)


def create_lines_df(spark, texts):
    """Create a ``corpus_lines`` DataFrame with the strings as the lines of a single file."""
    return table(
        spark,
        "corpus_lines",
        [(1, line_number, text) for line_number, text in enumerate(texts, 1)],
    )


def read_stored_rows(data_dir, name):
    """Read a table from the corpus directory as tuples, without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    return value.timestamp() if isinstance(value, datetime) else value


def normalize_rows(rows):
    """Normalize rows so that comparisons ignore row order and floating-point noise."""
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=repr)


def _arrow_rows(result):
    return normalize_rows(zip(*(column.to_pylist() for column in result.columns)))


def collect_rows(df):
    """Collect the DataFrame's rows and apply ``normalize_rows``."""
    return _arrow_rows(df.toArrow())


def plan_of(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(sql, data_dir):
    """Run the query in DuckDB against the corpus directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SPECS:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert _columns(actual) == _columns(expected)
    assert _arrow_rows(actual) == _arrow_rows(expected)


def _columns(result):
    return [(field.name, from_arrow_type(field.type)) for field in result.schema]


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's schema and rows match the DuckDB query result."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def write_files(directory, contents):
    """Write ``{filename: text}`` as UTF-8 without newline translation and return the directory path."""
    Path(directory).mkdir(exist_ok=True)
    for name, content in contents.items():
        Path(directory, name).write_bytes(content.encode())
    return str(directory)
