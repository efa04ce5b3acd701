"""Predefined queries over a corpus folder, each a function of ``(spark, data_dir)``.

The folder holds the Parquet tables listed in ``bindery.sources.tables``. Each module has a ``_sql``
counterpart with equivalent DuckDB SQL, which the tests use as a reference.

Queries that persist a model or an intermediate table take an ``output_dir``, which defaults to scratch
space in the shared folder.
"""
