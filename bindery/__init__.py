"""Bindery: book-corpus analytics on Spark.

Transforms raw text dumps into books, corpus statistics, length reports, linguistic annotations and
sentiment scores. The README describes the packages and their input and output tables.
"""

__version__ = "0.1.0"
