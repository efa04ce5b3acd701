"""Column expressions composed from Spark built-in functions. Null text yields null."""
