"""Named queries: each takes a SparkSession and the input data directory and returns a DataFrame.

Queries that wrap a job run it in a scratch directory and return its stored output. Where a query can be
expressed in SQL, the equivalent DuckDB statement is defined next to it as ``<NAME>_SQL``.
"""
