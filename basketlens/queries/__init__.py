"""Predefined queries. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Queries that publish files write them to a new scratch directory; call ``basketlens.plans`` and
``basketlens.streaming``, or use the CLI, to set the output path. The ``*_sql`` modules contain
DuckDB reference queries, which the tests compare against.
"""
