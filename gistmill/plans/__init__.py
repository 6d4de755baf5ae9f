"""Predefined queries. Each takes a SparkSession and a ``sources.corpus.Corpus`` directory, and returns a DataFrame.

Queries that write data take an optional ``output`` directory, which defaults to a new directory in shared storage.
Each ``<name>_sql`` module holds the DuckDB reference SQL for the ``<name>`` module; the tests compare their results.
"""
