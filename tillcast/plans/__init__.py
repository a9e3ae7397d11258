"""Predefined queries over a directory containing the six retail tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that can be expressed in SQL have
an equivalent DuckDB statement, which the tests use as an independent reference implementation.
"""
