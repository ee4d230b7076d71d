"""Predefined queries over the health survey tables.

Each query takes a SparkSession and the directory containing the tables, and returns a DataFrame. Where the result
can be expressed in plain SQL, the matching ``*_sql`` module provides a DuckDB reference query for the tests.
"""
