"""Predefined analyses. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Plans read the raw tables, and any data that their jobs persist is written to a temporary warehouse.
Each module has a matching ``_sql`` module with DuckDB reference queries that independently verify its results.
"""
