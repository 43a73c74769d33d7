"""Predefined jobs over a directory of Parquet tables.

Each job takes a SparkSession and the data directory, and returns a DataFrame. Jobs that write also
take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. Each
``*_sql`` module holds equivalent DuckDB queries for its sibling module; the tests compare the two.
"""
