"""Predefined queries over a directory of monitoring tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output use a new directory under ``spark.checkpoint.dir``. If a query can be expressed in plain SQL,
the sibling ``*_sql`` module defines a DuckDB reference statement under the query's name in
uppercase, and the tests compare the two results.
"""
