"""Predefined queries over a directory of Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a
new directory under ``spark.checkpoint.dir`` and return the job's output. Where a query can be expressed in SQL, an
adjacent constant holds the equivalent DuckDB SQL, which the tests use to verify the result.
"""
