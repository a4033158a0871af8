"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns its result as a DataFrame.

A job with an ``output`` parameter also publishes its tables to a ``Store`` at that location, which defaults to a new
directory under ``spark.checkpoint.dir``. The ``.sql`` file next to each job is a reference query for DuckDB that
produces the same result.
"""
