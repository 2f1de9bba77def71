"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` run a job on a directory containing the standard tables as
``<name>.parquet``; their output is session-scoped. For scheduled jobs, use the functions in the
same module that take table names or DataFrames. Each ``*_sql`` module provides DuckDB reference
queries that the tests compare with the results of the corresponding Spark module.
"""
