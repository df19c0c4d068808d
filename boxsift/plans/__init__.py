"""Predefined jobs that read a directory of input tables. Each job is a function of ``(spark, data_dir)``.

Each ``<topic>_sql`` module holds DuckDB reference queries for the jobs in ``<topic>``; the tests compare their results.
"""
