"""Predefined jobs over the tables in :mod:`statframe.sources.tables`.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data
use a new scratch database or directory under ``spark.checkpoint.dir``. If a job can be expressed
in plain SQL, the equivalent DuckDB query is in the adjacent ``_sql`` module.
"""
