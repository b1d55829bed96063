"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query runs on a folder of landing tables, using the dates in ``hoopline.defaults``. Queries
that run a job use a fresh warehouse and read the result back from it. Where the result can be
expressed in SQL, a matching ``*_SQL`` constant provides an independent DuckDB implementation.
"""
