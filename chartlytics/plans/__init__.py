"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds the chart tables as ``<name>.parquet``. Jobs that write
tables put them in a fresh run folder under the session's shared work folder
(see :mod:`chartlytics.session`). Reference SQL beside a job states the same
result for DuckDB over the same tables, for testing.
"""
