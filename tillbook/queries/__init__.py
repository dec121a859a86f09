"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of Parquet tables, listed in :mod:`tillbook.queries.inputs`. A query
that wraps a job runs the full job and writes its output to a shared scratch directory that exists
for the lifetime of the application. To keep the output, call the job directly or use the CLI.
"""
