"""Whole jobs over a folder of tables (``<folder>/<table>.parquet``).

Each job takes ``(spark, tables_dir, ...)`` and returns a DataFrame; the run
date defaults to the newest day in the log, the date a daily run processes.
"""
