"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Run parameters default to a replay of the evening label run of 2024-05-15
(21:00 UTC, 15:00 local) over the landed history; pass your own for a live run.
"""
