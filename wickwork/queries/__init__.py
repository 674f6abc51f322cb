"""Predefined queries: functions of `(spark, data_dir)` that run a job on a directory of tables.

Each query uses fixed job parameters and writes any output tables to a temporary store. To set the
parameters or the store, call the jobs in `wickwork.plans` and `wickwork.streaming` directly.

Where a query can be expressed in SQL, the adjacent `<QUERY>_SQL` constant is a DuckDB reference
implementation, written for clarity rather than performance. The tests compare the two results.
"""
