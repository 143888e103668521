"""Batch jobs: each takes `(spark, tables)`, reads its inputs and returns its result.

A job that persists its result also takes `store`, the directory of its stored tables. The default
is a scratch directory that exists for the lifetime of the application. Each `*_sql` module holds
plain DuckDB reference queries, which the tests compare with the corresponding jobs' results.
"""
