"""Batch jobs.

Every job is a function of ``(spark, source)`` that returns its result as a DataFrame, where
``source`` is the folder of input tables. Jobs that write data also take an ``output``
folder; without one they use a new folder under ``spark.checkpoint.dir``.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding job module. The tests
compare the job results against those queries.
"""
