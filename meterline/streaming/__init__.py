"""Structured Streaming jobs on the trip feed.

Each job takes ``(spark, source, output, pace)``, runs its streaming query and returns the stored
result. The checkpoint is also kept in ``output``, so rerunning with the same ``output`` processes
only new files, with exactly-once results across restarts.

Each ``*_sql`` module defines the final results of the corresponding jobs in plain DuckDB SQL.
"""
