"""Runnable jobs: each reads a ``source`` location, composes operators, and returns a DataFrame.

``source`` is a warehouse or a directory of ``<table>.parquet`` exports. Jobs that write also take a
``target`` location, which may be the same as the source. If it is omitted, they perform a dry run
by writing to a new directory under ``spark.checkpoint.dir``.
"""
