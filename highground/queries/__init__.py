"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory containing the tables in :class:`highground.sources.readers.InputTables`. The README
defines the terms used in the docstrings: cell, floor, place, people, steps, nearby, flooded and safe.
``rise`` is in whole metres. A query that writes files overwrites its ``output``; if none is given, it
writes to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with brute-force reference implementations in plain DuckDB SQL.
The tests compare their results.
"""
