"""Predefined queries with the signature ``query(spark, data_dir)`` over a directory of input tables.

Queries that persist output write it to a new directory under ``spark.checkpoint.dir``; call the
functions in ``authsift.jobs`` to choose the output path. Each ``*_sql`` module provides DuckDB SQL
reference implementations of its sibling module's queries, which the tests compare against.
"""
