"""Batch jobs and reports that run on a data directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

A sibling ``<name>_sql`` module holds the reference implementation in plain DuckDB SQL, written for
clarity rather than scale. The tests compare the results of the two.
"""
