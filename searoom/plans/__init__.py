"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory holds one Parquet table per entry in ``searoom.sources.tables.SCHEMAS``. Queries
use the default thresholds; compose the operators directly to override them. Queries that write a
table use a new directory under ``spark.checkpoint.dir``.

A companion ``<module>_sql`` module provides reference implementations in simple DuckDB SQL, which
are not designed to scale. The tests compare the Spark and DuckDB results.
"""
