"""Predefined queries over a campaign whose tables are stored in one directory.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` is that directory, and returns a DataFrame.
Each wraps an operator or job with default settings; call those directly to use other settings.
Queries that write reports or tables create a new directory under ``spark.checkpoint.dir``.

Each ``x_sql`` module holds the DuckDB reference SQL used to test the queries in module ``x``.
"""
