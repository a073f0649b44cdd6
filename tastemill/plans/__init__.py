"""Named queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query runs operators and jobs on the input tables with default parameters. Intermediate results are written
to the application's scratch directory. Each module has a companion ``_sql`` module that computes the same
results in plain DuckDB SQL as an independent check.
"""
