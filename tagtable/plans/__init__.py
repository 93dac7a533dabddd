"""Predefined queries over a dataset directory (see ``sources.dataset``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The dataset is read-only: a query that modifies a table
uses a new table in the session's shared directory, initialized from the dataset's files. Each ``<name>_sql`` module is
an independent DuckDB SQL reference implementation of ``<name>``, and the tests compare their results.
"""
