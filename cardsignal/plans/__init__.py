"""Spark jobs. Each takes a session and a data directory and returns a DataFrame.

Jobs that persist output also take a ``workspace`` directory. Jobs sharing a workspace reuse each
other's features, folds and predictions; without one, a job runs from scratch in a new directory
under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain reference implementations in plain DuckDB SQL. Tests compare job
output against them; the jobs themselves never run them.
"""
