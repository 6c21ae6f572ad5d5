"""Queries and stage jobs: each query is a function ``(spark, data_dir) -> DataFrame``
that reads the input tables from ``data_dir`` and composes the operators."""
