"""Predefined jobs over a data folder, each a function `(spark, data_dir) -> DataFrame`.

A data folder holds the Parquet tables in `schemas.INPUT_TABLES`. Jobs only wire those tables to
the operators. Any output is written to a new folder under `spark.checkpoint.dir`; call the
operators directly to persist a store across runs.

The `.sql` files next to the jobs are equivalent DuckDB queries, and the tests compare the results.
"""
