"""Named queries over a data directory that stores each table in `schemas.TABLES` as `NAME.parquet`.

Every query takes `(spark, data_dir)` and returns a DataFrame. A query that wraps a write job runs it
against a new scratch directory and returns its output. The `*_sql` modules define equivalent queries
in plain DuckDB SQL, which the tests use as reference implementations.
"""
