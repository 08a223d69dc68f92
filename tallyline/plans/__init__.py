"""Named queries over a data directory that stores each table as ``<name>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a write job point it at a
scratch directory and return its output, so the data directory is never modified. The accompanying ``sql.py``
provides independent reference implementations in DuckDB SQL; the tests compare the results of the two.
"""
