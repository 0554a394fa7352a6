"""Ready-made queries and jobs over a folder of input tables (``<folder>/<table>.parquet``).

Each query function takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame. Where a query's result can be stated in plain SQL, its module also holds that SQL
(DuckDB dialect, tables registered as views under their names) as an independent check.
"""
