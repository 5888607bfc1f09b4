"""Predefined queries that run the jobs, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet`` and is never modified. Queries that write
use a new folder in the shared checkpoint directory and return the written data. Modules ending in
``_sql`` define the expected results in DuckDB SQL, and the tests compare the two.
"""
