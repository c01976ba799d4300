"""Named jobs and reports: the entry points for users and schedulers.

Each takes a SparkSession and a data directory and returns a DataFrame. The directory holds
exported tables (``<table>.parquet``), a store, or both. Jobs that write take an ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as a reference.
"""
