"""Predefined jobs over a folder of Parquet tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables save
them to ``output``, which defaults to a new folder under ``spark.checkpoint.dir``. Where a job can be
expressed in SQL, a ``*_SQL`` constant next to the function holds the equivalent DuckDB query, and the
tests compare the two results.
"""
