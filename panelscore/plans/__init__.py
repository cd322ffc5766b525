"""Spark jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write tables also take ``location``, the warehouse directory, which defaults to a new
directory under ``spark.checkpoint.dir``. Each job module has a matching ``*_sql`` module of
DuckDB reference queries, which the tests compare the job results against.
"""
