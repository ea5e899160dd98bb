"""Predefined queries over a directory of captured tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that write
files do so under `work_dir`, which defaults to a new directory inside `spark.checkpoint.dir`.
"""
