"""Predefined jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

A job reads the tables it needs and passes them to operators, models and workflows. The input directory is
read-only: jobs that write take an `output` directory, which defaults to a new one under
`spark.checkpoint.dir`. For testing, `sql/` contains DuckDB reference implementations of most jobs.
"""
