"""Prebuilt reports and jobs, one package per domain.

Each job takes a Spark session and the input table directory and returns its main result. Jobs with an ``output_dir``
also write their tables there, defaulting to a new path under ``spark.checkpoint.dir``. Each package's ``sql`` module
holds DuckDB reference queries for the jobs with exact results; the tests compare the Spark output against them.
"""
