"""Batch jobs and named queries, composed from operators and models.

A job takes `(spark, input_dir, output_dir)` and publishes tables. A query takes `(spark, data_dir)`
and returns a DataFrame; if it wraps a job, that job publishes to a scratch directory. Each `*_sql`
module holds the DuckDB reference queries used to test the corresponding Spark module.
"""
