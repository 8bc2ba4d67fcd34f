"""Batch jobs, grouped by purpose.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write also take `output_dir`
and write each output to a subfolder of it. A job's steps are functions of DataFrames or an `Archive`,
so they compose into one query plan without intermediate writes. Each `.sql` file is a DuckDB reference
implementation of the step or job with the same name, which the tests compare against.
"""
