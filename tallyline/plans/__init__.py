"""Predefined jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Plans never modify the data directory. Plans that write take a `work_dir` for their store and output
files, which defaults to a new directory under `spark.checkpoint.dir`. Dates default to the 2025
year-end close.
"""
