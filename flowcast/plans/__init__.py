"""Batch jobs and reports.

Each is a function that takes a Spark session and a data directory and returns a DataFrame. All other arguments have
defaults. Jobs that write results take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
