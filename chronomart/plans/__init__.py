"""Batch jobs, organised by subject area.

A job takes a Spark session and the directory of the source tables, and returns a DataFrame. A job that
writes tables also takes ``warehouse_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Dates and seasons are parameters and are never read from the system clock.

A ``.sql`` file next to a job is a reference query for the job's result, or for the exact values that
the job estimates. The tests compare the job's output against it.
"""
