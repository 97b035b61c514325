"""Spark jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that reads the datasets in ``data_dir`` and
returns a DataFrame. Jobs that write data also accept ``output``, which defaults to a new
folder in the shared workspace. The logic lives in DataFrame transformations defined next
to each job, so it can be reused on other data. A ``.sql`` file named after a job contains
the equivalent DuckDB query, and the tests compare the two results.
"""
