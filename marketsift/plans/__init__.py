"""Batch jobs, grouped by domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist output also
take ``out``: a directory or a ``Store``, defaulting to a new directory in the shared scratch space. Counts
and warnings are logged to the ``marketsift`` logger. If a job can be expressed in SQL, an adjacent ``.sql``
file contains the equivalent DuckDB query, and the tests compare the two results.
"""
