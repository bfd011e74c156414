"""Batch jobs that read the input tables, compose operators and write the results.

Every function here that takes ``(spark, data_dir)`` is a job that can be run by name from the command line. Jobs that
write data accept an ``output`` directory, which defaults to a new directory in the shared scratch space.
"""
