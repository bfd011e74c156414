"""Structured Streaming jobs.

Each job is a `StreamJob` that consumes streaming DataFrames and incrementally updates its tables. A companion function
taking ``(spark, data_dir)`` replays the stored input through it.
"""
