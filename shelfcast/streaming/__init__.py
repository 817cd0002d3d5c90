"""Structured Streaming jobs that update tables incrementally.

A `run_*` function processes the data that has arrived since its last run, or keeps running if its
options set a trigger interval. The other public functions run a job over an entire input folder
and return its final table.
"""
