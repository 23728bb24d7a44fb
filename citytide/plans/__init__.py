"""Batch jobs, with one subpackage per subject area.

A job is a function ``(spark, location, ...)`` that reads its input tables and returns a DataFrame. Jobs that also write
output take an ``out_dir``, which defaults to a new folder in the session's shared checkpoint folder.
"""
