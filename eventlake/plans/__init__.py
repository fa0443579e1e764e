"""Batch jobs that read and write the lake's tables.

Each module defines the job itself, which takes tables and dates, and a ``(spark, data_dir)`` entry
point that runs it on a dataset in a fresh working directory and returns the output.
"""
