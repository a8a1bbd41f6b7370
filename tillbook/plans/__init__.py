"""Batch jobs that modify stored state: landing, syncing, repairing, promoting and exporting.

Each module defines jobs that run against a caller-supplied store. Its named queries, which take
``(spark, data_dir)``, run those jobs on a fresh copy of the input tables and return the stored result.
"""
