"""Structured Streaming jobs that process sales, postings and sync reports as they arrive.

Each job is a class that owns its output tables and starts a query on any streaming DataFrame with the
expected schema. Checkpoint offsets replace polling cursors, so late data is never dropped. The
named queries replay the stored tables through these jobs in several batches.
"""
