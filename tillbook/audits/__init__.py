"""Audits that detect missing, double-counted or misattributed spend, and card misuse.

Each audit is a DataFrame transformation, followed by a named query that runs it on a directory of input tables.
"""
