"""Transformations from DataFrames to DataFrames.

None reads the clock or changes a store. Some run a small job while they are built, to learn a bound
or a hot key that makes the large job cheaper.
"""
