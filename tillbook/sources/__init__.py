"""Readers and writers for Parquet inputs, versioned output tables and relational databases."""
