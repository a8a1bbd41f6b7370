"""Tillbook: consolidate and analyse a retail chain's loyalty-card spend with Spark."""

__version__ = "0.1.0"
