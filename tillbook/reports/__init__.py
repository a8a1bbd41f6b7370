"""Reports on shops, cards, spend and tiers.

Each report is a DataFrame transformation, followed by the named query that runs it on a directory of tables.
"""
