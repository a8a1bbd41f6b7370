"""Models for cards and shops: segmentation, predictions, forecasts and misuse scores.

Models are trained on the cluster and stored as small parameter tables. Scoring converts a table into
a column expression, so it needs no Python worker and the model stays easy to inspect.
"""
